"""Per-trigger read and shuffle costs must not grow with the volume of previously processed data."""

from dataclasses import replace
from pathlib import Path

import pytest

from backspool.model import EVENTS, MESSAGES
from backspool.plans.landing import LandingZone
from backspool.sources import segments
from backspool.sources.id_index import IdIndex
from backspool.sources.parquet import MAX_PUSHDOWN_VALUES, write_table
from backspool.sources.schemas import FEED_ENVELOPES
from backspool.sources.segments import SegmentedTable
from backspool.streaming.windows import live_windows
from tests.builders import SETTINGS, StreamingInputDir, at, table, values

EVENT_KEYS = "md5(string(id)) AS event_id", "timestamp_seconds(id) AS start_ts"
MESSAGE_KEYS = (
    "string(id % 7) AS session_alias",
    "'IN' AS direction",
    "id AS sequence",
    "timestamp_seconds(id) AS ts",
)


def test_small_id_lookup_avoids_full_scan(spark, tmp_path, folder, set_conf):
    set_conf("spark.sql.parquet.pushdown.inFilterThreshold", str(MAX_PUSHDOWN_VALUES))
    events = spark.range(300_000).selectExpr(*EVENT_KEYS)
    index = IdIndex(write_table(events, str(tmp_path / "store")), EVENTS, folder)
    matched_df = index.narrowed_to(events.limit(20))
    assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


@pytest.mark.parametrize(
    ("kind", "columns"), [(EVENTS, EVENT_KEYS), (MESSAGES, MESSAGE_KEYS)]
)
def test_large_id_lookup_does_not_shuffle_stored_keys(
    spark, tmp_path, folder, set_conf, kind, columns
):
    store = write_table(
        spark.range(120_000).selectExpr(*columns), str(tmp_path / "store")
    )
    lookup_keys = spark.range(70_000, 125_000).selectExpr(*columns)
    IdIndex(store, kind, folder).narrowed_to(lookup_keys)
    set_conf("spark.sql.shuffle.partitions", "13")
    matched_df = IdIndex(store, kind, folder).narrowed_to(lookup_keys)
    assert matched_df.toArrow().num_rows == 50_000
    plan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    assert not spark.catalog.listTables()


def test_index_reads_only_new_files_and_excludes_expired_files(
    spark, tmp_path, any_folder
):
    source = StreamingInputDir(
        spark, tmp_path / "the store", "event_id STRING, start_ts TIMESTAMP"
    )
    all_ids = table(spark, "event_id STRING", [(f"e{n}",) for n in range(9)])

    def build_index(*paths: Path) -> IdIndex:
        return IdIndex(
            spark.read.schema(source.schema).parquet(*map(str, paths)),
            EVENTS,
            f"{any_folder}/it's here",
        )

    indexed_files = []
    for n in range(5):
        source.add((f"e{n}", at("12:00")))
        assert values(build_index(source.path).narrowed_to(all_ids), "event_id") == [
            f"e{m}" for m in range(n + 1)
        ]
        indexed_files += set(source.path.glob("*.parquet")) - set(indexed_files)
        # Corrupt the indexed file so that any attempt to read it again fails.
        indexed_files[-1].write_bytes(b"no longer Parquet")
    assert values(build_index(*indexed_files[2:]).narrowed_to(all_ids), "event_id") == [
        "e2",
        "e3",
        "e4",
    ]


def test_state_lookups_per_trigger_do_not_grow_with_window_state(
    spark, tmp_path, folder
):
    source = StreamingInputDir(
        spark, tmp_path / "inbox", "event_id STRING, start_ts TIMESTAMP"
    )
    job = live_windows(source.stream, EVENTS, replace(SETTINGS, end=None).grid, folder)

    def count_lookups(ids: range) -> int:
        source.add(*((f"e{n}", at("12:10")) for n in [*ids, *[ids[0]] * 1000]))
        query = job.start()
        query.awaitTermination()
        state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
        assert state_metrics["rocksdbTotalBytesReadThroughIterator"] == 0
        return state_metrics["rocksdbGetCount"]

    early = count_lookups(range(100))
    _ = count_lookups(range(20_000))
    late = count_lookups(range(19_950, 20_050))
    assert early == late <= 200
    assert values(job.read(), "n_records") == [20_050]


def test_file_count_stays_bounded_across_appends_and_restarts(spark, folder):
    def open_table() -> SegmentedTable:
        return SegmentedTable(spark, folder, spark.range(0).schema, "id")

    file_counts = []
    for n in range(100):
        if n % 30 == 0:
            # Simulate a restart: a new process must not delete pre-existing files.
            segments._owned_folders.clear()
            existing_files = set(Path(folder).glob("**/*.parquet"))
        open_table().append(spark.range(n, n + 1, numPartitions=1))
        file_counts.append(len(open_table().read().inputFiles()))
        assert all(map(Path.exists, existing_files))
    assert max(file_counts) <= 9
    assert (
        values(open_table().read())
        == values(spark.read.parquet(folder), "id")
        == list(range(100))
    )


def test_large_segments_are_not_compacted_and_empty_appends_add_no_segment(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(segments, "LARGE_BYTES", 1)
    segmented_table = SegmentedTable(spark, folder, spark.range(0).schema, "id")
    for n in range(6):
        segmented_table.append(spark.range(n))
    assert [segment[:2] for segment in segmented_table.segments()] == [
        (n, n) for n in range(1, 6)
    ]


def test_landing_deduplicates_against_compacted_segments(spark, folder):
    def make_envelope(envelope_id: int, event_id: str) -> tuple:
        return (
            envelope_id,
            at("12:00"),
            {"event_id": {"id": event_id}, "start_ts": {"seconds": envelope_id}},
        )

    zone = LandingZone(spark, folder)
    for n in range(5):
        zone.land(
            table(
                spark,
                FEED_ENVELOPES,
                [make_envelope(2 * n, f"e{n}"), make_envelope(2 * n + 1, "e0")],
            )
        )
    assert values(zone.records(EVENTS), "event_id", "envelope_id") == [
        (f"e{n}", 2 * n) for n in range(5)
    ]
    assert (
        len(zone.records(EVENTS).inputFiles())
        == len(list(Path(folder).glob("events/**/*.parquet")))
        == 2
    )
