"""Replay to a stateful processor that needs each session's full history in order.

Work is parallelized by session instead of by interval. A session's messages form one ordered sequence across
all intervals of a pass, and an oversized session is split into :mod:`waves` like an oversized interval. The
processor's state for a session is checkpointed together with a cursor to the last processed message, so a
restart neither skips a message nor applies one to a state that already includes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from backspool.functions.equality import estimate_row_bytes
from backspool.functions.ordering import sorts_after, from_cursor, to_cursor
from backspool.functions.time import instant
from backspool.model import BOUNDS, CONSUMER_KEY, PROCESSOR_KEY, RecordKind
from backspool.operators.lanes import RunPartitioner
from backspool.operators.ledger import consumer_filter
from backspool.operators.owed import is_within_deadline
from backspool.operators.range_join import IntervalStats, join_intervals
from backspool.operators.rows import union_all
from backspool.operators.scans import with_positional_names
from backspool.operators.waves import (
    SINGLE_SPLIT_COLUMNS,
    WaveRunner,
    plan_splits,
    is_in_split,
    count_later_wave_splits,
    split_time_bounds,
)
from backspool.plans.passes import (
    INTERRUPTION_COLUMNS,
    OUTCOME,
    COMMIT_METRICS,
    PassReport,
    mark_completed_intervals,
)
from backspool.plans.replay import Replay
from backspool.plans.work import JobScope, plan_work
from backspool.processors import Processor
from backspool.processors.courier import BatchDispatcher, Route
from backspool.processors.cutting import PROCESSOR_STATE_COLUMN
from backspool.settings import ReplaySettings
from backspool.sources.parquet import WriteResult
from backspool.sources.revisions import Commit, KeyedTable
from backspool.sources.schemas import CURSOR
from backspool.sources.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    scratch_scope,
)

_SESSION_STATE_SCHEMA = f"""
    processor_name STRING, processor_version STRING, data_type STRING, session STRING, cursor {CURSOR}, state BINARY"""
_CLAIM_METRICS = {**IntervalStats.METRICS, "resumed": "bool_or(action != 'NEW')"}


class SessionReplay(Replay):
    """A replay that preserves record order within each session, across intervals and runs.

    Every session gets its own copy of the processor, and a batch contains records from one session and one
    interval. After a session's last batch of a run, the processor's :meth:`Processor.snapshot` is saved to the
    ``states`` table and restored by the next run that has records for the session. The run fails if the state
    cannot be saved or restored.

    An interval is complete once the findings and states of all its sessions are stored. It is never reprocessed,
    because the states have advanced past it, so choose a ``lag`` that covers late-arriving records. After an
    error, a handshake request or a crash, a session rolls back to its last stored state and resumes from there.

    Args:
        session: The session key column. Null is treated as the empty string.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ReplaySettings,
        processor: Processor,
        folder: str,
        *,
        session: str = "session_alias",
        kind: RecordKind | None = None,
        deadline: Column | None = None,
        **options: Any,
    ) -> None:
        super().__init__(
            spark, settings, processor, folder, kind=kind, deadline=deadline, **options
        )
        self.session = session
        self.states = KeyedTable(
            spark, f"{folder}/states", _SESSION_STATE_SCHEMA, [*CONSUMER_KEY, "session"]
        )

    def _deliver(
        self,
        route: Route,
        records: DataFrame,
        as_of: datetime,
        max_intervals: int | None,
    ) -> PassReport:
        scope = JobScope.of(
            self._consumer(route.identity), self.settings, as_of, sweep=False
        )
        work = plan_work(
            self.ledger.read(),
            [scope],
            as_of,
            max_intervals=max_intervals,
            deadline=self._deadline,
        )
        claim = self.ledger.commit(work, _CLAIM_METRICS)
        stats = IntervalStats.from_metrics(claim.written.metrics)
        commits = []
        if stats.n_intervals:
            with scratch_scope(self.spark):
                states = self.states.read().where(consumer_filter(scope.consumer))
                commits.append(
                    _SessionPass(self, route, records, claim, states).run(as_of)
                )
            for table in (self.ledger, self.states):
                table.compact_if_long()
        return PassReport(self.spark, claim.revision, stats, commits)


class _SessionPass:
    """Delivers the intervals in one ``claim``, starting from the stored session ``states``."""

    def __init__(
        self,
        replay: SessionReplay,
        route: Route,
        records: DataFrame,
        claim: Commit,
        states: DataFrame,
    ):
        self.replay = replay
        self.route = route
        self.records = records
        self.claim = claim
        self.states = states
        self.extent = IntervalStats.from_metrics(claim.written.metrics)
        self.log_folder = (
            f"{replay.log_folder}/{replay.kind.data_type}/revision={claim.revision}"
        )
        self.resumed = claim.written.metrics["resumed"]
        renamed_df, self.kind = with_positional_names(records, replay.kind)
        self.columns = renamed_df.columns
        session_key = F.coalesce(
            renamed_df[records.columns.index(replay.session)].cast("string"), F.lit("")
        )
        keyed_df = renamed_df.withColumns(
            {"session": session_key, "n_bytes": estimate_row_bytes(renamed_df)}
        )
        intervals = claim.written.read().select(
            *BOUNDS, *(["deadline"] if self.kind.arrival else [])
        )
        joined_df = join_intervals(keyed_df, self.kind, intervals, self.extent).where(
            is_within_deadline(self.kind)
        )
        # Only an interrupted pass can leave state cursors inside an incomplete interval.
        self.placed = (
            self._with_cursors(joined_df)
            if self.resumed
            else joined_df.withColumn("owed", F.lit(True))
        )

    def run(self, as_of: datetime) -> WriteResult:
        """Deliver the records, writing findings and then states after each wave, and finally commit to the ledger."""
        replay, options = self.replay, self.replay.options
        with closing(self._send()) as waves:
            for wave in waves:
                options.store_outputs(wave.read(), replay.kind, self.extent)
                replay.states.commit(self._states_after(wave.read()))
        if options.before_settling is not None:
            options.before_settling(0)
        outcomes_df = self._ended(
            replay.spark.read.schema(wave.schema).parquet(self.log_folder)
        )
        return replay.ledger.commit(
            mark_completed_intervals(outcomes_df, as_of), COMMIT_METRICS
        ).written

    def _with_cursors(self, df: DataFrame) -> DataFrame:
        """Add an ``owed`` flag that is true if the record sorts after its session's cursor, or there is no cursor."""
        position = from_cursor(self.kind, df.schema, F.col("cursor"))
        cursor_columns = [f"seen_{i}" for i in range(len(position))]
        overlapping_df = self.states.where(
            F.col("cursor.start_ts") >= instant(self.extent.first_start)
        )
        cursors_df = materialize_lookup_table(
            overlapping_df.select("session", *position).toDF(
                "session", *cursor_columns
            ),
            "cursors",
        )
        is_pending = F.coalesce(
            sorts_after(self.kind.order, [*map(F.col, cursor_columns)]), F.lit(True)
        )
        return df.join(cursors_df, "session", "left").withColumn("owed", is_pending)

    def _send(self) -> Iterator[WriteResult]:
        replay = self.replay
        route = self.route
        kind = self.kind
        pending_df = self.placed.where("owed")
        split_size = replay.options.leg_size()
        schema = replay.options.log_schema(replay.kind, self.records.schema)
        schema = schema.add("session", "string").add(
            "last_key", schema["acked"].dataType
        )
        dispatch_options = replay.options.duties._replace(keep_state=True)
        dispatcher = BatchDispatcher(
            {0: route},
            self.records.columns,
            replay.kind.ids,
            replay.kind.order,
            to_arrow_schema(schema),
            dispatch_options,
        )
        session_sizes = materialize(
            pending_df.groupBy("session").agg(split_size.load()), "sizes"
        )
        partitioner = RunPartitioner.plan(
            session_sizes.read(), session_sizes.n_rows, split_size.records
        )
        runner = WaveRunner(
            partitioner, self.columns, kind.order, dispatcher, schema, self.log_folder
        )
        small_df = (
            session_sizes.read()
            .where(F.col("count") <= split_size.records)
            .selectExpr("session", *SINGLE_SPLIT_COLUMNS)
        )
        if partitioner.largest <= split_size.records:
            return runner.send(
                lambda wave_no: (self._described(small_df, wave_no), pending_df)
            )

        oversized_df = pending_df.join(
            partitioner.above(session_sizes.read(), split_size.records),
            "session",
            "left_semi",
        )
        split_plan_df = plan_splits(
            oversized_df,
            ["session"],
            kind,
            F.lit(route.batch_size),
            split_size,
            partitioner,
        )
        splits_df = materialize(split_plan_df, "legs").read()
        wave_stats = IntervalStats.measure_each(
            splits_df.withColumns(split_time_bounds(kind)), "leg"
        )

        def build_wave_inputs(wave_no: int) -> tuple[DataFrame, DataFrame]:
            wave_splits_df = splits_df.where(f"leg = {wave_no}")
            bounds_df = broadcast_if_small(
                wave_splits_df.select("session", "first_key", "last_key"),
                wave_stats[wave_no].n_intervals,
            )
            if wave_no:
                records = (
                    pending_df.where(wave_stats[wave_no].may_hold(kind.time))
                    .join(bounds_df, "session")
                    .where(is_in_split(kind))
                )
                return self._described(wave_splits_df, wave_no), records
            records = pending_df.join(bounds_df, "session", "left").where(
                F.col("first_key").isNull() | is_in_split(kind)
            )
            return (
                self._described(union_all([small_df, wave_splits_df]), wave_no),
                records,
            )

        return runner.send(build_wave_inputs, count_later_wave_splits(wave_stats))

    def _described(self, splits_df: DataFrame, wave_no: int) -> DataFrame:
        """Add delivery metadata to a wave's splits. For the first wave, also join the stored session states."""
        splits_df = splits_df.selectExpr(
            "*", "0L AS job_id", "0L AS n_before", f"{self.resumed} AS redelivery"
        )
        states = self.states.selectExpr("session", f"state AS {PROCESSOR_STATE_COLUMN}")
        return splits_df if wave_no else splits_df.join(states, "session", "left")

    def _states_after(self, responses: DataFrame) -> DataFrame:
        cursor = to_cursor(self.replay.kind, self.records.schema, F.col("last_key"))
        return responses.where(F.col(PROCESSOR_STATE_COLUMN).isNotNull()).select(
            *PROCESSOR_KEY,
            F.lit(self.kind.data_type).alias("data_type"),
            "session",
            cursor.alias("cursor"),
            F.col(PROCESSOR_STATE_COLUMN).alias("state"),
        )

    def _ended(self, responses: DataFrame) -> DataFrame:
        """Return the claimed ledger rows with their totals and ``outcome``.

        An interrupted split blocks its first interval and all later intervals from completing.
        """
        splits_df = responses.groupBy("wave", "session", *PROCESSOR_KEY).agg(
            F.expr("unix_micros(min(interval_start)) AS since"),
            *(F.max(name).alias(name) for name in INTERRUPTION_COLUMNS),
        )
        interrupted_df = splits_df.selectExpr("*", f"{OUTCOME} AS outcome").where(
            "outcome IS NOT NULL"
        )
        severity = "array_position(array('CONTINUE', 'STOP', 'FAILED'), outcome)"
        fields = ("outcome", "new_name", "new_version", "error")
        blocked_from, most_severe = interrupted_df.selectExpr(
            "min(since)", f"max_by(struct({', '.join(fields)}), {severity})"
        ).first()
        is_blocked = (
            F.lit(False)
            if blocked_from is None
            else F.col("interval_start") >= instant(blocked_from)
        )
        outcome_columns = {
            name: F.when(
                is_blocked, F.lit(most_severe and most_severe[name]).cast("string")
            )
            for name in fields
        }

        skipped_df = (
            self.placed.where("NOT owed")
            .select("interval_start", *self.kind.order)
            .distinct()
        )
        totals_df = (
            union_all(
                [
                    responses.select("interval_start", "n_records"),
                    skipped_df.select("interval_start"),
                ]
            )
            .groupBy("interval_start")
            .agg(
                F.expr("count_if(n_records IS NULL) AS n_before"),
                F.expr("sum(n_records) AS n_sent"),
                F.expr("count(n_records) AS n_batches"),
            )
        )
        outcomes_df = (
            self.claim.written.read()
            .join(totals_df, "interval_start", "left")
            .withColumns(outcome_columns)
        )
        return outcomes_df.fillna(
            {"n_before": 0, "n_sent": 0, "n_batches": 0, "outcome": "NONE"}
        )
