"""Check the approximate and model-based jobs against exact results computed in plain Python."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from backspool.jobs import tuning
from backspool.jobs.defaults import END, START
from backspool.operators.arrivals import RiskModel
from tests.builders import table, values


def read_distinct_rows(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").drop_duplicates()


def read_messages_in_range(data_dir: str) -> pd.DataFrame:
    messages = read_distinct_rows(data_dir, "stored_messages")
    return messages[(messages.ts >= START) & (messages.ts < END)]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def test_approx_session_counts_are_within_tolerance(spark, data_dir):
    messages = read_messages_in_range(data_dir)
    intervals = messages.groupby(START + (messages.ts - START).dt.floor("h"))
    seen_sessions = set()
    estimates = values(tuning.approx_sessions_per_interval(spark, data_dir))
    for (start, n_messages, n_sessions, n_cumulative), (expected_start, rows) in zip(
        estimates, intervals, strict=True
    ):
        seen_sessions |= set(rows.session_alias)
        assert (start, n_messages) == (expected_start, len(rows))
        assert n_sessions == pytest.approx(len(set(rows.session_alias)), rel=0.03)
        assert n_cumulative == pytest.approx(len(seen_sessions), rel=0.03)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = {}
    for data_type, table_name, time_col in [
        ("EVENTS", "stored_events", "start_ts"),
        ("MESSAGES", "stored_messages", "ts"),
    ]:
        rows = read_distinct_rows(data_dir, table_name)
        delay_micros = (rows.stored_at - rows[time_col]) // pd.Timedelta(microseconds=1)
        for hour, group in delay_micros.groupby(rows[time_col].dt.floor("h")):
            delays[data_type, hour] = sorted(group)
    result = values(tuning.arrival_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(delays)
    for data_type, hour, n, max_delay, *quantiles in result:
        exact_delays = delays[data_type, hour]
        assert (n, max_delay) == (len(exact_delays), exact_delays[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in exact_delays
            assert bisect_left(exact_delays, value) <= (probability + 0.001) * n + 1
            assert bisect_right(exact_delays, value) >= (probability - 0.001) * n - 1


def test_balanced_bounds_cover_the_range_evenly(spark, data_dir):
    timestamps = sorted(read_messages_in_range(data_dir).ts)
    indices, starts, ends, counts = zip(
        *values(tuning.balanced_interval_bounds(spark, data_dir))
    )
    assert indices == tuple(range(64))
    assert (*starts, END) == (START, *ends)
    for i, start, end, count in zip(indices, starts, ends, counts):
        assert count == bisect_left(timestamps, end) - bisect_left(timestamps, start)
        assert bisect_left(timestamps, start) <= (i / 64 + 0.001) * len(timestamps) + 1
        assert bisect_right(timestamps, start) >= (i / 64 - 0.001) * len(timestamps) - 1


def test_balanced_bounds_are_empty_without_messages(spark, empty_dir):
    assert tuning.balanced_interval_bounds(spark, empty_dir).isEmpty()


def test_late_risk_holdout_auc_is_at_least_message_type_baseline(spark, data_dir):
    messages = read_distinct_rows(data_dir, "stored_messages").fillna(
        {"message_type": "(null)"}
    )
    messages["late"] = messages.stored_at - messages.ts > pd.Timedelta(minutes=5)
    is_training = messages.ts < pd.Timestamp("2024-03-05", tz="UTC")
    training = messages[is_training]
    scores = tuning.learn_late_arrival_risk(spark, data_dir).toArrow().to_pandas()
    scored = messages[~is_training].merge(scores, how="outer", validate="1:1")

    assert (scored.late == scored.is_late).all()
    assert scored.late_probability.between(0, 1).all()
    late_rate_by_type = scored.message_type.map(
        training.groupby("message_type").late.mean()
    )
    baseline_auc = area_under_roc(
        late_rate_by_type.fillna(training.late.mean()), scored.late
    )
    assert area_under_roc(scored.late_probability, scored.late) >= baseline_auc


@pytest.mark.parametrize(
    ("n_late_in", "n_late_out", "expected"),
    [(20, 0, [0.75, 0.5, 0.5]), (11, 9, [0.5, 0.5, 0.5])],
    ids=["direction matters", "direction is noise"],
)
def test_risk_model_uses_most_specific_known_informative_group(
    spark, n_late_in, n_late_out, expected
):
    train_rows = [
        (None, direction, i < n)
        for direction, n in [("IN", n_late_in), ("OUT", n_late_out)]
        for i in range(20)
    ]
    train_df = table(spark, "kind STRING, way STRING, late BOOLEAN", train_rows)
    model = RiskModel.fit(train_df, ["kind", "way"], "late", prior_weight=20)
    test_df = table(
        spark,
        "kind STRING, way STRING",
        [(None, "IN"), (None, "SIDEWAYS"), ("New", "IN")],
    )
    assert [row[-1] for row in values(model.score(test_df, "risk"))] == pytest.approx(
        expected
    )
