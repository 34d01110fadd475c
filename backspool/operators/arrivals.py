"""Ingestion latency and completeness metrics for stored records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.functions import sequences
from backspool.functions.grid import IntervalGrid
from backspool.functions.time import HOUR, floor_to, micros, micros_between
from backspool.model import MESSAGES, RecordKind
from backspool.operators.intervals import assign_interval
from backspool.operators.rows import union_all
from backspool.operators.running import with_preceding_aggregates
from backspool.operators.scans import lookup_record_keys, record_times
from backspool.operators.sizing import QUANTILE_ACCURACY
from backspool.sources.scratch import broadcast_if_small, materialize


def delay_quantiles(
    tables: Mapping[RecordKind, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the maximum and approximate percentiles of ingestion delay per data type and hour."""
    delay = micros_between("record_ts", "stored_at")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        record_times(tables, "stored_at")
        .groupBy("data_type", floor_to("record_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.max(delay).alias("max_micros"),
            F.percentile_approx(delay, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "*", *(f"quantiles[{i}] AS p{p}_micros" for i, p in enumerate(percentiles))
        )
        .drop("quantiles")
    )


def late_counts_by_lag(
    tables: Mapping[RecordKind, DataFrame],
    grid: IntervalGrid,
    lags: Sequence[timedelta],
) -> DataFrame:
    """Count records stored after their interval's end plus the lag, per data type and ``lag_micros``."""
    records = assign_interval(record_times(tables, "stored_at"), "record_ts", grid)
    lateness = micros_between("interval_end", "stored_at")
    late_counts = F.array(*(F.count_if(lateness > micros(lag)) for lag in lags))
    lag_micros = F.lit([micros(lag) for lag in lags])
    per_interval = (
        records.groupBy("data_type", "interval_no")
        .agg(
            F.count("*").alias("n_records"),
            F.map_from_arrays(lag_micros, late_counts).alias("lost"),
        )
        .selectExpr("data_type", "n_records", "explode(lost) AS (lag_micros, n_lost)")
    )
    type_lag_pairs = (
        records.sparkSession.range(1)
        .select(
            F.explode(F.lit([kind.data_type for kind in tables])).alias("data_type")
        )
        .withColumn("lag_micros", F.explode(lag_micros))
    )
    return (
        union_all([per_interval, type_lag_pairs])
        .groupBy("data_type", "lag_micros")
        .agg(
            F.expr("coalesce(sum(n_records), 0) AS n_records"),
            F.expr("coalesce(sum(n_lost), 0) AS n_lost"),
            F.expr("count_if(n_lost > 0) AS n_intervals_hit"),
            F.expr("sum(n_lost) / sum(n_records) AS lost_share"),
        )
    )


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find the messages on either side of each sequence number gap, per session and direction.

    Gaps are detected in sequence bitmaps, and timestamps are looked up only for the gap boundaries.
    """
    session_key = ["session_alias", "direction"]
    bitmaps = messages.groupBy(*session_key, F.expr(sequences.BITMAP_WORD_EXPR)).agg(
        F.expr(sequences.BITMAP_BITS_EXPR)
    )
    decoded = materialize(
        bitmaps.selectExpr("*", f"{sequences.BITMAP_MEMBERS_EXPR} AS members"), "words"
    ).read()
    gap_bounds = materialize(
        with_preceding_aggregates(
            decoded,
            session_key,
            "word",
            F.shiftright("word", 12),
            maxima={"last": "array_max(members)"},
        )
        .selectExpr(
            *session_key,
            "inline(arrays_zip(array_prepend(members, last), members)) AS (lo, hi)",
        )
        .filter("try_add(lo, 1) < hi")
        .selectExpr("*", "explode(array(lo, hi)) AS sequence"),
        "edges",
    )
    return (
        lookup_record_keys(messages, MESSAGES, gap_bounds.read(), gap_bounds.n_rows)
        .join(gap_bounds.read(), list(MESSAGES.ids))
        .groupBy(*session_key, "lo", "hi")
        .agg(
            F.expr("min_by(ts, sequence) AS after_ts"),
            F.expr("max_by(ts, sequence) AS before_ts"),
        )
        .selectExpr(
            *session_key,
            "lo AS after_sequence",
            "hi AS before_sequence",
            "hi - 1 - lo AS n_missing",
            "after_ts",
            "before_ts",
        )
    )


def is_late(kind: RecordKind, tolerance: timedelta) -> Column:
    return micros_between(kind.time, "stored_at") > micros(tolerance)


@dataclass(frozen=True)
class RiskModel:
    """Hierarchical model of a label's probability over nested groups of categorical features.

    Each group's positive rate is shrunk towards its parent group's estimate, so rare groups are
    smoothed and unseen groups fall back to their parent. Null is treated as a regular category.
    ``levels[i]`` holds the estimates for the first ``i + 1`` features.
    """

    features: Sequence[str]
    overall: float
    levels: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        prior_weight: float = 30,
    ) -> RiskModel:
        """Fit the model in one aggregation of ``df``, weighting each parent estimate as ``prior_weight`` rows.

        An additional feature is used only if its groups differ significantly from their parents:
        their chi-squared statistic must be over three standard deviations above its expected value.
        """
        label_counts = materialize(
            df.groupBy(*features).agg(
                F.count("*").alias("n"), F.count_if(label).alias("n_true")
            ),
            "risk",
            {"overall": "coalesce(sum(n_true) / sum(n), 0D)"},
        )
        model = cls(features, label_counts.metrics["overall"], [])
        for depth in range(1, len(features) + 1):
            totals = (
                label_counts.read()
                .groupBy(*features[:depth])
                .agg(*(F.sum(n).alias(n) for n in ("n", "n_true")))
            )
            groups = model.score(totals, "prior")
            chi_squared = (
                "sum(try_divide(pow(n_true - n * prior, 2), n * prior * (1 - prior)))"
            )
            if (
                depth > 1
                and not groups.selectExpr(
                    f"{chi_squared} > count(*) + 3 * sqrt(2 * count(*))"
                ).first()[0]
            ):
                break
            level = groups.selectExpr(
                *(f"{name} AS _value_{i}" for i, name in enumerate(features[:depth])),
                f"(n_true + {prior_weight} * prior) / (n + {prior_weight}) AS _estimate",
            )
            model = replace(
                model,
                levels=[*model.levels, broadcast_if_small(level, label_counts.n_rows)],
            )
        return model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the estimate of each row's most specific known group."""
        scored = df.withColumn(output_col, F.lit(self.overall))
        for depth, level in enumerate(self.levels, start=1):
            join_condition = " AND ".join(
                f"{f} <=> _value_{i}" for i, f in enumerate(self.features[:depth])
            )
            scored = scored.join(level, F.expr(join_condition), "left").selectExpr(
                *df.columns, f"coalesce(_estimate, {output_col}) AS {output_col}"
            )
        return scored
