"""Tests for source mixing, comparing Pareto order sampling with a full sort of each source."""

import itertools

import pytest
from pyspark.sql import functions as F

from backspool.llm import jobs
from backspool.llm.mixing import (
    mix_sources,
    named_weights,
    pareto_rank,
    plan_mix,
    cyclic_weights,
)
from tests.builders import values
from tests.llm.texts import EDGE_CASE_ROWS, assert_matches_sql, documents


def test_samples_lowest_ranked_prefix_closest_to_target(spark, as_if_large):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "'only' AS source",
        "if(id % 2 = 0, 4, 1) AS quality",
    )
    plan_df = plan_mix(
        docs_df,
        named_weights({"only": 1}),
        budget=1.3,
        preference=F.col("quality"),
        seed=5,
    )
    ranked_df = plan_df.withColumn(
        "rank", pareto_rank(F.xxhash64(F.lit(5), "doc_id", "text"), F.col("quality"))
    )
    _, sizes, copies, qualities = zip(
        *values(ranked_df, "rank", "size", "copies", "quality")
    )
    target_errors = [
        abs(n_words - 0.3 * sum(sizes))
        for n_words in itertools.accumulate(sizes, initial=0)
    ]
    n_sampled = target_errors.index(min(target_errors))
    assert copies == (2,) * n_sampled + (1,) * (6000 - n_sampled)

    n_high_quality = qualities[:n_sampled].count(4)
    n_low_quality = qualities[:n_sampled].count(1)
    assert n_high_quality / (3000 - n_high_quality) / (
        n_low_quality / (3000 - n_low_quality)
    ) == pytest.approx(4, rel=0.2)


def test_source_shortfall_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 200, "é": 40, None: 350}
    rows = [
        (doc_id, "x", None, source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    plan_df = plan_mix(
        documents(spark, more=rows), cyclic_weights([3, 1, 2]), budget=1.5
    )
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum("copies"), F.max("copies")
    )
    assert values(totals_df) == [
        (None, 600, 600, 2),
        ("B", 20, 20, 2),
        ("a", 200, 200, 1),
        ("é", 80, 80, 2),
    ]


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    docs_df = documents(spark, more=EDGE_CASE_ROWS).withColumn("size", F.lit("mine"))
    mixed_df = mix_sources(docs_df, named_weights({"b": 1, None: 1}), max_copies=3)
    assert mixed_df.dtypes == docs_df.dtypes
    assert values(mixed_df, "doc_id") == [None] * 3 + [101] * 3 + [104] * 3 + [105] * 6


def test_duplicate_rows_at_cutoff_are_not_oversampled(spark):
    rows = [
        *[(1, "two words", "en", None), (1, "two words", "de", None)] * 50,
        (2, "x", "en", "other"),
    ]
    plan_df = plan_mix(
        documents(spark, more=rows), named_weights({None: 1}), budget=1.3
    )
    assert values(plan_df, "doc_id", "copies") == [
        *[(1, 1)] * 69,
        *[(1, 2)] * 31,
        (2, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, texts):
    assert values(
        plan_mix(documents(spark, texts), cyclic_weights([1])), "target", "copies"
    ) == [(0, 0)] * len(texts)


def test_job_meets_targets_computed_by_sql(spark, sample_dir):
    plan_df = jobs.plan_source_mix(spark, sample_dir)
    assert_matches_sql(plan_df, "source_targets.sql", sample_dir)
    within_tolerance = F.abs(F.sum("taken") - F.col("target")) <= F.max("size") / 2
    assert set(
        values(
            plan_df.groupBy("source_size", "target").agg(
                within_tolerance.alias("near")
            ),
            "near",
        )
    ) == {True}
