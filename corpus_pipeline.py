"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory that also contains
``labels`` and ``benchmark``. All but the last stage return rows of ``docs`` unchanged, including extra columns.
Every stage returns empty output for empty input and processes text of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backspool.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    sharding,
    toxicity,
)
from backspool.llm.workspace import workspace
from backspool.sources.scratch import materialize
from backspool.sources.store import Store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    store = Store(spark, sf_dir)
    model = toxicity.fit_toxicity(
        toxicity.sample_labelled_docs(store.table("documents"), store.table("labels"))
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null and empty texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Store(spark, sf_dir).table("benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Null counts as its own source."""
    weights = mixing.cyclic_weights(jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, budget=jobs.MIX_BUDGET, max_copies=jobs.MAX_COPIES
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document are assigned independently."""
    return sharding.shuffle_into_shards(docs, jobs.N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = Store(spark, sf_dir).table("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as save_result:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name).read()
        return save_result(final_stage(spark, docs, sf_dir))
