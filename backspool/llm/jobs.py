"""Corpus jobs that run the operators with production settings on a directory of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Supervised jobs
hold out a fixed fraction of the rows and flag them, so their output can also be used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.llm import (
    clustering,
    decontamination,
    divergence,
    katz,
    language,
    main_text,
    mixing,
    near_duplicates,
    sharding,
    toxicity,
    url_filter,
)
from backspool.llm.columns import text_or_empty
from backspool.llm.url_filter import ALLOW, BLOCK, Rule
from backspool.sources.scratch import materialize, new_folder
from backspool.sources.store import Store

N_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
N_CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row's id hashes to ``fold`` out of ``n_folds``. Rows with a null id belong to no fold."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % n_folds == fold, F.lit(False)
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards in the ``shards`` directory and return a manifest.

    ``size`` is the text length in bytes plus an eight-byte header; null text is treated as empty. ``law`` records
    that shards are balanced by row count. ``grown_shard`` is null because adding a shard reshards the whole corpus.
    """
    docs = Store(spark, data_dir).table("documents")
    return sharding.write_shards(
        docs, shards or new_folder(spark, "shards"), N_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on two thirds of the documents."""
    docs = Store(spark, data_dir).table("documents")
    held_out = in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    store = Store(spark, data_dir)
    return decontamination.flag_contaminated(
        store.table("documents"), store.table("benchmark")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        Store(spark, data_dir).table("documents")
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model trained on six sevenths of the documents."""
    docs = Store(spark, data_dir).table("documents")
    held_out = in_fold(2, 7)
    scores = katz.fit_and_score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = Store(spark, data_dir).table("documents")
    mix_plan = mixing.plan_mix(
        docs,
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        max_copies=MAX_COPIES,
    )
    n_sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity model trained on the labels from three quarters of the documents."""
    store = Store(spark, data_dir)
    held_out = in_fold(2, 4)
    docs = store.table("documents")
    model = toxicity.fit_toxicity(
        toxicity.sample_labelled_docs(docs, store.table("labels").filter(~held_out))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = main_text.extract_main_text(Store(spark, data_dir).table("pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to a classifier.

    The classifier is trained on four fifths of the pages, weakly labelled by keywords in their hostnames.
    """
    pages = Store(spark, data_dir).table("pages").select("page_id", "url")
    held_out = in_fold(0, 5, "page_id")
    model = url_filter.fit_url_model(
        url_filter.label_by_host_words(pages.filter(~held_out))
    )
    classified = url_filter.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
        held_out.alias("held_out"),
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source within a language, rank its overrepresented terms and rank the other sources by distance."""
    return divergence.audit_sources(Store(spark, data_dir).table("documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters and report per-cluster and total inertia.

    ``centroid_sha256`` is a digest of the cluster's centroid that can be used to compare runs.
    """
    vectors = Store(spark, data_dir).table("embeddings")
    centroids = clustering.fit_centroids(
        vectors, N_CLUSTERS, n_rounds=CLUSTER_ROUNDS, seed=CLUSTER_SEED
    )
    assignments = clustering.assign_clusters(vectors, centroids).select(
        "vec_id", "cluster", "distance"
    )
    materialized = materialize(assignments, "clusters", {"inertia": "sum(distance)"})
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = clustering.describe_clusters(materialized.read(), centroids).select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(materialized.metrics["inertia"]).cast("long").alias("inertia"),
        digest.alias("centroid_sha256"),
    )
    return (
        materialized.read()
        .join(F.broadcast(clusters), "cluster")
        .select(*assignments.columns, *clusters.columns[1:])
    )


JOBS = (
    judge_page_urls,
    extract_page_texts,
    identify_languages,
    score_toxicity,
    score_with_language_model,
    group_near_duplicates,
    flag_benchmark_leaks,
    cluster_embeddings,
    audit_source_divergence,
    plan_source_mix,
    shard_documents,
)
