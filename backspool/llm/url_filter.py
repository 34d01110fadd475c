"""URL-based filtering of corpus pages.

Explicit rules take precedence. All other URLs are classified by gradient-boosted trees over lexical features
(:mod:`url_features`) and **suffix statistics**: the block rate of labelled URLs with the same top-level domain, domain
or file extension. Features, trees and rules all run in the JVM, and classification requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.columns import unwrap_rows, wrap_rows
from backspool.llm.url_features import lexical_features, suffixes, url_parts
from backspool.llm.workspace import workspace
from backspool.operators.rows import union_all
from backspool.sources.scratch import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate advertising, gambling, pornography, piracy or fraud.
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "keygen",
    "payday",
    "pills",
    "poker",
    "porn",
    "replica",
    "roulette",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Training uses out-of-fold suffix statistics, with folds assigned by host, to prevent label leakage.
_N_FOLDS = 5
# Pseudocount that smooths each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 10


class Rule(NamedTuple):
    """An allow or block rule for ``host`` and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BoostingConfig:
    """GBT training settings. Up to ``max_per_class`` URLs per class are sampled by hash."""

    max_per_class: int = 20_000
    n_trees: int = 20
    max_depth: int = 4
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class UrlModel:
    """The fitted ``trees`` and the ``n_seen`` and ``n_blocked`` counts per hashed ``suffix``.

    ``prior`` is the block rate over the ``n_examples``. ``trees`` is None unless both classes were present.
    """

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    n_examples: int
    prior: float

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as a fraction of the total split gain."""
        weights = self.trees.featureImportances.toArray().tolist() if self.trees else []
        return dict(zip(_feature_names(), weights))


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if any host token is in ``words``.

    The keywords are not model features, so the model learns what else such URLs have in common.
    """
    host_words = F.split(url_parts("url")["host"], "[^a-z]+")
    return pages.select(
        "url",
        F.arrays_overlap(host_words, F.lit(list(words)).cast("array<string>")).alias(
            "blocked"
        ),
    )


def fit_url_model(
    labelled: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean label ``blocked``; other columns are ignored.

    Rows with a null are dropped. Duplicate URLs count once, as blocked if any duplicate is. With only one
    class the model always predicts that class, and with no rows it allows every URL.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    with workspace(labelled.sparkSession, "url-model") as write_output:
        parts = (column.alias(name) for name, column in url_parts("url").items())
        sample = _sample_per_class(urls, config).select("blocked", *parts)
        with_folds = sample.withColumn(
            "fold", F.pmod(F.xxhash64("host"), F.lit(_N_FOLDS))
        )
        materialized = materialize(
            with_folds, "examples", {"n_blocked": "count_if(blocked)"}
        )
        examples = materialized.read()
        prior = materialized.metrics["n_blocked"] / max(materialized.n_rows, 1)

        suffix_rows = examples.select(
            "fold",
            "blocked",
            F.explode(F.array(*_suffix_keys().values())).alias("suffix"),
        )
        count_exprs = F.count("*").alias("n_seen"), F.count_if("blocked").alias(
            "n_blocked"
        )
        trees = None
        if 0 < prior < 1:
            other_folds = F.array_remove(
                F.sequence(F.lit(0).cast("long"), F.lit(_N_FOLDS - 1)), F.col("fold")
            )
            out_of_fold_counts = (
                suffix_rows.withColumn("fold", F.explode(other_folds))
                .groupBy("suffix", "fold")
                .agg(*count_exprs)
            )
            trees = _fit_gbt(
                _with_features(examples, out_of_fold_counts, prior, "fold"), config
            )
        return UrlModel(
            trees,
            write_output(suffix_rows.groupBy("suffix").agg(*count_exprs)),
            materialized.n_rows,
            prior,
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's URL, adding ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the predicted block probability; a URL is blocked if it scores at least ``threshold``.
    The longest matching rule overrides the model, with ties broken by longer host and then in favour of
    blocking. ``rule`` is null if none matches. A null URL is treated as empty. A URL without ``://`` has an
    empty host and path but is still scored. URLs are never truncated. Duplicate rows are preserved, as are
    all input columns not replaced by the five outputs. Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}")
    parsed = wrap_rows(pages, **url_parts("url"))
    if model.trees is None:
        scored = parsed.withColumn("score", F.lit(model.prior))
    else:
        counts = broadcast_if_small(
            model.suffix_counts, model.n_examples * len(suffixes())
        )
        predicted = model.trees.transform(_with_features(parsed, counts, model.prior))
        scored = predicted.withColumn("score", vector_to_array(F.col("probability"))[1])
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    with_rule = scored.withColumn("ruling", _match_rule(rules))
    classified = with_rule.withColumns(
        {
            "rule": F.col("ruling.name"),
            "verdict": F.coalesce("ruling.verdict", model_verdict),
        }
    )
    return unwrap_rows(classified, "host", "path", "rule", "verdict", "score")


def drop_blocked(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, unchanged."""
    classified = classify_urls(
        pages.select("url", F.struct("*").alias("page")), model, rules, threshold
    )
    return classified.filter(F.col("verdict") == ALLOW).select("page.*")


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def _sample_per_class(urls: DataFrame, config: BoostingConfig) -> DataFrame:
    """Sample the distinct URLs with the lowest hashes per class. A hash cutoff first prefilters each partition."""
    materialized = materialize(urls, "urls", {"n_blocked": "count_if(blocked)"})
    class_sizes = {
        True: materialized.metrics["n_blocked"],
        False: materialized.n_rows - materialized.metrics["n_blocked"],
    }
    uniform_hash = F.xxhash64("url", F.lit(config.seed)) / 2.0**64 + 0.5
    oversample_size = config.max_per_class + 8 * math.sqrt(config.max_per_class)
    return union_all(
        materialized.read()
        .filter(
            (F.col("blocked") == blocked) & (uniform_hash * size <= oversample_size)
        )
        .orderBy(uniform_hash, "url")
        .limit(config.max_per_class)
        for blocked, size in class_sizes.items()
    )


def _fit_gbt(examples: DataFrame, config: BoostingConfig) -> GBTClassificationModel:
    # Sort the bounded sample in a single partition so training is deterministic on any cluster.
    ordered = examples.repartition(1).sortWithinPartitions("url")
    table = materialize(
        ordered.select("features", F.col("blocked").cast("double").alias("label")),
        "features",
    )
    classifier = GBTClassifier(
        maxIter=config.n_trees,
        maxDepth=config.max_depth,
        stepSize=config.learning_rate,
        seed=config.seed,
        checkpointInterval=-1,
    )
    return classifier.fit(table.read().coalesce(1))


def _suffix_keys() -> dict[str, Column]:
    return {
        name: F.xxhash64(F.lit(name), suffix) for name, suffix in suffixes().items()
    }


def _feature_names() -> list[str]:
    return [
        *lexical_features(),
        *(
            f"{name}_{statistic}"
            for name in suffixes()
            for statistic in ("risk", "known")
        ),
    ]


def _with_features(
    urls: DataFrame, counts: DataFrame, prior: float, *join_keys: str
) -> DataFrame:
    """Add the ``features`` vector, joining suffix statistics from ``counts`` on ``suffix`` and ``join_keys``."""
    n_seen, n_blocked = (F.coalesce(name, F.lit(0)) for name in ("n_seen", "n_blocked"))
    risk = (n_blocked + _PRIOR_WEIGHT * prior) / (n_seen + _PRIOR_WEIGHT)
    for name, key in _suffix_keys().items():
        joined = urls.withColumn("suffix", key).join(
            counts, ["suffix", *join_keys], "left"
        )
        urls = joined.select(
            *urls.columns,
            risk.alias(f"{name}_risk"),
            (n_seen > 0).alias(f"{name}_known"),
        )
    values = F.array(*(F.col(name).cast("double") for name in _feature_names()))
    return urls.withColumns(lexical_features()).withColumn(
        "features", array_to_vector(values)
    )
