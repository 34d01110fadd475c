"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source whose target is 1.4 times its size first contributes one full copy of every document. The
remaining 0.4 is sampled without replacement: documents are ranked by their random odds ``u / (1 - u)``
divided by their inclusion odds, and the lowest ranks are selected. Both the sample size and the target
are measured in words, so a source misses its target by at most half a document.

To avoid sorting a source, its cutoff rank is found with radix histograms, a few bits at a time. Each
document's rank is then compared with that cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backspool.llm.columns import indices, text_or_empty, unwrap_rows, wrap_rows
from backspool.llm.workspace import workspace
from backspool.operators.ranking import number_rows
from backspool.operators.rows import union_all
from backspool.sources.scratch import broadcast_if_small, materialize

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_RANK_BITS, _DIGIT_BITS = 50, 10
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. The key None matches a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"corpus": F.lit(0), "unnamed": F.col("source").isNull()}
        )
        numbered = number_rows(keyed, ["corpus"], ["unnamed", "source"])
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("row_no") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text has a count of 0."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source
    is capped at ``max_copies`` times its size, and the excess is redistributed to the others. Within a
    source, inclusion odds are proportional to ``preference``, a column of ``docs`` such as a quality
    score. It defaults to the logarithm of the size, so short fragments are the least likely to be
    sampled. Rows whose preference is null or not positive rank last.

    A null source is treated as its own source. Null or empty text has size 0, and a source with no words
    contributes nothing. Rows with the same id and text have the same rank; if they tie at the cutoff, only
    as many as needed are sampled. The result is deterministic for a given input and seed. Existing columns
    with the same names as the four added ones are overwritten.
    """
    return unwrap_rows(
        _build_mix_plan(docs, weighting, budget, max_copies, preference, seed),
        *_ADDED_COLUMNS,
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times as computed by :func:`plan_mix`."""
    plan = _build_mix_plan(docs, weighting, budget, max_copies, preference, seed)
    return unwrap_rows(plan.select("row", F.explode(indices(F.col("copies")))))


def _build_mix_plan(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_copies: int,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative, and max_copies must be positive")
    rows = wrap_rows(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        origin=F.struct(F.col("source").alias("source")),
        size=word_count(),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
        preference=F.lit(None) if preference is None else preference,
    )
    odds = (
        F.log2(F.col("size") + 2)
        if preference is None
        else F.col("preference").cast("double")
    )
    rows = rows.select(
        "row", "origin", "size", pareto_rank(F.col("draw"), odds).alias("rank")
    )
    with workspace(docs.sparkSession, "mix") as persist:
        ranked = materialize(rows.drop("row"), "ranks").read()
        sizes = materialize(
            ranked.groupBy("origin.source").agg(F.sum("size").alias("source_size")),
            "sizes",
        )
        sources = materialize(weighting(sizes.read()), "sources").read()
        quotas = _compute_quotas(sources, budget, max_copies)
        quotas = persist(
            quotas.join(
                _compute_cutoffs(ranked, quotas, sizes.n_rows), "origin", "left"
            )
        )
    is_sampled = F.coalesce(F.col("rank") < F.col("cutoff"), F.lit(False))
    joined = rows.join(broadcast_if_small(quotas, sizes.n_rows), "origin")
    plan = joined.withColumn("copies", F.col("certain") + is_sampled.cast("int"))
    return plan if quotas.filter("n_tied > 0").isEmpty() else _break_cutoff_ties(plan)


def _break_cutoff_ties(plan: DataFrame) -> DataFrame:
    """Add ``n_tied`` of the rows at the cutoff rank to each source's sample, however many rows are tied."""
    at_cutoff = F.expr("coalesce(n_tied > 0 AND rank = cutoff, false)")
    # The generated id only breaks ties between identical rows, so the result stays deterministic.
    tiebreakers = {
        "lot": F.xxhash64(F.col("row").cast("string")),
        "id": F.monotonically_increasing_id(),
    }
    tied = plan.filter(at_cutoff).withColumns(tiebreakers)
    numbered = number_rows(
        materialize(tied, "tied").read(), ["origin"], ["origin", *tiebreakers]
    )
    resolved = numbered.withColumn("copies", F.expr("copies + int(row_no <= n_tied)"))
    return plan.filter(~at_cutoff).unionByName(resolved.select(*plan.columns))


def pareto_rank(row_hash: Column, odds: Column) -> Column:
    """Return an integer rank that orders rows by random odds, derived from ``row_hash``, over inclusion ``odds``.

    Multiplying all odds by a constant preserves the order, so they need not be scaled to the sample size.
    """
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    log_odds = F.when((odds > 0) & ~F.isnan(odds), F.log(odds)).otherwise(-200.0)
    log_ratio = F.log(uniform / (1 - uniform)) - F.greatest(
        F.least(log_odds, F.lit(200.0)), F.lit(-200.0)
    )
    # The random term is in (-37, 37), so the log ratio is in (-256, 256).
    return F.floor((log_ratio + 256) / 512 * 2.0**_RANK_BITS)


def _compute_quotas(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``certain``) and words to sample (``wanted``)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_copies
    # The scale is in words per unit of weight. Each iteration redistributes the excess of the capped sources.
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        totals = (
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(*totals).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (budget * n_words - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped
    target = F.least(weight * scale, cap.cast("double"))
    full_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.select(
        F.struct("source").alias("origin"),
        size,
        target.alias("target"),
        full_copies.alias("certain"),
        (target - full_copies * size).alias("wanted"),
    )


def _compute_cutoffs(ranked: DataFrame, quotas: DataFrame, n_sources: int) -> DataFrame:
    """Compute ``cutoff`` and ``n_tied`` for each source that needs sampling.

    All rows ranked below the cutoff, plus ``n_tied`` rows at the cutoff, come closest to ``wanted`` words.
    """
    pending = quotas.filter("wanted > 0").select(
        "origin", "wanted", F.lit(0).cast("long").alias("cell")
    )
    preceding_bins = (
        Window.partitionBy("origin")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = []
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bins = (
            ranked.join(broadcast_if_small(pending, n_sources), "origin")
            .filter(F.shiftright("rank", shift + _DIGIT_BITS) == F.col("cell"))
            .groupBy("origin", "wanted", F.shiftright("rank", shift).alias("cell"))
            .agg(
                *map(
                    F.expr,
                    [
                        "sum(size) AS words",
                        "count(*) AS n_rows",
                        "min(rank) AS low",
                        "max(rank) AS high",
                    ],
                )
            )
            .withColumn(
                "wanted",
                F.col("wanted")
                - F.coalesce(F.sum("words").over(preceding_bins), F.lit(0)),
            )
            .filter("wanted > 0 AND wanted <= words")
        )
        cutoff_bins = materialize(bins, "cells", {"n_open": "count_if(low < high)"})
        resolved = (
            cutoff_bins.read()
            .filter("low = high")
            .withColumn("n", F.expr("floor(wanted / words * n_rows + 0.5D)"))
        )
        cutoffs.append(
            resolved.selectExpr(
                "origin", "low + n div n_rows AS cutoff", "n % n_rows AS n_tied"
            )
        )
        if not cutoff_bins.metrics["n_open"]:
            break
        pending = (
            cutoff_bins.read().filter("low < high").select("origin", "wanted", "cell")
        )
    return union_all(cutoffs)
