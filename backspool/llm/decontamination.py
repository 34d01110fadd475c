"""Benchmark decontamination that tolerates changed numbers, names and units, using only DataFrame operations.

Each text is normalized to a **template**: its lowercased tokens, with every number, name and unit replaced by
a typed placeholder, or **slot**. A multi-word span such as "thirty-two" or "Mary Ann" fills one slot. Sliding
windows (n-grams) of the corpus and benchmark templates are joined on their hashes, and matches that share an
offset between a document and an item form an **alignment**. Slot bindings must be consistent within an
alignment and across merged alignments: a value repeated in the item must map to a single value in the
document, and two distinct names cannot map to the same name. All spellings of a unit count as one value.

Any capitalised word outside the common-word list is treated as a name. A change of case would defeat
this heuristic, so plain lowercase windows without slots are joined as well.
"""

from __future__ import annotations

import functools
import itertools
import json
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.columns import indices, text_or_empty, unwrap_rows, wrap_rows
from backspool.llm.lexicon import COMMON_WORDS, NAME_LIKE_WORDS, NUMBER_WORDS, UNITS
from backspool.llm.workspace import workspace
from backspool.sources.parquet import WriteResult
from backspool.sources.scratch import (
    broadcast_if_small,
    is_small,
    materialize_lookup_table,
    materialize,
)

logger = logging.getLogger(__name__)

_LETTER = r"[\p{L}\p{M}]"
_DIGITS = r"\p{N}++(?:[.,]\p{N}++){0,8}"
# Matches a word, a number with its separators, or a currency or percent sign.
_TOKEN_PATTERN = rf"{_LETTER}+|{_DIGITS}|[\p{{Sc}}%]"
_CAPITALISED_PATTERN = r"\p{Lu}\p{M}*\p{Ll}"
# Slot type codes, stored in a template alongside the hashes of ordinary words.
_NUMBER, _NAME, _UNIT = 1, 2, 3
# Bloom filter sizing for large benchmarks: maximum number of 64-bit words, and bits set per key within one word.
_MAX_FILTER_WORDS, _FILTER_BITS = 1 << 21, 4
_MATCH_KEY = ("doc", "item", "plain", "item_length")
_SIDES = ("expected", "found")


@dataclass(frozen=True)
class TemplateMatching:
    """Thresholds and word lists for template matching.

    A document matches an item if consistent alignments cover ``min_coverage`` of it, or ``min_tokens`` tokens.

    Items shorter than ``window`` are matched whole. A window needs ``min_words`` non-placeholder tokens, so a
    numeric table only matches when its values are identical. Items with fewer than ``min_words`` tokens are
    skipped because they could match any text by chance; :func:`skipped_items` returns them.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.6
    min_tokens: int = 13
    max_slot_conflicts: int = 0
    number_words: Sequence[str] = NUMBER_WORDS
    units: Sequence[Sequence[str]] = UNITS
    common_words: Sequence[str] = tuple(
        word for word in COMMON_WORDS if word not in NAME_LIKE_WORDS
    )

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and window")


def skipped_items(
    benchmark: DataFrame, config: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Return the ``benchmark`` rows, unchanged, that are too short to match, including those with null text."""
    return benchmark.filter(
        F.regexp_count(text_or_empty(), F.lit(_TOKEN_PATTERN)) < config.min_words
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's tokens matched),
    ``first_token`` and ``end_token`` (the half-open token range of the match in the document) and
    ``reparameterised`` (whether any slot value differs). Matching ignores case and punctuation. The plain match
    is reported unless the template match, which counts a multi-word number or name as one token, covers more.

    Null and empty texts never match, on either side. Null ids are reported as null. Rows are
    deduplicated by id and text, and other columns are ignored.
    """
    return (
        _match_benchmark(docs, benchmark, config).select("doc.doc_id", "*").drop("doc")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``item_id`` and ``coverage`` per row of ``docs``.

    Coverage ties go to the highest item id. See :func:`find_leaks` for null and duplicate handling.
    Duplicate rows are each flagged; an empty benchmark flags nothing.
    """
    best_match = F.max(F.struct("coverage", "item_id")).alias("best")
    per_doc = (
        _match_benchmark(docs, benchmark, config)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        docs.select(_row_key("doc_id").alias("doc"))
        .join(materialize_lookup_table(per_doc, "contaminated"), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatching = TemplateMatching()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_leaks` finds no match."""
    contaminated = materialize_lookup_table(
        _match_benchmark(docs, benchmark, config).select("doc").distinct(),
        "contaminated",
    )
    return unwrap_rows(
        wrap_rows(docs, doc=_row_key("doc_id")).join(contaminated, "doc", "left_anti")
    )


def _row_key(id_column: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias(id_column), F.xxhash64("text").alias("text_hash")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatching
) -> DataFrame:
    if n_skipped := skipped_items(benchmark, config).count():
        logger.warning(
            "skipping %d benchmark items of under %d tokens",
            n_skipped,
            config.min_words,
        )
    with workspace(docs.sparkSession, "leaks") as persist_result:
        index = materialize(
            _benchmark_windows(benchmark, config),
            "windows",
            {"widths": "collect_set(width)"},
        )
        templates = _build_templates(
            docs.select(_row_key("doc_id").alias("doc"), "text"), config
        )
        windows = _explode_windows(
            templates, sorted(index.metrics["widths"]) or [config.window]
        )
        if not is_small(index.n_rows):
            windows = _apply_bloom_filter(windows, index)
        candidates = windows.select(
            "doc",
            "start",
            "key",
            F.slice("words", F.col("start") + 1, "width").alias("found"),
        )
        matches = candidates.join(broadcast_if_small(index.read(), index.n_rows), "key")
        return persist_result(
            _covered_items(_consistent_alignments(matches, config), config)
        )


def _apply_bloom_filter(windows: DataFrame, index: WriteResult) -> DataFrame:
    """Prefilter windows with a Bloom filter of the index keys, so few non-matching rows are shuffled."""
    word_index = F.pmod(
        F.shiftright("key", 6 * _FILTER_BITS),
        F.lit(min(index.n_rows + 1, _MAX_FILTER_WORDS)),
    )
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))")
        for n in range(_FILTER_BITS)
    )
    mask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom = (
        index.read().groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    probed = windows.withColumn("word", word_index).join(F.broadcast(bloom), "word")
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask)


def _build_templates(texts: DataFrame, config: TemplateMatching) -> DataFrame:
    """Return a ``plain`` and a slotted row per text, with ``words`` (lowercased token hashes) and ``template``."""

    def word_pattern(vocabulary: Sequence[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, vocabulary)) or '(?!)'})(?!{_LETTER})"

    def is_in(word: Column, vocabulary: Sequence[str]) -> Column:
        return word.isin(*map(_xxhash64, vocabulary)) if vocabulary else F.lit(False)

    numeral = f"(?iu:{word_pattern(config.number_words)})"
    name = f"(?={_CAPITALISED_PATTERN})(?!{word_pattern([w.capitalize() for w in config.common_words])}){_LETTER}++"
    run_pattern = f"(?:{_DIGITS}|{numeral})(?:[ -]{numeral}){{0,8}}|{name}(?:[ -]{name}){{0,3}}|{_TOKEN_PATTERN}"
    has_runs = F.col("has_runs")

    def normalize_token(token: Column, position: Column) -> Column:
        word = F.col("run_words")[position]
        # Most tokens are single words starting with a-z, which is cheaper to check by comparison than by regex.
        needs_regex = (token < "a") | (token >= "{")
        is_multiword = has_runs & (token.contains(" ") | token.contains("-"))
        return (
            F.when(
                is_in(word, config.number_words)
                | (needs_regex & token.rlike(r"^\p{N}")),
                _NUMBER,
            )
            .when(is_multiword & token.rlike(f"^{numeral}"), _NUMBER)
            .when(is_in(word, [*itertools.chain(*config.units)]), _UNIT)
            .when(
                needs_regex
                & token.rlike(f"^{_CAPITALISED_PATTERN}")
                & ~is_in(word, config.common_words),
                _NAME,
            )
            .otherwise(word)
        )

    def hash_tokens(tokens_column: str) -> Column:
        return F.transform(tokens_column, lambda token: F.xxhash64(F.lower(token)))

    def make_variant(plain: bool, words: str, template: str) -> Column:
        return F.struct(
            F.lit(plain).alias("plain"),
            F.col(words).alias("words"),
            F.col(template).alias("template"),
        )

    # Texts without a number word or consecutive capitalised words have no multi-word spans, so tokenize them once.
    numeral_hashes = F.lit([*map(_xxhash64, config.number_words)]).cast("array<long>")
    has_capitalised_pair = F.col("text").rlike(
        rf"\p{{Lu}}(?<!{_LETTER}.){_LETTER}++[ -]\p{{Lu}}"
    )
    tokens, merged_tokens = (
        F.regexp_extract_all("text", F.lit(regex), 0)
        for regex in (_TOKEN_PATTERN, run_pattern)
    )
    variants = F.array(
        make_variant(True, "single_words", "single_words"),
        make_variant(False, "run_words", "slotted"),
    )
    return (
        # The German sharp s uppercases to SS, so normalize it to "ss" first.
        texts.withColumn("text", F.replace(text_or_empty(), F.lit("ß"), F.lit("ss")))
        .withColumn("tokens", tokens)
        .withColumn("single_words", hash_tokens("tokens"))
        .withColumn(
            "has_runs",
            F.arrays_overlap("single_words", numeral_hashes) | has_capitalised_pair,
        )
        .withColumn("runs", F.when(has_runs, merged_tokens).otherwise(F.col("tokens")))
        .withColumn(
            "run_words",
            F.when(has_runs, hash_tokens("runs")).otherwise(F.col("single_words")),
        )
        .withColumn("slotted", F.transform("runs", normalize_token))
        .select(*texts.drop("text").columns, F.inline(variants))
    )


def _xxhash64(word: str) -> int:
    """Hash a word to the same value as Spark's ``xxhash64``."""
    return int.from_bytes(xxhash.xxh64_digest(word.encode(), seed=42), signed=True)


def _explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode templates into one row per ``start`` and ``width``, with the window's hash as the join ``key``."""

    def hash_window(width: int) -> Column:
        tokens = (F.get("template", F.col("start") + offset) for offset in range(width))
        return F.when(F.col("width") == width, F.xxhash64("plain", "width", *tokens))

    return (
        templates.withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("start", F.explode(indices(F.size("words") - F.col("width") + 1)))
        .withColumn("key", F.coalesce(*map(hash_window, widths)))
    )


def _benchmark_windows(benchmark: DataFrame, config: TemplateMatching) -> DataFrame:
    items = _build_templates(
        benchmark.select(_row_key("item_id").alias("item"), "text").distinct(), config
    )
    items = materialize(items, "items").read()
    slot_types = F.transform(
        F.slice("template", F.col("start") + 1, "width"),
        lambda token: F.when(token.between(_NUMBER, _UNIT), token),
    )
    return (
        _explode_windows(items, range(config.min_words, config.window + 1))
        .filter(F.col("width") == F.least(F.size("words"), F.lit(config.window)))
        .withColumn("kinds", slot_types)
        .filter(F.col("width") - F.size(F.array_compact("kinds")) >= config.min_words)
        .select(
            "key",
            "item",
            "plain",
            "width",
            "kinds",
            F.size("words").alias("item_length"),
            F.col("start").alias("item_start"),
            F.slice("words", F.col("start") + 1, "width").alias("expected"),
        )
    )


def _consistent_alignments(matches: DataFrame, config: TemplateMatching) -> DataFrame:
    """Collect the item ``tokens`` covered by each consistent alignment. Set size is bounded by the item length."""
    unit_hashes = {
        _xxhash64(word): _xxhash64(spellings[0])
        for spellings in config.units
        for word in spellings
    }
    unit_map = F.from_json(F.lit(json.dumps(unit_hashes)), "map<string, long>").cast(
        "map<long, long>"
    )
    values = (
        F.coalesce(F.try_element_at(unit_map, f"token.{side}"), f"token.{side}").alias(
            side
        )
        for side in _SIDES
    )
    token = F.struct(
        (F.col("item_start") + F.col("step")).alias("place"),
        F.col("token.kinds").alias("kind"),
        *values,
    )
    return (
        matches.select(
            "*", F.posexplode(F.arrays_zip("kinds", *_SIDES)).alias("step", "token")
        )
        .groupBy(*_MATCH_KEY, (F.col("start") - F.col("item_start")).alias("shift"))
        .agg(F.collect_set(token).alias("tokens"))
        .filter(_is_consistent(F.col("tokens"), config))
    )


def _is_consistent(tokens: Column, config: TemplateMatching) -> Column:
    slots = F.filter(tokens, lambda token: token["kind"].isNotNull())
    bindings = F.array_distinct(
        F.transform(slots, lambda slot: slot.dropFields("place"))
    )
    name_bindings = F.filter(bindings, lambda binding: binding["kind"] == _NAME)
    n_value_conflicts = F.size(bindings) - F.size(
        F.array_distinct(bindings["expected"])
    )
    n_name_collisions = F.size(name_bindings) - F.size(
        F.array_distinct(name_bindings["found"])
    )
    return n_value_conflicts + n_name_collisions <= config.max_slot_conflicts


def _covered_items(alignments: DataFrame, config: TemplateMatching) -> DataFrame:
    """Merge alignments and return the best qualifying match per document and item.

    Each item position is taken from the longest alignment covering it, with ties going to the earliest.
    An inconsistent merged match qualifies only if its longest alignment alone reaches ``min_coverage``.
    """
    precedence = F.struct(F.col("length"), -F.col("shift"))
    aligned_tokens = (
        alignments.select(
            *_MATCH_KEY,
            "shift",
            F.size("tokens").alias("length"),
            F.explode("tokens").alias("token"),
        )
        .groupBy(*_MATCH_KEY, F.col("token.place").alias("place"))
        .agg(
            *(
                F.max_by(name, precedence).alias(name)
                for name in ("token", "shift", "length")
            )
        )
    )
    doc_position = F.col("place") + F.col("shift")
    n_covered = F.size("tokens")
    merged = aligned_tokens.groupBy(*_MATCH_KEY).agg(
        F.collect_list("token").alias("tokens"),
        F.max("length").alias("longest"),
        F.min(doc_position).alias("first_token"),
        (F.max(doc_position) + 1).alias("end_token"),
    )
    coverage = n_covered / F.col("item_length")
    meets_threshold = (coverage >= config.min_coverage) | (
        n_covered >= config.min_tokens
    )
    longest_meets_coverage = (
        F.col("longest") / F.col("item_length") >= config.min_coverage
    )
    has_changes = F.exists(
        "tokens", lambda token: token["expected"] != token["found"]
    ).alias("reparameterised")
    best = F.max(
        F.struct(
            coverage.alias("coverage"), "plain", "first_token", "end_token", has_changes
        )
    ).alias("best")
    matches = merged.filter(
        longest_meets_coverage
        | (meets_threshold & _is_consistent(F.col("tokens"), config))
    )
    return (
        matches.groupBy("doc", "item")
        .agg(best)
        .select("doc", "item.item_id", "best.*")
        .drop("plain")
    )
