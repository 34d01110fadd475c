"""Tests comparing pointer sort and the source divergence audit with pure-Python references."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backspool.llm import divergence, jobs
from backspool.llm.divergence import AuditSettings, audit_sources, count_terms
from backspool.llm.pointer_sort import WordBuffer, sort_words
from tests.builders import values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    make_random_text,
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_audit(rows: list[tuple], config: AuditSettings) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_frequencies[lang or ""].update(set(extract_terms(text)))

    def compute_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + config.scale * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    def rank_items(group_key: tuple, scores: dict[str, int]) -> list[tuple]:
        items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank)
            for rank, item in enumerate(items, start=1)
        ]

    result = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, n in doc_frequencies[lang].items()
            if n >= config.min_documents
        ]
        overall_shares = compute_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares_by_source.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocabulary)
                for other, q in shares_by_source.items()
                if other != source
            }
            excess_shares = {
                t: p[t] - overall_shares[t]
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > overall_shares[t]
            }
            result += rank_items((lang, source, "pair"), distances)
            result += rank_items((lang, source, "term"), excess_shares)[
                : config.top_terms
            ]
    return sorted(result)


def assert_sorts_terms(texts: pa.Array) -> None:
    buffer = WordBuffer.of(texts)
    order, is_run_start = sort_words(buffer)
    expected = sorted(
        (term.encode(), i)
        for i, text in enumerate(texts.to_pylist())
        for term in extract_terms(text)
    )
    sorted_words = [word.encode() for word in buffer.spellings(order).to_pylist()]
    assert list(zip(sorted_words, buffer.texts[order])) == expected
    assert is_run_start.tolist() == [
        word != previous for word, previous in zip(sorted_words, [None, *sorted_words])
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "abcdefgh",
        "abcdefg",
        "é",
        "Ü",
        "🙂",
        " ",
        "\0",
        "1",
        "_",
        "\x7f",
        "\x80",
    ]
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=20
    ),
    st.integers(1, 12),
)
def test_sorts_pointers_by_word_then_text_index(texts, n_copies):
    assert_sorts_terms(pa.array(["cut off", *texts * n_copies], pa.string()).slice(1))


def test_sorts_long_duplicate_and_presorted_words():
    words = (
        ["x" * 5000] * 100
        + ["x" * n for n in range(1, 200)]
        + sorted(make_random_text(1, 5000).split())
    )
    assert_sorts_terms(pa.array([" ".join(words), "y" * 2_000_000, "y" * 2_000_000]))


def make_mixed_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["web", "Web", "books", "é", "\U0001f642", "\uff5e", "", None]
    rows = [
        (
            i,
            make_random_text(i, rng.randrange(40), 60).title(),
            rng.choice(["en", "en", "de", "", None]),
            rng.choice(sources),
        )
        for i in range(300)
    ]
    tied_rows = [
        (400 + i, "Tied Ünd ünd tie", "fr", source) for i, source in enumerate("aabbcc")
    ]
    sparse_rows = [
        (500, None, "en", "silent"),
        (501, "one", "xx", "a"),
        (502, "other", "xx", "b"),
        (503, "x", "yy", "a"),
    ]
    return [
        *rows,
        *rows[:20],
        *tied_rows,
        (499, "tie", "fr", "d"),
        *sparse_rows,
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "bounds", [{}, {"shard_bytes": 900, "tile_terms": 16, "tile_sources": 3}]
)
def test_audit_matches_reference_regardless_of_partitioning(spark, request, bounds):
    if bounds:
        request.getfixturevalue("as_if_large")
    rows = make_mixed_corpus()
    config = AuditSettings(min_documents=3, top_terms=7, **bounds)
    assert values(
        audit_sources(documents(spark, more=rows), config)
    ) == reference_audit(rows, config)


def test_terms_are_filtered_by_per_language_document_frequency(spark):
    rows = [
        (1, "both often often often", "en", "a"),
        (2, "both abroad", "en", "b"),
        (3, "abroad", "de", "a"),
    ]
    counts_df = count_terms(documents(spark, more=rows), AuditSettings(min_documents=2))
    assert values(counts_df) == [("en", "a", "both", 1), ("en", "b", "both", 1)]


def test_term_shares_are_exact_for_large_counts(spark):
    count = 10**13 + 7
    total = 3 * 10**14 + 1
    n_terms = 10**8
    totals_df = spark.range(1).select(
        F.lit(total).alias("total"), F.lit(n_terms).alias("n_terms")
    )
    share = divergence._term_share(F.lit(count), "total", AuditSettings())
    assert values(totals_df.select(share)) == [
        1 + 10**9 * (count + 5) // (total + 5 * n_terms)
    ]


def test_empty_input_and_invalid_settings(spark):
    assert audit_sources(documents(spark)).isEmpty()
    with pytest.raises(ValueError):
        replace(AuditSettings(), smoothing=0)


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.audit_source_divergence(spark, sample_dir),
        "audit_source_divergence.sql",
        sample_dir,
    )
