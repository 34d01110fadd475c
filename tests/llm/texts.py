"""Synthetic texts and edge-case rows for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from importlib import resources

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool import llm
from tests.builders import table
from tests.expected import assert_same_table

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "digest",
    "doc",
    "bucket",
    "rank",
    "origin",
    "score",
    "count",
    "a.b c",
]
LONG_TEXT = " ".join(f"the w{number}" for number in range(40_000))
EDGE_CASE_ROWS = [
    (101, None, None, None),
    (102, "", "en", "a"),
    (103, " \t\n", "en", "a"),
    (104, "12 + 34", None, "b"),
    (105, "twice the same row", "en", "b"),
    (105, "twice the same row", "en", "b"),
    (None, "a text without an id 🙂", "en", None),
    (106, LONG_TEXT, "en", "a"),
]


def make_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words, about a quarter of which are stop words."""
    rng = random.Random(seed)
    synthetic_words = (
        str(rng.randrange(vocab_size)).translate(
            str.maketrans("0123456789", "bcdjpqrvwx")
        )
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else f"z{word}"
        for word in synthetic_words
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None] = (), more: Iterable[tuple] = ()
) -> DataFrame:
    """Build a DataFrame from ``texts`` (IDs from 0) and the full rows in ``more``, adding ``CONFLICTING_COLUMNS``."""
    df = table(
        spark,
        DOCUMENT_SCHEMA,
        [*((doc_id, text, "en", "a") for doc_id, text in enumerate(texts)), *more],
    )
    return df.withColumns(
        {name: F.create_map(F.lit("mine"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def assert_matches_sql(
    result: DataFrame, sql_file: str, data_dir: str, source_table: str = "documents"
) -> None:
    """Run the packaged ``sql_file`` on ``source_table`` and assert that ``result`` matches on its output columns."""
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW {source_table} AS SELECT * FROM read_parquet('{data_dir}/{source_table}.parquet')"
    )
    expected = connection.sql(
        (resources.files(llm) / sql_file).read_text(encoding="utf-8")
    ).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)
