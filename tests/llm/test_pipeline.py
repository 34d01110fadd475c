"""End-to-end corpus pipeline tests with one seeded case per stage. The insult is synthetic test data."""

from collections import Counter

import corpus_pipeline
from tests.builders import table, values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_text,
)

BENCHMARK_TEXT = make_random_text(999, 30)


def write_input_tables(spark, folder, docs, labels, benchmark_items) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id BIGINT, text STRING", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, folder):
    texts = [
        f"{make_random_text(n, 40)} {'idiot' * (n < 12)} {make_random_text(n + 500, 40)}"
        for n in range(60)
    ]
    texts += [
        texts[20],
        apply_random_edits(texts[21], 0, 1),
        f"{make_random_text(70, 30)} {BENCHMARK_TEXT}",
    ]
    docs = documents(spark, texts, [(*row[:3], "a") for row in EDGE_CASE_ROWS])
    write_input_tables(
        spark,
        folder,
        docs,
        [(n, int(n < 12)) for n in range(1, 55)],
        [(0, BENCHMARK_TEXT)],
    )

    shards = corpus_pipeline.run(spark, folder)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    doc_id_counts = Counter(values(shards, "doc_id"))
    assert set(doc_id_counts) == {None, *range(12, 60), 101, 103, 104, 105, 106}
    assert set(doc_id_counts.values()) == {1, 2}
    assert values(shards, "count(DISTINCT shard)", "count(DISTINCT shard, slot)") == [
        (24, doc_id_counts.total())
    ]


def test_empty_input_produces_empty_output(spark, folder):
    write_input_tables(spark, folder, documents(spark), [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
