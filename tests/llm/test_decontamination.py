"""Tests for template-based benchmark decontamination, using synthetic questions."""

import random
import re
from collections import defaultdict

from backspool.llm import decontamination, jobs
from backspool.llm.decontamination import (
    TemplateMatching,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    skipped_items,
)
from backspool.sources.scratch import materialize
from tests.builders import table, values
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, make_random_text

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION_TEMPLATE = "{} walks {} {} before lunch and {} walks {} {} after dinner. How much farther does {} walk than {} in a day?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ann", "3.5", "miles", "Tom", "Ann"
)
GERMAN_QUESTION = "Welche große Straße führt weder hinaus noch hinein, obwohl jeder sie täglich benutzt?"
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, GERMAN_QUESTION),
    (3, "name our oldest living tree"),
    (4, "why not"),
    (5, None),
    (6, ""),
]
BENCHMARK += [(7, " ".join(map(str, range(20))))]


def test_detects_reparameterised_items_only_with_consistent_slots(spark, as_if_large):
    texts = [
        f"some words first {QUESTION} and some after",
        f"{LONG_TEXT} {QUESTION_TEMPLATE.format('Émile', '1,200', 'km', 'Zoë', 'seven', 'km', 'Émile', 'Zoë')}",
        QUESTION.upper().replace(" ", "!!\n"),
        f"{GERMAN_QUESTION.upper()} Name our oldest living tree.",
        QUESTION_TEMPLATE.format("Bob", 12, "miles", "Eve", 4, "miles", "Joe", "Eve"),
        QUESTION_TEMPLATE.format("Bob", 12, "miles", "Bob", 4, "miles", "Bob", "Bob"),
        "Tom walks 12 miles before lunch and Ann sleeps, and why not?",
        " ".join(map(str, range(100, 140))),
    ]
    leaks_df = find_leaks(
        documents(spark, texts, EDGE_CASE_ROWS),
        table(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    assert values(
        leaks_df, "doc_id", "item_id", "coverage", "first_token", "reparameterised"
    ) == [
        (0, 1, 1.0, 3, False),
        (1, 1, 1.0, 120_000, True),
        (2, 1, 1.0, 0, False),
        (3, 2, 1.0, 0, False),
        (3, 3, 1.0, 13, False),
    ]


def test_slots_match_spelling_variants(spark):
    texts = [
        QUESTION_TEMPLATE.format("Bob", 5, "miles", "Eve", 1, "mile", "Bob", "Eve"),
        QUESTION_TEMPLATE.format(
            "Will", 5, "km", "Eve", 2, "kilometres", "Will", "Eve"
        ),
        QUESTION_TEMPLATE.format(
            "Mary Ann",
            "thirty-two",
            "feet",
            "Jean-Luc",
            "2 hundred",
            "ft",
            "Mary Ann",
            "Jean-Luc",
        ),
        "; ".join(
            QUESTION_TEMPLATE.format(name, 1, "m", "Eve", 2, "m", name, "Eve")
            for name in ("Bob", "Joe")
        ),
        QUESTION_TEMPLATE.format(
            "Bob", "thirty-two", "miles", "Eve", 4, "miles", "Joe", "Sue"
        ),
        QUESTION_TEMPLATE.format(
            "Bob", 3, "miles", "Eve", 4, "miles", "Joe", "Sue"
        ).replace("dinner.", "dinner, so"),
        QUESTION_TEMPLATE.format("Bob", 5, "miles", "Eve", 1, "km", "Bob", "Eve"),
    ]
    leaks_df = find_leaks(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, BENCHMARK)
    )
    assert values(leaks_df, "doc_id", "coverage", "reparameterised") == [
        (doc_id, 1.0, True) for doc_id in range(4)
    ]
    assert values(
        skipped_items(table(spark, BENCHMARK_SCHEMA, BENCHMARK)), "item_id"
    ) == [4, 5, 6]


def reference_tokens(
    text: str, with_slots: bool, config=TemplateMatching()
) -> list[tuple[str, str]]:
    """Tokenize text into (template symbol, value) pairs. Assumes only words, digits, spaces and commas."""
    canonical_units = {word: unit[0] for unit in config.units for word in unit}
    tokens = []
    previous_symbol = None
    for word in re.findall(r"\w+|,", text):
        value = symbol = word.lower()
        if with_slots and (word.isdigit() or value in config.number_words):
            symbol = "NUMBER"
        elif with_slots and value in canonical_units:
            symbol, value = "UNIT", canonical_units[value]
        elif with_slots and word.istitle() and value not in config.common_words:
            symbol = "NAME"
        if (
            symbol == previous_symbol
            and symbol in ("NUMBER", "NAME")
            and not word.isdigit()
        ):
            tokens[-1] = symbol, f"{tokens[-1][1]} {value}"
        elif word != ",":
            tokens.append((symbol, value))
        previous_symbol = symbol
    return tokens


def reference_coverage(
    doc_tokens: list[tuple], item_tokens: list[tuple], config=TemplateMatching()
) -> float:
    def is_consistent(alignment: dict[int, int]) -> bool:
        bindings = {
            (*item_tokens[item_pos], doc_tokens[doc_pos][1])
            for item_pos, doc_pos in alignment.items()
            if item_tokens[item_pos][0].isupper()
        }
        names = [doc_value for symbol, _, doc_value in bindings if symbol == "NAME"]
        return len(bindings) == len(
            {item_value for _, item_value, _ in bindings}
        ) and len(names) == len(set(names))

    window_size = min(config.window, len(item_tokens))
    alignments = defaultdict(dict)
    for item_pos in range(len(item_tokens) - window_size + 1):
        symbols = [
            symbol for symbol, _ in item_tokens[item_pos : item_pos + window_size]
        ]
        for doc_pos in range(len(doc_tokens) - window_size + 1):
            if (
                symbols
                == [symbol for symbol, _ in doc_tokens[doc_pos : doc_pos + window_size]]
                and sum(not s.isupper() for s in symbols) >= 4
            ):
                alignments[doc_pos - item_pos].update(
                    {item_pos + i: doc_pos + i for i in range(window_size)}
                )
    valid_alignments = sorted(
        (len(alignment), -offset, alignment)
        for offset, alignment in alignments.items()
        if is_consistent(alignment)
    )
    merged = {
        item_pos: doc_pos
        for _, _, alignment in valid_alignments
        for item_pos, doc_pos in alignment.items()
    }
    is_merged_match = len(merged) >= min(
        config.min_tokens, config.min_coverage * len(item_tokens)
    ) and is_consistent(merged)
    return (
        len(merged) / len(item_tokens)
        if is_merged_match
        or valid_alignments
        and valid_alignments[-1][0] >= config.min_coverage * len(item_tokens)
        else 0
    )


def test_leaks_match_brute_force_reference(spark):
    rng = random.Random(0)
    slot_values = {
        "P": ["Tom", "Ann", "Will", "Mary Jo"],
        "N": ["7", "12", "forty two"],
        "U": ["mile", "miles", "kg"],
    }

    def fill_template(template: list[str], noise_rate: float) -> str:
        bindings = {
            slot: rng.choice(slot_values[slot[0]])
            for slot in template
            if slot[0] in slot_values
        }
        noisy_tokens = (
            (
                rng.choice(slot_values[w[0]])
                if w in bindings and rng.random() < noise_rate
                else w
            )
            for w in template
        )
        words = (bindings.get(word, word) for word in noisy_tokens)
        return " ".join(
            f"{word} extra" if rng.random() < noise_rate / 5 else word for word in words
        )

    slots = ["P1", "P2", "N1", "N2", "U1"]
    templates = [
        [
            rng.choice([w, w, w, rng.choice(slots)])
            for w in make_random_text(i, 6 + 5 * i, 9).split()
        ]
        for i in range(7)
    ]
    items = [fill_template(template, 0) for template in templates]
    texts = [
        ", ".join(fill_template(templates[i % 7], i % 3 / 8) for _ in range(1 + i % 2))
        for i in range(210)
    ]
    expected = [
        (
            doc_id,
            item_id,
            max(
                reference_coverage(
                    reference_tokens(text, with_slots),
                    reference_tokens(item, with_slots),
                )
                for with_slots in (False, True)
            ),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    assert values(leaks_df, "doc_id", "item_id", "coverage") == [
        row for row in expected if row[2]
    ]
    assert 70 < leaks_df.count() < 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows_df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = decontamination._apply_bloom_filter(
        windows_df, materialize(windows_df.filter("id < 5000"), "index")
    )
    ((n_true_positives, n_false_positives),) = values(
        filtered_df, "count_if(id < 5000)", "count_if(id >= 5000)"
    )
    assert n_true_positives == 5000 and n_false_positives < 200


def test_rows_with_null_or_duplicate_ids_are_flagged_and_dropped_by_text(spark):
    leaked_rows = [
        (None, QUESTION, None, None),
        (104, QUESTION, None, None),
        (104, QUESTION, None, None),
    ]
    docs_df = documents(
        spark, [make_random_text(0, 50)], [*EDGE_CASE_ROWS, *leaked_rows]
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(None, QUESTION)])
    assert values(
        flag_contaminated(docs_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "n_items",
    ) == [(None, 1), (104, 1), (104, 1)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id", "text") == values(
        docs_df.filter(~docs_df["text"].eqNullSafe(QUESTION)), "doc_id", "text"
    )


def test_empty_tables(spark):
    assert values(
        flag_contaminated(
            documents(spark, [QUESTION]), table(spark, BENCHMARK_SCHEMA, [])
        ),
        "contaminated",
    ) == [False]
    assert drop_contaminated(
        documents(spark), table(spark, BENCHMARK_SCHEMA, BENCHMARK)
    ).isEmpty()


def test_job_flags_all_verbatim_leaks_and_few_other_documents(spark, sample_dir):
    items = [
        text.casefold()
        for text in values(
            spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text"
        )
    ]
    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    verbatim_ids = {
        doc_id
        for doc_id, text in docs
        if any(item in text.casefold() for item in items)
    }
    flagged_ids = set(
        values(
            jobs.flag_benchmark_leaks(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
