"""URL filter tests: check features against Python, rules against SQL, and boosted trees by held-out accuracy."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backspool.llm import jobs
from backspool.llm.url_features import lexical_features, suffixes, url_parts
from backspool.llm.url_filter import (
    ALLOW,
    BLOCK,
    BoostingConfig,
    Rule,
    drop_blocked,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from tests.builders import table, values
from tests.llm.texts import assert_matches_sql

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN, kind STRING"
# All URLs in this file are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.test/a?b",
    "://",
    "HTTP://User@WWW.Äb.TEST:80/A//b.HTML?x=1&&y=%2F#z?w",
    "a://b.test#c/d",
    "a://b.test?c/d://e",
    "x://line\nbreak.test/🙂🙂\n",
    "http://long.test/" + "ab1/" * 50_000,
]


def make_synthetic_urls(seed: int, n_urls: int) -> list[tuple]:
    """Generate labelled URLs, half of them benign. Each blocked kind differs from those in only one feature group."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(
            rng.choice("nrst") + rng.choice("aeo") for _ in range(rng.randint(4, 7))
        )

    def make_url(kind: str) -> str:
        domain_label = {
            "entropy": "".join(rng.sample(string.ascii_lowercase, 14)),
            "digits": make_word()[:4] + "".join(rng.choices("0123", k=7)),
        }.get(kind, make_word())
        tld = "tset" if kind == "zone" else "test"
        path = (
            "/".join(make_word()[:2] for _ in range(8))
            if kind == "depth"
            else f"{make_word()}/{make_word()}"
        )
        path += make_word() * 9 if kind == "length" else ""
        query = (
            "&".join("nrstae")
            if kind == "parameters"
            else rng.choice(["", f"s={make_word()}"])
        )
        return f"https://{domain_label}.{tld}/{path}.{'mht' if kind == 'extension' else 'htm'}?{query}"

    blocked_kinds = [
        "entropy",
        "digits",
        "zone",
        "depth",
        "length",
        "parameters",
        "extension",
    ]
    kinds = [rng.choice(blocked_kinds) if n % 2 else "ordinary" for n in range(n_urls)]
    return [(make_url(kind), kind != "ordinary", kind) for kind in kinds]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        table(spark, LABELLED_URL_SCHEMA, make_synthetic_urls(0, 3000)),
        BoostingConfig(max_per_class=1000),
    )


def reference_features(url: str | None) -> dict:
    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    def digit_ratio(text: str) -> float:
        return sum(character in string.digits for character in text) / max(len(text), 1)

    def count_segments(text: str, separator: str) -> int:
        return sum(map(bool, text.split(separator)))

    url = url or ""
    host_and_path, _, query = url.partition("://")[2].partition("#")[0].partition("?")
    host = host_and_path.partition("/")[0].encode().lower().decode()
    path = host_and_path[len(host) :]
    file_name = path.rpartition("/")[2]
    return {
        "url": url,
        "host": host,
        "path": path,
        "query": query,
        "length": len(url),
        "host_length": len(host),
        "path_length": len(path),
        "query_length": len(query),
        "host_depth": count_segments(host, "."),
        "path_depth": count_segments(path, "/"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_symbols": sum(
            character not in string.ascii_lowercase + string.digits + "."
            for character in host
        ),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": count_segments(query, "&"),
        "n_escapes": len(re.findall("%[0-9A-Fa-f]{2}", url)),
        "zone": host.split(".")[-1],
        "domain": ".".join(host.split(".")[-2:]),
        "extension": file_name.rpartition(".")[2].lower() if "." in file_name else "",
    }


def test_features_match_python_reference(spark):
    urls = [*EDGE_CASE_URLS, *(url for url, _, _ in make_synthetic_urls(1, 30))]
    urls_df = table(spark, "url STRING", [(url,) for url in urls]).withColumns(
        url_parts("url")
    )
    actual = (
        urls_df.withColumns({**lexical_features(), **suffixes()}).toArrow().to_pylist()
    )
    assert actual == [pytest.approx(reference_features(url)) for url in urls]


def test_model_classifies_unseen_urls_for_every_feature_group(spark, model):
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, make_synthetic_urls(2, 1400)), model
    )
    accuracy = dict(
        values(
            classified_df.groupBy("kind").agg(
                F.expr("avg(int(blocked = (verdict = 'block')))")
            )
        )
    )
    assert len(accuracy) == 8 and min(accuracy.values()) >= 0.95, accuracy
    assert model.n_examples == 2000
    assert (
        min(
            model.importances()[name]
            for name in ("zone_risk", "extension_risk", "n_parameters")
        )
        > 0.01
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark):
    rows = make_synthetic_urls(3, 200)
    fast_config = BoostingConfig(max_per_class=60, n_trees=3)
    held_out_df = table(spark, LABELLED_URL_SCHEMA, make_synthetic_urls(4, 50))
    noisy_rows = [
        *rows[::-1],
        *[rows[0]] * 100,
        (rows[1][0], False),
        (None, True),
        ("http://unlabelled.test/", None),
    ]
    scores = [
        values(
            classify_urls(held_out_df, fit_url_model(train_df, fast_config)),
            "url",
            "score",
        )
        for train_df in (
            table(spark, LABELLED_URL_SCHEMA, rows),
            table(spark, LABELLED_URL_SCHEMA, noisy_rows).repartition(7),
        )
    ]
    assert scores[0] == scores[1]


def test_longest_matching_rule_overrides_model(spark):
    rules = [
        Rule(ALLOW, "test"),
        Rule(BLOCK, "b.test", "/x"),
        Rule(ALLOW, "b.test", "/x"),
        Rule(ALLOW, "test", "/xyz"),
        Rule(ALLOW, "test", "/xyz/"),
    ]
    expected = {
        "http://A.B.test/xy": ("b.test/x", BLOCK),
        "http://b.test/xyz": ("b.test/x", BLOCK),
        "http://b.test/xyz/1": ("test/xyz/", ALLOW),
        "http://b.test/X": ("test/", ALLOW),
        "http://ab.test/x": ("test/", ALLOW),
        "http://b.test?/x": (None, BLOCK),
        "http://b.test:80/": (None, BLOCK),
        "http://attest/": (None, BLOCK),
    }
    block_all_model = fit_url_model(
        table(spark, LABELLED_URL_SCHEMA, [("http://a.test/", True)])
    )
    classified_df = classify_urls(
        table(spark, "url STRING", [(url,) for url in expected]), block_all_model, rules
    )
    assert {
        url: (rule, verdict)
        for url, rule, verdict in values(classified_df, "url", "rule", "verdict")
    } == expected
    with pytest.raises(ValueError):
        classify_urls(classified_df, block_all_model, [Rule("maybe", "test")])


def test_handles_edge_case_urls_and_conflicting_column_names(spark, model):
    user_columns = [
        "row",
        "features",
        "probability",
        "prediction",
        "suffix",
        "n_seen",
        "entropy",
        "query",
        "a.b c",
    ]
    pages = table(spark, "url STRING", [(url,) for url in EDGE_CASE_URLS * 2])
    pages = pages.withColumns(
        {name: F.lit("mine") for name in [*user_columns, "verdict"]}
    )
    classified_df = classify_urls(pages, model)
    assert classified_df.columns == [
        "url",
        *user_columns,
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    ]
    rows = classified_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_URLS) and len(set(rows)) == len(
        EDGE_CASE_URLS
    )
    assert all(
        0 <= row.score <= 1 and row.verdict == (BLOCK if row.score >= 0.5 else ALLOW)
        for row in rows
    )
    allowed_df = drop_blocked(pages, model)
    assert allowed_df.columns == pages.columns
    assert Counter(values(allowed_df, "url", "verdict")) == Counter(
        (r.url, "mine") for r in rows if r.verdict == ALLOW
    )
    assert classify_urls(pages.limit(0), model).isEmpty()


def test_allows_all_urls_when_training_data_is_empty(spark):
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, make_synthetic_urls(5, 4)),
        fit_url_model(table(spark, LABELLED_URL_SCHEMA, [])),
    )
    assert set(values(classified_df, "verdict", "score")) == {(ALLOW, 0.0)}


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = [
        "http://Casino24.test/",
        "http://best-poker.test/",
        "http://roads.test/casino",
        None,
    ]
    labels = label_by_host_words(table(spark, "url STRING", [(url,) for url in urls]))
    assert [row.blocked for row in labels.collect()] == [True, True, False, False]


def test_job_applies_rules_and_model_generalizes_to_held_out_pages(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    classified_df = jobs.judge_page_urls(spark, larger_sample_dir)
    rule_verdicts_df = classified_df.withColumn(
        "rule_verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_matches_sql(rule_verdicts_df, "url_rulings.sql", larger_sample_dir, "pages")

    pages = spark.read.parquet(f"{larger_sample_dir}/pages.parquet")
    held_out_df = (
        classified_df.filter("held_out")
        .join(pages, "page_id")
        .join(label_by_host_words(pages), "url")
    )
    accuracy = values(
        held_out_df.groupBy("blocked").agg(
            F.expr("avg(int(blocked = (score >= 0.5))) AS right")
        ),
        "right",
    )
    assert len(accuracy) == 2 and min(accuracy) >= 0.95
