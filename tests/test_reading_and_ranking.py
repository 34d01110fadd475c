"""Tests for pagination, row numbering and range counts on data with ties, duplicates and skew."""

import random

from pyspark.sql import functions as F

from backspool.model import EVENTS
from backspool.operators.ranking import count_between, number_rows
from backspool.operators.scans import read_page
from tests.builders import at, events, table, values


def test_pagination_is_contiguous_across_timestamp_ties(spark):
    pages, cursor = [], None
    while page := values(
        read_page(events(spark), EVENTS, cursor, 3), "row_no", "start_ts", "event_id"
    ):
        pages.append([row[2] for row in page])
        cursor = page[-1][1:]
    assert pages == [
        ["e00", "e01", "e02"],
        ["e03", "e04", "e05"],
        ["e06", "e07", "e08"],
    ]


def test_page_is_full_despite_leading_duplicates(spark):
    rows = [("a", at("12:00"))] * 100 + [("b", at("13:00")), ("c", at("14:00"))]
    page_df = read_page(
        table(spark, "event_id STRING, start_ts TIMESTAMP", rows), EVENTS, None, 2
    )
    assert values(page_df, "row_no", "event_id") == [(1, "a"), (2, "b")]


def test_skewed_group_is_numbered_across_multiple_tasks(spark, as_if_large):
    skewed_df = spark.range(9000).selectExpr(
        "greatest(id div 100, 60) AS team", "-id AS place"
    )
    numbered_df = number_rows(skewed_df, ["team"], ["team", "place"])
    row_number_sql = "row_number() OVER (PARTITION BY team ORDER BY place)"
    assert set(values(numbered_df, f"row_no = {row_number_sql}")) == {True}
    sorted_files = [file for file in numbered_df.inputFiles() if "/sorted-" in file]
    rows_per_task_df = (
        spark.read.parquet(*sorted_files).groupBy("_metadata.file_name").count()
    )
    assert max(values(rows_per_task_df, "count")) < 2000


def test_range_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    points = [rng.choice([0, 0, rng.randrange(-50, 50)]) for _ in range(600)]
    ranges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(150)]
    ranges += [(0, 0), (0, 1), (0, 1), (-1, 0)]
    counts_df = count_between(
        table(spark, "spread INT, x INT", list(enumerate(points))),
        table(spark, "lo INT, hi INT", ranges),
        {"x": F.col("lo")},
        {"x": F.col("hi")},
        "n",
    )
    assert values(counts_df) == sorted(
        (lo, hi, sum(lo <= x < hi for x in points)) for lo, hi in ranges
    )
