"""Tests comparing the salted join with a regular join."""

from pyspark.sql import functions as F

from backspool.llm.hot_keys import salted_join
from tests.builders import table, values


def test_salted_join_spreads_hot_key_without_dropping_or_duplicating_rows(
    spark, as_if_large
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 2900, 0, id % 4 + 1) AS key"
    )
    # Only the count for key 0 matches the actual row count.
    key_counts_df = table(
        spark, "key BIGINT, count BIGINT", [(0, 2900), (1, 0), (2, 500), (9, 70)]
    )
    joined_df = salted_join(skewed_df, key_counts_df, "key", 50)
    assert values(joined_df, "id", "key", "count") == values(
        skewed_df.join(key_counts_df, "key"), "id", "key", "count"
    )
    assert (
        max(
            values(
                joined_df.groupBy(F.spark_partition_id().alias("task")).agg(
                    F.count("*").alias("n")
                ),
                "n",
            )
        )
        < 1000
    )
