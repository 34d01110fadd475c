"""Salted lookup joins for skewed data, where one hot key can account for a large fraction of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backspool.llm.columns import indices
from backspool.sources.scratch import broadcast_if_small, materialize

# Approximate limit on the rows a single task receives for one key.
MAX_ROWS_PER_KEY = 1000


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, which has one row per join ``key`` with that key's row ``count`` in ``df``.

    Keys with more than ``rows_per_salt`` rows are salted across as many tasks as needed, and only their lookup
    rows are replicated. Inaccurate counts do not affect the result.
    """
    staged = materialize(
        lookup, "keys", {"n_hot": f"count_if(count > {rows_per_salt})"}
    )
    if not staged.metrics["n_hot"]:
        return df.join(staged.read(), key)
    n_salts = F.greatest(F.ceil(F.col("count") / rows_per_salt), F.lit(1)).cast("int")
    hot_keys = (
        staged.read().select(key, n_salts.alias("_n_salts")).filter("_n_salts > 1")
    )
    salt = F.coalesce(F.pmod(F.hash(*df.columns), "_n_salts"), F.lit(0))
    salted = df.join(
        broadcast_if_small(hot_keys, staged.metrics["n_hot"]), key, "left"
    ).withColumn("_salt", salt)
    replicated_lookup = staged.read().withColumn("_salt", F.explode(indices(n_salts)))
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt", "_n_salts")
