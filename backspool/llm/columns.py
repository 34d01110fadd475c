"""Column expression helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the 16-byte MD5 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.md5(text_or_empty(text)))


def indices(n: Column) -> Column:
    """Return the array 0, 1, ..., n - 1, or an empty array if ``n`` is null or not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array())


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add ``columns``, avoiding name collisions with the caller's columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(rows: DataFrame, *new_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing any fields with the same name."""
    names = rows.schema["row"].dataType.names
    return rows.select(
        *(
            F.col("row")[name].alias(name)
            for name in names
            if name.lower() not in new_cols
        ),
        *new_cols,
    )
