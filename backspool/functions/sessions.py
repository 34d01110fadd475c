"""Expressions for the ledger's ``last_messages`` array, which acts as a map keyed by session alias."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_sessions(*array_cols: str) -> Column:
    """Concatenate the arrays and deduplicate by alias, keeping the last entry. Null arrays count as empty.

    Retained entries keep their order. Sorting by alias avoids a pairwise comparison; the
    single-element array only binds the sorted array to a name, so that it is evaluated once.
    """
    return F.expr(f"""transform(
            array(sort_array(transform(
                flatten(array_compact(array({", ".join(array_cols)}))),
                (entry, i) -> named_struct('alias', entry.session_alias, 'i', i, 'entry', entry)))),
            ranked -> transform(
                sort_array(transform(
                    filter(ranked, (item, i) ->
                        i + 1 = size(ranked) OR NOT item.alias <=> get(ranked, i + 1).alias),
                    item -> named_struct('i', item.i, 'entry', item.entry))),
                item -> item.entry))[0]""")


def count_entries(array_expr: str) -> Column:
    """Return the size of the array, or 0 if it is null."""
    return F.expr(f"bigint(coalesce(array_size({array_expr}), 0))")


def count_aliases(array_expr: str) -> Column:
    """Return the number of distinct non-null aliases in the array, or 0 if it is null."""
    return count_entries(f"array_distinct(array_compact({array_expr}.session_alias))")
