"""Column expressions for lexical URL features."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from backspool.llm.columns import let

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_parts(url: Column | str) -> dict[str, Column]:
    """Parse a URL into non-null ``url``, ``host`` (ASCII-lowercased), ``path`` and ``query`` columns.

    The host includes any user name and port. Without ``://``, the host, path and query are empty.
    """
    full_url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(full_url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"url": full_url, "host": host, "path": path, "query": query}


def lexical_features() -> dict[str, Column]:
    """Return length, depth, digit ratio, entropy and count features over the columns of :func:`url_parts`."""
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "host_symbols": _count_matches(host, r"[^a-z0-9.]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": _count_matches(query, r"[^&]+"),
        "n_escapes": _count_matches(url, r"%[0-9A-Fa-f]{2}"),
    }


def suffixes() -> dict[str, Column]:
    """Return the suffixes to target-encode: the host's last label, its last two labels, and the file extension."""
    file_name = F.substring_index("path", "/", -1)
    return {
        "zone": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.when(
            file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1))
        ).otherwise(""),
    }


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for an empty text."""

    def find_run_ends(chars: Column) -> Column:
        ends = F.transform(
            chars, lambda char, i: F.when(~char.eqNullSafe(F.get(chars, i + 1)), i + 1)
        )
        return F.array_compact(ends)

    def compute_entropy(ends: Column) -> Column:
        n_characters = F.try_element_at(ends, F.lit(-1))
        probs = F.transform(
            ends,
            lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(0)))
            / n_characters,
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    return let(let(F.sort_array(F.split(text, "")), find_run_ends), compute_entropy)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))
