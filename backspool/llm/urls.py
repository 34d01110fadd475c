"""URL canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backspool.llm.columns import let

# Captures the scheme, host, port, path and query; user info and fragments are ignored.
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::0*([0-9]*))?([^?#]*)(?:\?([^#]*))?"
# Query parameters used only to track traffic sources.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
# Percent-encoded letters, digits and "-._~", which RFC 3986 treats as equivalent to their decoded forms.
_UNRESERVED_HEX_PATTERN = r"(?i)^(3[0-9]|[46][1-9A-F]|[57][0-9A]|2D|2E|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Normalise a URL per RFC 3986, drop its fragment and tracking parameters, and sort the remaining parameters.

    The scheme and host are lowercased, default ports are dropped, dot segments are resolved and percent-encoding
    is normalised. Text that is not an absolute URL is only trimmed; blank text becomes null.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, port, path, query = (
            F.regexp_extract(text, _URL_PATTERN, group) for group in range(1, 6)
        )
        scheme = F.lower(scheme)
        is_default_port = (port == "") | F.concat(scheme, port).isin(
            "http80", "https443"
        )
        parameters = F.filter(
            F.split(_normalize_percent_encoding(query), "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
        canonical = F.concat(
            scheme,
            F.lit("://"),
            F.rtrim(F.lower(host), F.lit(".")),
            F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
            _remove_dot_segments(_normalize_percent_encoding(path)),
            F.regexp_replace(
                F.array_join(F.sort_array(parameters), "&"), r"^(?=.)", "?"
            ),
        )
        return F.when(text.rlike(_URL_PATTERN), canonical).otherwise(
            F.nullif(text, F.lit(""))
        )

    return let(F.btrim(url, F.lit(" \t\r\n<>")), canonicalize)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, i: Column) -> Column:
        digits = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(i == 0, part)
            .when(
                part.rlike(_UNRESERVED_HEX_PATTERN),
                F.concat(F.unhex(digits).cast("string"), rest),
            )
            .when(
                part.rlike("^[0-9A-Fa-f]{2}"),
                F.concat(F.lit("%"), F.upper(digits), rest),
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
        ),
    )
