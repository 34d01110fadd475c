"""Restore the pages that a crawl recorded only as "not modified".

When a server answers a conditional request with 304, the archive gets a revisit record without a
payload. Its content is that of the latest earlier full response for the same canonical URL, found
with an as-of join. As in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4), that response is used
only if the validators match, and the 304's headers then update the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backspool.llm.columns import let
from backspool.llm.urls import canonical_url
from backspool.llm.warc import header
from backspool.llm.workspace import workspace
from backspool.sources.scratch import materialize_lookup_table, materialize

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, matched to the latest full response that precedes it.

    ``records`` has the schema of :func:`warc.parse_records`. A full response is a 200 that is not truncated,
    and it must be strictly earlier. The result has the revisit's ``record_id``, ``url``, ``canonical_url``
    and ``fetched_at``, the response's ``response_id`` and ``response_fetched_at``, and an ``outcome``:

    - ``validated``: the strongest shared validator matches (payload digest, then ETag, then Last-Modified);
    - ``assumed``: the two records have no validator in common;
    - ``mismatch``: the validator differs, so the crawl missed a version in between;
    - ``orphan``: there is no such response, or the revisit lacks a URL or a timestamp.

    In the first two cases ``status``, the merged ``headers`` and ``payload`` restore the page; otherwise
    they are null. Among responses with the same timestamp, the greatest record id is chosen. Repeated
    records are deduplicated, and other columns and record types are ignored.
    """
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_not_modified = F.coalesce(
        F.col("profile").contains("server-not-modified"), F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    # Record ids may be null or reused, so responses are keyed by timestamp and content hash.
    content_hash = F.xxhash64("record_id", "url", "headers", "payload").alias("content")
    with workspace(records.sparkSession, "revisits") as persist:
        events = records.select(
            canonical_url("url").alias("canonical_url"),
            "fetched_at",
            F.when(is_full, F.struct("fetched_at", "record_id", content_hash)).alias(
                "response"
            ),
            F.when(
                is_revisit, F.struct("record_id", "url", "headers", "payload_digest")
            ).alias("revisit"),
        )
        timeline = materialize(events, "timeline").read()
        matched = persist(_latest_earlier_response(timeline))
        # Drop the other records by exploding, since a filter would make Spark parse each record again.
        stored = F.struct("status", "headers", "payload_digest", "payload").alias(
            "stored"
        )
        response_array = F.when(
            is_full,
            F.array(F.struct(F.col("fetched_at").alias("since"), content_hash, stored)),
        )
        responses = records.select(F.inline(response_array))
        if (
            not timeline.groupBy("response.content")
            .count()
            .filter("count > 1 AND content IS NOT NULL")
            .isEmpty()
        ):
            # Materialize first: frequently revisited responses cause skew, and Spark only splits
            # skewed partitions when both join inputs are plain shuffles.
            responses = persist(responses.dropDuplicates(["since", "content"]))
    joined = matched.join(
        responses,
        F.expr("response.fetched_at = since AND response.content = content"),
        "left",
    )
    is_valid = _validators_agree(F.col("stored"), F.col("revisit"))
    outcome = (
        F.when(F.col("stored").isNull(), "orphan")
        .when(is_valid, "validated")
        .when(~is_valid, "mismatch")
    )
    is_usable = F.col("outcome").isin("validated", "assumed")
    return joined.withColumn("outcome", outcome.otherwise("assumed")).select(
        "revisit.record_id",
        "revisit.url",
        "canonical_url",
        "fetched_at",
        F.col("response.record_id").alias("response_id"),
        F.col("response.fetched_at").alias("response_fetched_at"),
        "outcome",
        F.when(is_usable, F.col("stored.status")).alias("status"),
        F.when(
            is_usable, merge_headers(F.col("stored.headers"), F.col("revisit.headers"))
        ).alias("headers"),
        F.when(is_usable, F.col("stored.payload")).alias("payload"),
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the headers that a 304 may update into ``stored_headers``, replacing all values of each name."""
    new_headers = F.coalesce(new_headers, F.array())
    hop_by_hop = F.split(
        F.lower(F.coalesce(header(new_headers, "connection"), F.lit(""))), r"\s*,\s*"
    )

    def is_updatable(field: Column) -> Column:
        name = F.lower(field["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~F.array_contains(hop_by_hop, name)

    def apply_updates(updates: Column) -> Column:
        def has_no_update(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(
            F.filter(F.coalesce(stored_headers, F.array()), has_no_update), updates
        )

    return let(F.filter(new_headers, is_updatable), apply_updates)


def _validators_agree(stored: Column, revisit: Column) -> Column:
    """Return whether the strongest shared validator matches, or null if there is none. ETags use weak comparison."""

    def get_digest(record: Column) -> Column:
        return F.lower(record["payload_digest"])

    def get_algorithm(record: Column) -> Column:
        return F.substring_index(get_digest(record), ":", 1)

    def get_etag(record: Column) -> Column:
        return F.regexp_replace(header(record["headers"], "etag"), "^W/", "")

    return F.coalesce(
        F.when(
            get_algorithm(stored) == get_algorithm(revisit),
            get_digest(stored) == get_digest(revisit),
        ),
        get_etag(stored) == get_etag(revisit),
        header(stored["headers"], "last-modified")
        == header(revisit["headers"], "last-modified"),
    )


def _latest_earlier_response(timeline: DataFrame) -> DataFrame:
    """As-of join each revisit in the timeline to the latest ``response`` that precedes it.

    The timeline is range-partitioned by URL and timestamp, so a skewed URL is spread over as many
    partitions as it needs. A window looks back within each partition, and each partition's last response
    is forward-filled into the following ones. Revisits sort before responses with the same timestamp.
    """
    sort_cols = ["canonical_url", "fetched_at", "response", "revisit"]
    has_join_keys = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()
    events = timeline.filter(
        F.col("revisit").isNotNull() | (F.col("response").isNotNull() & has_join_keys)
    ).distinct()
    # Range boundaries are resampled on every evaluation, so materialize the partitions before reading them twice.
    partitioned = materialize(
        events.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    ).read()
    prior_partitions = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_responses = (
        partitioned.groupBy("canonical_url", "slice")
        .agg(F.max("response").alias("last"))
        .select(
            "canonical_url",
            "slice",
            F.max("last").over(prior_partitions).alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    partition_window = Window.partitionBy("canonical_url", "slice").orderBy(
        "fetched_at", "response"
    )
    latest = F.max("response").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            materialize_lookup_table(prior_responses, "carried"),
            ["canonical_url", "slice"],
            "left",
        )
        .select(
            "canonical_url",
            "fetched_at",
            "revisit",
            F.coalesce(latest, "carried").alias("response"),
        )
        .filter("revisit IS NOT NULL")
    )
