"""Tests for WARC parsing, URL canonicalization and revisit resolution, using synthetic crawl data."""

import gzip
import random

from pyspark.sql import functions as F

from backspool.llm.revisits import resolve_revisits
from backspool.llm.urls import canonical_url
from backspool.llm.warc import parse_records, read_warc
from tests.builders import table, values

PAGE_URL = "http://example.org/a"


def record(
    record_id, second, url, http_head: str, payload: bytes | None = None, more: str = ""
) -> bytes:
    """Build a WARC response record, or a revisit record if ``payload`` is None."""
    block = f"HTTP/1.1 {http_head}\r\n\r\n".encode("latin-1") + (payload or b"")
    warc_headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": None if second is None else f"2024-03-04T00:00:{second:02}Z",
        "content-length": len(block),
    }
    header_lines = "".join(
        f"{key}: {value}\r\n"
        for key, value in warc_headers.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}{more}\r\n".encode() + block


def resolve_records(spark, records: list[bytes | None]):
    parsed_df = parse_records(
        table(spark, "record BINARY", [(raw,) for raw in records])
    )
    return resolve_revisits(
        parsed_df.withColumns(
            dict.fromkeys(["response", "slice", "outcome", "content"], F.lit(1))
        )
    )


def test_urls_are_canonicalized(spark):
    expected = {
        "HTTP://User@Example.ORG.:80": "http://example.org/",
        "<https://example.org:443/a/./b/../c/..?z=1&utm_source=x&a=2&#top>": "https://example.org/a/?a=2&z=1",
        "https://example.org:8443/%7eMe/%2f%c3%a9/100%?": "https://example.org:8443/~Me/%2F%C3%A9/100%",
        "http://[::1]:81/../x//y": "http://[::1]:81/x//y",
        " dns:example.org ": "dns:example.org",
        " ": None,
        None: None,
    }
    urls_df = table(spark, "url STRING", [(url,) for url in expected])
    assert dict(values(urls_df.select("url", canonical_url("url")))) == expected


def test_warc_files_round_trip_and_truncation_is_reported(spark, tmp_path):
    payloads = [bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n", b"", b"long " * 100_000]
    http_head = "200 OK\r\nX-Note: caf\xe9\r\n\tfolded: yes"
    records = [
        record(n, n, PAGE_URL, http_head, body) + b"\r\n\r\n"
        for n, body in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    # Deliberately truncate the last record.
    (tmp_path / "damaged.warc").write_bytes(b"".join(records)[:-100])
    raw_df = read_warc(spark, str(tmp_path))
    assert values(raw_df.filter("error IS NOT NULL"), "record_no", "error") == [
        (2, "the file ends inside a record")
    ]
    actual = values(
        parse_records(raw_df.filter("error IS NULL")),
        "int(record_id)",
        "status",
        "headers[0].value",
        "payload",
    )
    assert actual == [
        (n, 200, "café folded: yes", payloads[n]) for n in (0, 0, 0, 1, 1, 1, 2, 2)
    ]


def test_cache_validators_determine_outcome_and_only_allowed_headers_are_updated(spark):
    cached_head = '200 OK\r\nETag: "v1"\r\nLast-Modified: Monday\r\nContent-Length: 3\r\nAge: 1\r\nAge: 2'
    revisit_head = '304 Not Modified\r\netag: W/"v1"\r\nContent-Length: 0\r\nAGE: 9\r\nConnection: x-hop\r\nX-Hop: 1'
    records = [
        *[
            record(
                "old",
                10,
                PAGE_URL,
                cached_head,
                b"one",
                "WARC-Payload-Digest: sha1:ONE\r\n",
            )
        ]
        * 2,
        record("cut", 11, PAGE_URL, "200 OK", b"t", "WARC-Truncated: length\r\n"),
        record("gone", 12, PAGE_URL, "404 Not Found", b"no"),
        *[record("a", 20, "HTTP://EXAMPLE.org/a#x", revisit_head)] * 2,
        record("b", 20, PAGE_URL, '304\r\nETag: "v2"\r\nLast-Modified: Monday'),
        record("c", 20, PAGE_URL, "304\r\nLast-Modified: Monday"),
        record("d", 20, PAGE_URL, "304"),
        record(
            "e",
            20,
            PAGE_URL,
            '304\r\nETag: "v1"',
            more="WARC-Payload-Digest: sha1:TWO\r\n",
        ),
        record("f", 10, PAGE_URL, "304"),
        record("g", None, PAGE_URL, "304"),
        record(None, 20, None, "304"),
        record("nowhere", 1, None, "200 OK", b"x"),
        None,
        b"not a record",
    ]
    rows = values(
        resolve_records(spark, records),
        "record_id",
        "outcome",
        "payload",
        "transform(headers, h -> h.name || '=' || h.value)",
    )
    assert [row[:3] for row in rows] == [
        (None, "orphan", None),
        ("a", "validated", b"one"),
        ("b", "mismatch", None),
        ("c", "validated", b"one"),
        ("d", "assumed", b"one"),
        ("e", "mismatch", None),
        ("f", "orphan", None),
        ("g", "orphan", None),
    ]
    assert rows[1][3] == [
        "Last-Modified=Monday",
        "Content-Length=3",
        'etag=W/"v1"',
        "AGE=9",
    ]


def test_skewed_url_across_many_slices_matches_brute_force_search(spark, as_if_large):
    rng = random.Random(0)
    fetches = [
        (
            rng.randrange(60),
            f"r{n:03}",
            f"{PAGE_URL}{rng.choice('0000123')}",
            rng.random() < 0.06,
        )
        for n in range(400)
    ]
    records = [
        (
            record(record_id, second, url, "200", b"x")
            if is_response
            else record(record_id, second, url, "304")
        )
        for second, record_id, url, is_response in fetches
    ]
    responses = [fetch for fetch in fetches if fetch[3]]
    expected = [
        (
            record_id,
            max(
                (resp for resp in responses if resp[2] == url and resp[0] < second),
                default=(0, None),
            )[1],
        )
        for second, record_id, url, is_response in fetches
        if not is_response
    ]
    assert (
        values(resolve_records(spark, records), "record_id", "response_id") == expected
    )


def test_empty_archive_produces_empty_output(spark):
    assert resolve_records(spark, []).isEmpty()
