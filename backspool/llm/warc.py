"""Reading web archives (WARC, ISO 28500) and the HTTP responses inside them."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backspool.llm.columns import let

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from plain or gzipped archives as ``file``, ``record_no``, ``record`` and ``error``.

    A task holds one file's raw bytes in memory and extracts one record at a time. A corrupt file yields the
    valid records before the failure, followed by one row with the ``error``.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "file": pa.string(),
                "record_no": pa.int64(),
                "record": pa.binary(),
                "error": pa.string(),
            }
        )
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, n_bytes = [], 0
                for record_no, (record, error) in enumerate(
                    _records_or_error(content.as_buffer())
                ):
                    rows.append(
                        {
                            "file": file_path,
                            "record_no": record_no,
                            "record": record,
                            "error": error,
                        }
                    )
                    n_bytes += len(record or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        split_records, "file string, record_no long, record binary, error string"
    )


def _records_or_error(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        for record in _records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        ):
            yield record, None
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _records(stream: BinaryIO) -> Iterator[bytes]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with WARC/")
        lines, length = [version.rstrip()], -1
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length":
                length = int(value)
        if not 0 <= length < 2**31:
            raise ValueError("a record has no usable Content-Length")
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("the file ends inside a record")
        yield b"\r\n".join([*lines, b"", block])


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each binary ``record``; other columns are dropped.

    The result has ``record_id``, ``warc_type``, ``url``, ``fetched_at``, ``profile``, ``payload_digest``,
    ``truncated``, and the HTTP ``status``, ``headers`` (an array of name/value structs) and ``payload``.
    Transfer and content encodings are not decoded. If a block is not an HTTP response, the whole block
    becomes the payload. Missing or malformed fields are null; no rows are dropped.
    """
    warc, http = F.col("warc"), F.col("http")
    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    length = F.coalesce(
        header(warc, "content-length").try_cast("int"), F.length("record")
    )
    return (
        raw.select("record", _extract_headers(F.col("record")).alias("warc_head"))
        .withColumn("warc", _fields(F.col("warc_head")))
        .withColumn(
            "block",
            F.substr("record", F.length("warc_head") + len(_BLANK_LINE) + 1, length),
        )
        .withColumn("http", F.when(is_http, _extract_headers(F.col("block"))))
        .select(
            header(warc, "warc-record-id").alias("record_id"),
            F.lower(header(warc, "warc-type")).alias("warc_type"),
            header(warc, "warc-target-uri").alias("url"),
            header(warc, "warc-date").try_cast("timestamp").alias("fetched_at"),
            header(warc, "warc-profile").alias("profile"),
            header(warc, "warc-payload-digest").alias("payload_digest"),
            header(warc, "warc-truncated").isNotNull().alias("truncated"),
            F.regexp_extract(http, r"^HTTP/\S+ +([0-9]{3})", 1)
            .try_cast("int")
            .alias("status"),
            _fields(http).alias("headers"),
            F.substr(
                "block", F.coalesce(F.length(http) + len(_BLANK_LINE), F.lit(0)) + 1
            ).alias("payload"),
        )
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be lowercase."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def _extract_headers(message: Column) -> Column:
    """Return the bytes before the first blank line."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _fields(raw_headers: Column) -> Column:
    """Unfold and parse the header fields after the first line, falling back to Latin-1 on invalid UTF-8."""

    def parse_field(line: Column) -> Column:
        def to_struct(parts: Column) -> Column:
            name, value = (F.btrim(parts[i], F.lit(" \t")) for i in (0, 1))
            return F.struct(name.alias("name"), value.alias("value"))

        return let(F.split(line, ":", 2), to_struct)

    text = F.coalesce(
        F.try_validate_utf8(raw_headers.cast("string")),
        F.decode(raw_headers, "ISO-8859-1"),
    )
    for line_fold in ("\r\n ", "\r\n\t"):
        text = F.replace(text, F.lit(line_fold), F.lit(" "))
    return F.transform(
        F.filter(F.split(text, "\r\n"), lambda line, i: (i > 0) & line.contains(":")),
        parse_field,
    )
