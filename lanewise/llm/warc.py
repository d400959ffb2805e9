"""Read and write WARC 1.1 web archives, deduplicating large payloads.

Only headers are shuffled by payload digest. One capture of a payload is written as a ``response``
and the others as ``revisit`` records that reference it. I/O goes through Spark's built-in readers
and writers, so any Hadoop file system is supported and a failed task leaves no partial output.
"""

import gzip
import io
import math
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.llm.columns import named, to_utf8_bytes
from lanewise.llm.tasks import SLICE_BYTES, make_sliced_udf
from lanewise.operators.joins import join_groups
from lanewise.sources.workspace import checkpoint, working_tables

# WARC 1.1 profile URI for a revisit whose payload digest matches that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_RECORD = "\r\n\r\n"
_TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "page_id": pa.int64(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(
    pages: DataFrame,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert pages to HTTP 200 response captures for ``write_archives``.

    The payload is the UTF-8 encoded HTML, or empty for null HTML. ``captured_at`` defaults to now.
    """
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        named(id_col).cast("bigint").alias("page_id"),
        named(url_col).alias("url"),
        F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        F.format_string(head, F.length(to_utf8_bytes(html_col)))
        .cast("binary")
        .alias("http_head"),
        to_utf8_bytes(html_col).alias("payload"),
    )


def _sanitize_header_url(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _with_digest_and_record_id(captures: DataFrame) -> DataFrame:
    """Add the payload digest and a name-based UUID that is deterministic across task retries."""
    cleaned = captures.select(
        "page_id",
        _sanitize_header_url(F.col("url")).alias("url"),
        F.coalesce("captured_at", F.lit("1970-01-01T00:00:00Z")).alias("captured_at"),
        to_utf8_bytes("http_head").alias("http_head"),
        to_utf8_bytes("payload").alias("payload"),
        F.concat(F.lit("sha1:"), F.sha1(to_utf8_bytes("payload"))).alias("digest"),
    )
    id_hash = F.md5(F.concat_ws("\n", "url", "captured_at", "digest", "page_id"))
    record_id = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return cleaned.withColumn("record_id", record_id)


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` and ``original`` of each capture to be written as a revisit."""
    candidates = headers.where(F.col("size") >= min_bytes)
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "captured_at", "record_id", "url")).alias(
                "original"
            ),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        join_groups(candidates.select("digest", "record_id"), originals, ["digest"])
        .where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _format_record() -> Column:
    """Serialize a WARC record without its trailing CRLFs, omitting null header fields."""
    is_revisit = F.col("original").isNotNull()
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("captured_at"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.captured_at"),
        "Content-Type": F.when(
            F.length("http_head") > 0, "application/http; msgtype=response"
        ),
        "Content-Length": F.length("http_head") + F.length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), "http_head", payload)


def _gzip_member(record: bytes) -> bytes:
    """Compress a record and its terminator into a gzip member, omitting the final zero byte.

    That byte is the most significant byte of the uncompressed size (ISIZE). If the record is large
    enough to make it nonzero, an empty member is appended so that the omitted byte is still zero.
    """
    member = gzip.compress(record + _END_OF_RECORD.encode(), compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 * 2**20,
    compress: bool = True,
) -> None:
    """Write one record per capture to a new directory, targeting ``archive_bytes`` per file.

    ``captures`` must have ``page_id``, ``url``, ``captured_at``, ``http_head`` and ``payload``;
    other columns are ignored. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the capture with the highest page ID becomes the response and the rest become
    revisits. Ties are broken by latest capture time, then highest record ID. Smaller payloads are
    always stored in full because they take less space than a reference.

    A null payload is written as empty, a null page ID is omitted and ranks lowest, a missing URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded. Duplicate rows produce one
    record, and empty input produces an empty archive. With ``compress``, each record is gzipped
    separately, as is conventional for random access. Compressed or not, the files keep Spark's
    part-file names, which end in ``.txt``.
    """
    with_ids = _with_digest_and_record_id(captures)
    with_sizes = with_ids.withColumn("size", F.length("payload"))
    headers = checkpoint(with_sizes.drop("http_head", "payload"))
    estimated_bytes = (
        headers.selectExpr("sum(size + octet_length(url) + 500L)").first()[0] or 1
    )
    n_archives = math.ceil(estimated_bytes / archive_bytes)
    revisits = _find_revisits(headers, min_revisit_bytes).repartition(
        n_archives, "record_id"
    )
    records = (
        with_ids.repartition(n_archives, "record_id")
        .dropDuplicates(["record_id"])
        .join(revisits.hint("shuffle_hash"), "record_id", "left")
    )
    # The text writer preserves arbitrary bytes; its line separator adds each record's final bytes.
    gzip_udf = make_sliced_udf(
        lambda batch: list(map(_gzip_member, batch.to_pylist())), "binary"
    )
    content, line_sep = (
        (gzip_udf(_format_record()), "\0")
        if compress
        else (_format_record(), _END_OF_RECORD)
    )
    records.select(content.cast("string")).write.text(path, lineSep=line_sep)


def _read_header_lines(stream: BinaryIO) -> list[bytes]:
    """Read lines up to and including the first empty line."""
    lines = [stream.readline()]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    return lines


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, b""
    for line in lines:
        if line[:1] in b" \t" and name in fields:
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name] = value.strip()
    return {
        name.decode(errors="replace").lower(): value.decode(errors="replace")
        for name, value in fields.items()
    }


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from ``parts`` split on ``_END_OF_RECORD``."""

    def __init__(self, parts: Iterator[pa.Buffer]) -> None:
        self._parts = parts
        self._current = pa.BufferReader(next(parts))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if self._current.tell() == self._current.size():
            if (part := next(self._parts, None)) is not None:
                self._current = pa.BufferReader(
                    _END_OF_RECORD.encode() + part.to_pybytes()
                )
        return self._current.readinto(buffer)


def _parse_archive(path: str, parts: Iterator[pa.Buffer]) -> Iterator[dict]:
    """Parse records using their Content-Length, since payloads may contain arbitrary bytes."""
    stream = io.BufferedReader(_ReassembledStream(parts))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _parse_header_fields(_read_header_lines(stream)[:-1])
        length = fields.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(
                f"{path} has a malformed record before byte {stream.tell()}."
            )
        if len(body := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends in the middle of a record.")
        block = io.BytesIO(body)
        is_http = fields.get("content-type", "").startswith("application/http")
        page_id = fields.get("warc-page-id", "")
        yield {
            "archive": path,
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            **{column: fields.get(name) for column, name in _TEXT_FIELDS.items()},
            "http_head": b"".join(_read_header_lines(block)) if is_http else b"",
            "payload": block.read(),
        }


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, parts in groupby(rows, itemgetter(0)):
        for record in _parse_archive(path, (part.as_buffer() for _, part in parts)):
            records.append(record)
            buffered_bytes += len(record["payload"]) + 500
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one row per record. Corrupt files raise an error.

    The columns are ``archive``, ``page_id``, ``record_type``, ``record_id``, ``url``,
    ``captured_at``, ``digest``, ``refers_to``, ``http_head`` and ``payload``. Missing fields are
    null. WARC is not splittable, so each file is read by a single task. Files named ``*.gz``, as is
    typical for crawls, are streamed and can be any size. Other files are loaded fully into memory
    and must be under 2 GB.
    """
    is_streamed = F.col("_metadata.file_name").endswith(".gz")
    whole_files = spark.read.format("binaryFile").load(path).where(~is_streamed)
    # The text reader decompresses these files without splitting them, preserving bytes and order.
    streamed = spark.read.text(path, lineSep=_END_OF_RECORD).where(is_streamed)
    parts = whole_files.select("path", "content").union(
        streamed.selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B'))", "binary(value)"
        )
    )
    return parts.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, fill_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return all records, filling each revisit's ``fill_cols`` from a response with its digest.

    ``original_page_id`` identifies that response and is null for other record types. If several
    responses match, the one with the highest page ID is used. Unmatched revisits get nulls.
    """
    records = records.withColumn("original_page_id", F.lit(None).cast("bigint"))
    originals = (
        records.where("record_type = 'response' and digest is not null")
        .groupBy("digest")
        .agg(
            F.max(
                F.struct(F.col("page_id").alias("original_page_id"), *fill_cols)
            ).alias("best")
        )
        .select("digest", "best.*")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("original_page_id", *fill_cols)
    return records.where(~is_revisit).unionByName(
        join_groups(revisits, originals, ["digest"], "left")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **options
) -> None:
    """Deduplicate the responses and revisits in ``source`` into ``target``, with new WARC headers.

    ``options`` are passed to ``write_archives``. Request and metadata records are not copied. A
    revisit with no matching response in ``source`` fails the job, as its payload would be lost.
    """
    records = read_archives(spark, source).where(
        "record_type in ('response', 'revisit')"
    )
    unmatched_error = F.raise_error(
        F.concat_ws(" ", F.lit("No response for revisit"), "record_id")
    )
    # Resolving and writing scan the records several times; materialize them to parse only once.
    with working_tables(spark) as materialize:
        resolved = resolve_revisits(materialize(records))
        captures = resolved.withColumn(
            "payload", F.coalesce("payload", unmatched_error)
        )
        write_archives(captures, target, **options)
