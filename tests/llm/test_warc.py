"""Tests use synthetic pages and WARC archives, some of which are deliberately corrupted."""

import gzip
import random
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from lanewise.llm import warc
from lanewise.sources.tables import create_small_dataframe
from tests.llm.support import PAGES_SCHEMA, with_conflicting_columns
from tests.support import rows_of

LARGE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 50
BINARY_PAYLOAD = bytes(range(256)) * 8


def _make_captures(spark, *pages):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGES_SCHEMA)
    )
    return warc.pages_to_captures(pages_df, datetime(2024, 2, 29, tzinfo=UTC))


def _make_external_record(
    record_type: str, url: str, payload: bytes, digest: str = "sha1:AAAA"
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_record_format_conforms_to_warc_spec(spark, tmp_path):
    warc.write_archives(
        _make_captures(spark, (7, "http://example.com/a b", "é")), f"{tmp_path}/out"
    )
    (file,) = (tmp_path / "out").glob("part-*")
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1"
    assert fields.pop("WARC-Record-ID").startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2024-02-29T00:00:00Z",
        "WARC-Target-URI": "http://example.com/a%20b",
        "WARC-Page-ID": "7",
        "WARC-Payload-Digest": f"sha1:{sha1('é'.encode()).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) - 4),
    }
    assert block.endswith("Content-Length: 2\r\n\r\né\r\n\r\n".encode())


@pytest.mark.parametrize("compress", [False, True])
def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path, compress):
    bodies = [LARGE_PAYLOAD, "small", None, "x" * 3_000_000]
    pages = [(i, f"http://example.com/{i}", bodies[i % 4]) for i in range(12)]
    captures = _make_captures(spark, *pages, *pages[:2], (None, None, LARGE_PAYLOAD))
    warc.write_archives(
        captures, f"{tmp_path}/out", archive_bytes=2**21, compress=compress
    )
    records = warc.read_archives(spark, f"{tmp_path}/out")

    by_page_id = {row.page_id: row for row in records.collect()}
    revisits = {i: row for i, row in by_page_id.items() if row.record_type == "revisit"}
    assert {i: row.refers_to for i, row in revisits.items()} == {
        i: by_page_id[original].record_id
        for i, original in {None: 8, 0: 8, 4: 8, 3: 11, 7: 11}.items()
    }
    assert not any(row.payload for row in revisits.values())
    assert len({row.archive for row in by_page_id.values()}) > 1
    assert rows_of(warc.resolve_revisits(records), "page_id", "payload") == [
        (None, LARGE_PAYLOAD.encode()),
        *((i, (html or "").encode()) for i, _, html in pages),
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    pages = [(1, "a:1", "short"), (2, "a:2", "x" * 2**24), (3, "a:3", "")]
    warc.write_archives(
        _make_captures(spark, *pages), f"{tmp_path}/out", archive_bytes=2**30
    )
    (file,) = (tmp_path / "out").glob("part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [(m[:8], m[-4:]) for m in members if m] == [(b"WARC/1.1", b"\r\n\r\n")] * 3


def test_deduplicates_external_archive_with_binary_payloads(spark, tmp_path):
    records = [
        _make_external_record("response", "a:1", BINARY_PAYLOAD),
        _make_external_record("response", "a:2", BINARY_PAYLOAD),
        _make_external_record("revisit", "a:3", b""),
        _make_external_record("request", "a:4", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.deduplicate_archives(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/out")
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    assert rows_of(resolved_df, "record_type", "payload") == [
        (record_type, BINARY_PAYLOAD)
        for record_type in ("response", "revisit", "revisit")
    ]


def test_streaming_and_whole_file_reads_return_same_records(spark, tmp_path, set_conf):
    rng = random.Random(0)
    payloads = [bytes(rng.choices(b"\r\r\n\n\xff", k=n)) for n in [*range(40), 300_000]]
    payloads += [BINARY_PAYLOAD, b"\r\n\r\n"]
    records = [
        _make_external_record("response", f"a:{i:02}", body)
        for i, body in enumerate(payloads)
    ]
    archives = {
        "by record+.warc.gz": b"".join(map(gzip.compress, records)),
        "in-one.warc.gz": gzip.compress(b"".join(records)),
        "plain.warc": b"".join(records),
    }
    for name, content in (archives | {"empty.warc.gz": gzip.compress(b"")}).items():
        (tmp_path / name).write_bytes(content)
    set_conf("spark.sql.files.openCostInBytes", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert rows_of(
        warc.read_archives(spark, str(tmp_path)), "archive", "url", "payload"
    ) == [
        (f"file:{tmp_path}/{name}", f"a:{i:02}", body)
        for name in archives
        for i, body in enumerate(payloads)
    ]


def test_streams_gzip_archive_and_raises_on_truncation(spark, tmp_path, set_conf):
    content = (
        gzip.compress(_make_external_record("response", "a:1", BINARY_PAYLOAD)) * 50
    )
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    (tmp_path / "cut.warc.gz").write_bytes(content[:-99])
    set_conf("spark.sql.sources.binaryFile.maxLength", 100)
    assert warc.read_archives(spark, f"{tmp_path}/crawl.warc.gz").count() == 50
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, f"{tmp_path}/cut.warc.gz").count()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            _make_external_record("response", "a:1", BINARY_PAYLOAD)[:-99],
            "ends in the middle",
        ),
        (b"not an archive", "malformed record"),
        (_make_external_record("revisit", "a:1", b""), "No response"),
    ],
    ids=["cut", "foreign", "dangling"],
)
def test_raises_on_corrupt_archive(spark, tmp_path, content, complaint):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(PySparkException, match=complaint):
        warc.deduplicate_archives(spark, f"{tmp_path}/crawl.warc", f"{tmp_path}/out")
