from __future__ import annotations

import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from monthfold.llm import queries, warc
from monthfold.operators import joins
from tests.costs import costs
from tests.llm.samples import to_multiset

# All pages and archives in this module are synthetic test data; some are deliberately malformed.
LARGE, SMALL = "é" * 500, "x" * 999
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00"
)
PAGES = [
    (1, "http://example.org/a?b#c", LARGE),
    (1, "http://example.org/a?b#c", LARGE),
    (3, "http://example.org/é d\r\nWARC-Type: forged", LARGE),
    (3, None, LARGE),
    (None, "", LARGE),
    (4, "no url", SMALL),
    (5, "http://[bad", SMALL),
    (6, "http://example.org", None),
    (7, "http://example.org", ""),
    (8, "http://example.org", EMBEDDED_WARC_HEADER),
    (9, "http://example.org", "long " * 1_000_000),
]


def brute_force(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_ref, payload


def create_pages_df(spark, pages):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "original"], F.lit(0))
    )


def make_warc_record(
    kind: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    content_type: str = "text/plain",
) -> bytes:
    concurrent_headers = "".join(
        f"WARC-Concurrent-To:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Type: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("broadcast_rows", [50_000, 0], ids=["broadcast", "salted"])
def test_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    archive_dir = str(tmp_path / "web crawl")
    assert sum(
        row.pages
        for row in warc.write_archives(
            create_pages_df(spark, PAGES), archive_dir
        ).collect()
    ) == len(PAGES)
    pages_df = warc.read_pages(spark, archive_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert to_multiset(pages_df, *columns) == to_multiset(brute_force(PAGES))
    assert to_multiset(pages_df.filter("page_id = 3"), "url") == to_multiset(
        [("about:blank",), ("http://example.org/%C3%A9%20d%0D%0AWARC-Type:%20forged",)]
    )


def test_each_record_is_its_own_gzip_member_and_archives_are_never_overwritten(
    spark, tmp_path
):
    pages_df = create_pages_df(spark, PAGES[:1])
    warc.write_archives(pages_df, str(tmp_path))
    (archive,) = tmp_path.iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types == [b"warcinfo", b"request", b"response", b"metadata"]
    assert members[1].endswith(
        b"\r\n\r\nGET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_captures_are_assembled_across_files_from_references_in_either_direction(
    spark, tmp_path
):
    response_kwargs = {
        "block": b"HTTP/1.0 404 No\nServer: x\n\nbody",
        "content_type": "application/http; msgtype=response",
    }
    first_records = [
        make_warc_record("response", "a", **response_kwargs),
        make_warc_record("request", "b-ask"),
        make_warc_record("metadata", "a-note", "a"),
    ]
    second_records = [
        make_warc_record("request", "a-ask", "a"),
        make_warc_record("metadata", "a-more", "a-ask"),
        make_warc_record("revisit", "b", "b-ask"),
    ]
    second_records += [
        make_warc_record("metadata", "both", "a", "b-ask"),
        make_warc_record("response", "c"),
        make_warc_record("request", "lost", "gone"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_records + first_records))
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    records_df = warc.read_records(spark, str(tmp_path)).withColumn(
        "kind", F.lit("clashing")
    )
    captures = {
        row.capture_id: row for row in warc.assemble_captures(records_df).collect()
    }
    assert {
        capture_id: (
            row.request and row.request.record_id,
            [record.record_id for record in row.metadata],
        )
        for capture_id, row in captures.items()
    } == {
        "<a>": ("<a-ask>", ["<a-note>", "<a-more>", "<both>"]),
        "<b>": ("<b-ask>", ["<both>"]),
        "<c>": (None, []),
    }
    response = captures["<a>"].response
    assert (response.http_status, response["fields"], response.payload) == (
        404,
        [("Server", "x")],
        b"body",
    )


def test_shared_concurrent_id_does_not_link_unrelated_records(spark, tmp_path):
    num_pages = 400
    records = [make_warc_record("request", "shared-ask")] * 400
    for i in range(num_pages):
        records += [
            make_warc_record(
                "response", f"page{i}", "crawl", *["shared-ask"] * (i % 2)
            ),
            make_warc_record("metadata", f"note{i}", f"page{i}", "crawl", "shared-ask"),
        ]
        records += [make_warc_record("request", f"ask{i}", f"page{i}", "crawl")] * (
            1 - i % 2
        )
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    with costs(spark) as metrics:
        captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
        actual = to_multiset(
            captures_df, "capture_id", "request.record_id", "metadata.record_id"
        )
    assert actual == to_multiset(
        (f"<page{i}>", "<shared-ask>" if i % 2 else f"<ask{i}>", [f"<note{i}>"])
        for i in range(num_pages)
    )
    assert metrics["shuffleWriteRecords"] < 20 * len(records)


@pytest.mark.parametrize(
    "content",
    [make_warc_record("response", "a", block=b"whole body")[:-9], b"not a record\r\n"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert warc.write_archives(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert warc.read_pages(spark, str(tmp_path)).count() == 0


def test_query_matches_brute_force(spark, data_root):
    pages = [
        tuple(row.values())
        for row in pq.read_table(data_root / "sf0.001/pages.parquet").to_pylist()
    ]
    assert to_multiset(
        queries.archived_pages(spark, str(data_root / "sf0.001"))
    ) == to_multiset(row[:-1] for row in brute_force(pages))
