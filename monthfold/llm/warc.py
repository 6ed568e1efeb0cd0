"""Web archives: write pages as WARC files, read records back, and assemble them into captures.

Tasks stream the files through pyarrow, so the folder must be accessible to pyarrow on every executor: a shared
file system, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthfold.functions.sql import union_by_name
from monthfold.llm.documents import split_by_bloom_filter
from monthfold.llm.warc_format import (
    FIELDS_TYPE,
    HTTP_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    format_fields,
    format_record,
    format_digest,
    new_record_id,
    parse_record,
    read_blocks,
)
from monthfold.operators.joins import join_skewed
from monthfold.sources.folders import materialize, qualify_path

RECORD_SCHEMA = """
    archive string, record_id string, record_type string, concurrent_to array<string>, target_uri string,
    date string, content_type string, http_status int, fields array<struct<name: string, value: string>>,
    payload_bytes long, payload_digest string, payload binary
"""
PAGE_ID_FIELD = "page-id"
NO_URL = "about:blank"
BATCH_RECORDS = 1_000
BATCH_BYTES = 8 << 20
# Number of URL bytes that count as one row towards the broadcast threshold.
URL_BYTES_PER_ROW = 128

_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one capture per (``page_id``, ``url``, ``html``) row and return each ``archive`` with its ``pages`` count.

    A capture consists of a request, a response and a metadata record with the page id, each its own gzip member.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response and
    the others get a revisit record. Each task commits one file by renaming it on completion, so task retries do
    not duplicate pages. The folder must be new or empty.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Invalid URL characters are
    percent-encoded. Null ids sort lowest, and rows that tie for the largest id are all written as responses.
    Other columns are ignored, and empty input writes no files.
    """
    folder = qualify_path(pages.sparkSession, folder)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    if filesystem.get_file_info(arrow_fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit(NO_URL)
    ).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_counts = by_digest.agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    originals = materialize(digest_counts.where("copies > 1").drop("copies"))
    lookup_rows = (
        originals.agg(
            F.sum(F.ceil(F.length("original.url") / URL_BYTES_PER_ROW))
        ).first()[0]
        or 0
    )
    joined = join_skewed(
        hashed_pages,
        originals,
        "digest",
        spread_by=["page_id", "url"],
        how="left",
        lookup_rows=lookup_rows,
    )
    original_url = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original.url")
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=folder, date=date, level=compression_level
    )
    captures = joined.select(
        "page_id", "url", "payload", "digest", original_url.alias("revisited")
    )
    return materialize(
        captures.mapInArrow(write_partition, "archive string, pages long")
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one ``RECORD_SCHEMA`` row per record.

    Payload size and hex SHA-1 are computed from the stored bytes, even when ``payloads=False`` omits the bytes
    themselves. A revisit has no payload, only its declared digest. A record without an id gets one derived from
    its file path and position. A corrupt file fails the job rather than silently dropping records.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_partition = partial(
        _read_archives, schema=to_arrow_schema(schema), payloads=payloads
    )
    return reader.load(folder).select("path").mapInArrow(read_partition, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit: ``capture_id``, ``response``, ``request`` and ``metadata``.

    Records are linked, even across files, if either references the other in WARC-Concurrent-To or if both
    reference the same third id. Metadata may also be linked through the request. A third id or a request shared
    by several captures is ambiguous and is not followed transitively, so there are never more links than the
    archives declare.

    ``request`` is null if a capture has none and the minimum if it has several; ``metadata`` lists all linked
    metadata records and may be empty. Records are deduplicated by id. Records of other types, and those not
    linked to a response, are dropped.
    """
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    kind = (
        F.when(F.col("record_type") == "revisit", "response")
        .otherwise(F.col("record_type"))
        .alias("kind")
    )
    valid_records = records.where(F.col("record_id").isNotNull()).select(
        kind, F.struct(*columns).alias("record")
    )
    capture_records = materialize(
        valid_records.where(F.col("kind").isin("response", "request", "metadata"))
    )
    record_id = F.col("record.record_id")
    referenced_id = F.explode("record.concurrent_to").alias("name")

    def join_referencing_records(record_kind: str, links: DataFrame) -> DataFrame:
        references = capture_records.where(F.col("kind") == record_kind).select(
            "*", record_id.alias("citer"), referenced_id
        )
        return join_skewed(
            references, _resolve_capture_ids(links), "name", spread_by=["citer"]
        ).drop("name", "citer")

    def record_if_kind(record_kind: str) -> Column:
        return F.when(F.col("kind") == record_kind, F.col("record"))

    def is_first_occurrence(record: Column, index: Column) -> Column:
        return F.array_position("metadata.record_id", record["record_id"]) == index + 1

    responses = capture_records.where("kind = 'response'").withColumn(
        "capture_id", record_id
    )
    response_refs = responses.select(referenced_id, "capture_id")
    candidates, _ = split_by_bloom_filter(
        capture_records.where("kind != 'response'").withColumn("name", record_id),
        response_refs,
        ["name"],
    )
    deduplicated = candidates.groupBy("name", "kind").agg(
        F.min("record").alias("record")
    )
    referenced_records = join_skewed(
        response_refs, deduplicated, "name", spread_by=["capture_id"]
    ).drop("name")

    links = response_refs.union(responses.select(record_id, "capture_id"))
    linked_records = materialize(
        union_by_name(referenced_records, join_referencing_records("request", links))
    )
    metadata = join_referencing_records(
        "metadata",
        links.union(
            linked_records.where("kind = 'request'").select(record_id, "capture_id")
        ),
    )
    by_capture = union_by_name(responses, linked_records, metadata).groupBy(
        "capture_id"
    )
    captures = by_capture.agg(
        F.min(record_if_kind("response")).alias("response"),
        F.min(record_if_kind("request")).alias("request"),
        F.sort_array(F.collect_set(record_if_kind("metadata"))).alias("metadata"),
    )
    return captures.withColumn("metadata", F.filter("metadata", is_first_occurrence))


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the captures under a folder as flat rows, resolving each revisit to its original response's payload.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``
    and ``payload``. For revisits, ``refers_to`` is the largest page id among responses with the same digest. A
    revisit whose response is not in the folder keeps its digest and has null ``refers_to``, ``payload_bytes``
    and ``payload``.
    """
    page_id_fields = F.filter(
        F.flatten("metadata.fields"), lambda field: field["name"] == PAGE_ID_FIELD
    )
    page_id = F.get(page_id_fields, 0)["value"].try_cast("long").alias("page_id")
    response_cols = [
        f"response.{name}"
        for name in ("record_type", "payload_digest", "payload_bytes", "payload")
    ]
    captures = assemble_captures(read_records(spark, folder, payloads))
    pages = materialize(
        captures.select(
            "capture_id",
            page_id,
            F.col("response.target_uri").alias("url"),
            *response_cols,
        )
    )

    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'")
    candidates, _ = split_by_bloom_filter(responses, revisits, ["payload_digest"])
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    ).alias("original")
    originals = materialize(
        candidates.groupBy("payload_digest")
        .agg(original)
        .select("payload_digest", "original.*")
    )
    # Use a sort-merge join rather than a broadcast: payloads are far larger in memory than on disk.
    unresolved = revisits.drop("payload_bytes", "payload")
    lookup = originals.hint("merge")
    resolved = join_skewed(
        unresolved, lookup, "payload_digest", spread_by=["capture_id"], how="left"
    )
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "payload",
    ]
    return resolved.unionByName(responses, allowMissingColumns=True).select(columns)


def _resolve_capture_ids(links: DataFrame) -> DataFrame:
    """Map each ``name`` to the capture with that id, or else to its only linked capture. Drop ambiguous names."""
    name, min_id = F.col("name"), F.min("capture_id")
    resolved_id = F.when(F.bool_or(name == F.col("capture_id")), name).when(
        min_id == F.max("capture_id"), min_id
    )
    return (
        links.groupBy("name")
        .agg(resolved_id.alias("capture_id"))
        .where(F.isnotnull("capture_id"))
    )


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the file system and path for a URI. Hadoop leaves paths unescaped, but pyarrow expects them escaped."""
    return arrow_fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(i, BATCH_RECORDS)
        for batch in batches
        for i in range(0, batch.num_rows, BATCH_RECORDS)
    )
    first_slice = next(slices, None)
    if first_slice is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    page_count = 0
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as archive:
        archive.write(
            gzip.compress(_build_warcinfo_record(filename, date), level, mtime=0)
        )
        for rows in itertools.chain([first_slice], slices):
            records = (
                record
                for page in rows.to_pylist()
                for record in _build_capture_records(date=date, **page)
            )
            archive.write(
                b"".join(gzip.compress(record, level, mtime=0) for record in records)
            )
            page_count += rows.num_rows
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"archive": [f"{folder}/{filename}"], "pages": [page_count]})


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", new_record_id()),
        ("WARC-Date", date),
    ]
    block = format_fields(
        [("software", "monthfold"), ("format", "WARC File Format 1.1")]
    )
    return format_record(
        [*headers, ("WARC-Filename", filename), ("Content-Type", FIELDS_TYPE)],
        block.encode(),
    )


def _build_capture_records(
    page_id: int | None,
    url: bytes,
    payload: bytes,
    digest: str,
    revisited: bytes | None,
    date: str,
) -> Iterator[bytes]:
    target = _escape_url(url)
    capture_id = new_record_id()

    def build_record(
        kind: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *extra_headers: tuple[str, str],
    ) -> bytes:
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", target),
        ]
        return format_record(
            [*headers, *extra_headers, ("Content-Type", content_type)], block
        )

    host, path = _HOST_AND_PATH.match(target).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    concurrent_header = ("WARC-Concurrent-To", capture_id)
    yield build_record(
        "request",
        new_record_id(),
        f"{HTTP_TYPE};msgtype=request",
        request,
        concurrent_header,
    )

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    response_type = f"{HTTP_TYPE};msgtype=response"
    digest_header = ("WARC-Payload-Digest", format_digest(digest))
    if revisited is None:
        yield build_record(
            "response", capture_id, response_type, http_head + payload, digest_header
        )
    else:
        refers_to_headers = ("WARC-Refers-To-Target-URI", _escape_url(revisited)), (
            "WARC-Refers-To-Date",
            date,
        )
        yield build_record(
            "revisit",
            capture_id,
            response_type,
            http_head,
            digest_header,
            ("WARC-Profile", IDENTICAL_PAYLOAD_PROFILE),
            *refers_to_headers,
        )

    metadata = format_fields([(PAGE_ID_FIELD, page_id)]).encode()
    yield build_record(
        "metadata", new_record_id(), FIELDS_TYPE, metadata, concurrent_header
    )


def _escape_url(url: bytes) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def _read_archives(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, payloads: bool
) -> Iterator[pa.RecordBatch]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, batch_bytes = [], 0
        for row in _iter_archive_rows(archive):
            rows.append(row if payloads else row | {"payload": None})
            batch_bytes += row["payload_bytes"] or 0
            if len(rows) == BATCH_RECORDS or batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_archive_rows(archive: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive)
    try:
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
            for index, (headers, block) in enumerate(read_blocks(stream)):
                row = parse_record(headers, block)
                yield row | {
                    "archive": archive,
                    "record_id": row["record_id"] or f"{archive}#{index}",
                }
    except (OSError, ValueError) as error:
        raise OSError(f"cannot read {archive}: {error}") from error
