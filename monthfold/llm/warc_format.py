"""Serialization and parsing of individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FIELDS_TYPE = "application/warc-fields"
HTTP_TYPE = "application/http"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_SHA1 = re.compile(
    r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", re.IGNORECASE | re.ASCII
)

Fields = list[tuple[str, str]]


def new_record_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def format_fields(fields: Iterable[tuple[str, object]]) -> str:
    """Format fields as ``name: value`` lines, skipping None values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    )


def format_record(headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    header_text = (
        f"{VERSION}\r\n{format_fields(headers)}Content-Length: {len(block)}\r\n\r\n"
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def format_digest(hex_sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_sha1)).decode()


def parse_fields(lines: bytes) -> Fields:
    """Parse (name, value) pairs in order. A line that starts with whitespace continues the previous field."""
    fields: Fields = []
    for line in lines.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        elif colon:
            fields.append((name, value.strip()))
    return fields


def read_blocks(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        headers = [
            (name.lower(), value)
            for name, value in parse_fields(b"".join(header_lines))
        ]
        length = dict(headers).get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the last record is cut short")
        yield headers, block


def parse_record(headers: Fields, block: bytes) -> dict:
    """Parse a record into a row. ``fields`` holds its HTTP headers or the entries of a warc-fields block."""
    header_map = dict(headers)
    record_type = header_map.get("warc-type", "").lower()
    content_type = header_map.get("content-type", "")
    status_match, fields, payload = None, [], block
    if content_type.lower().startswith(HTTP_TYPE):
        http_head, payload = (*_BLANK_LINE.split(block, maxsplit=1), b"")[:2]
        start_line, _, header_lines = http_head.partition(b"\n")
        status_match = _STATUS.match(start_line)
        fields = parse_fields(header_lines)
    elif content_type.lower().startswith(FIELDS_TYPE):
        fields = parse_fields(block)
    is_revisit = record_type == "revisit"
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": record_type,
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "target_uri": header_map.get("warc-target-uri", "").strip("<>") or None,
        "date": header_map.get("warc-date"),
        "content_type": content_type or None,
        "http_status": int(status_match[1]) if status_match else None,
        "fields": fields,
        "payload_bytes": None if is_revisit else len(payload),
        "payload_digest": (
            _parse_declared_digest(header_map)
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_declared_digest(headers: dict[str, str]) -> str | None:
    match = _SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    return (
        match and (match[1] or base64.b32decode(match[2], casefold=True).hex()).lower()
    )
