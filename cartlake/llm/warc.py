"""Read WARC files (ISO 28500) into one row per record, with the HTTP status, headers and payload parsed."""

import gzip
import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from itertools import takewhile
from typing import BinaryIO
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.frames import as_struct
from cartlake.llm.batches import Batches, map_batches

RECORD_SCHEMA = """record_id string, record_type string, url string, canonical_url string, date timestamp,
    profile string, payload_digest string, is_truncated boolean, status int,
    headers array<struct<name: string, value: string>>, payload binary, error string"""

_BATCH_BYTES = 1 << 22
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM = re.compile(r"(utm_[a-z]+|gclid|fbclid)(=|$)")
_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")


def _normalize_escape(escape: re.Match) -> str:
    character = chr(int(escape[0][1:], 16))
    return character if character in _UNRESERVED else escape[0].upper()


def _remove_dot_segments(path: str) -> str:
    """Resolve ``.`` and ``..`` in an absolute path. Keep empty segments, which may identify another resource."""
    segments = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    if path.endswith(("/.", "/..")):
        segments.append("")
    return "/" + "/".join(segments)


def canonical_url(url: str | None) -> str | None:
    """Return the canonical form of a URL, or None if it is not a valid absolute URL.

    Applies RFC 3986 section 6 normalization, then drops the fragment and tracking parameters
    and sorts the remaining parameters by name.
    """
    try:
        parts = urlsplit(_ESCAPE.sub(_normalize_escape, (url or "").strip("<> ")))
    except ValueError:
        return None
    host = (
        parts.netloc.rpartition("@")[2]
        .lower()
        .removesuffix(_DEFAULT_PORTS.get(parts.scheme, ""))
        .rstrip(":.")
    )
    if not parts.scheme or not host:
        return None
    path = _remove_dot_segments(parts.path) if "/." in parts.path else parts.path
    params = [
        param
        for param in parts.query.split("&")
        if param and not _TRACKING_PARAM.match(param)
    ]
    query = "&".join(sorted(params, key=lambda param: param.partition("=")[0]))
    return urlunsplit((parts.scheme, host, path or "/", query, ""))


def _fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse header fields up to the first empty line. Indented lines continue the previous field."""
    fields = []
    for line in takewhile(lambda line: line.strip(b"\r\n"), stream):
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_date(text: str) -> datetime | None:
    try:
        date = datetime.fromisoformat(text)
        return date.astimezone(UTC) if date.tzinfo else date.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        return None


def _parse_record(stream: BinaryIO) -> dict:
    fields = {name.lower(): value for name, value in _fields(stream)}
    if (
        not (length := fields.get("content-length", "")).isdecimal()
        or int(length) >= 1 << 31
    ):
        raise ValueError("a record has no usable Content-Length")
    block = stream.read(int(length))
    message = BytesIO(block)
    status_match = _STATUS_LINE.match(block)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower() or None,
        "url": fields.get("warc-target-uri"),
        "canonical_url": canonical_url(fields.get("warc-target-uri")),
        "date": _parse_date(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile"),
        "payload_digest": fields.get("warc-payload-digest"),
        "is_truncated": "warc-truncated" in fields or len(block) < int(length),
        "status": status_match and int(status_match[1]),
        "headers": _fields(message)[1:] if status_match else [],
        "payload": message.read(),
    }


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.GzipFile(fileobj=BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with a WARC version")
            yield _parse_record(stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse records from the ``content`` column, which holds one plain or gzipped WARC file per row.

    Null or empty content yields no records. A corrupt file yields the records parsed so far, followed by
    one row with only ``error`` set. Unparseable dates and URLs become null. Payloads are not decoded.
    """
    schema = to_arrow_schema(as_struct(RECORD_SCHEMA))

    def parse_batches(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for content in (
            content.as_py() or b"" for batch in batches for content in batch["content"]
        ):
            for record in _iter_records(content):
                buffer.append(record)
                if (
                    buffered_bytes := buffered_bytes
                    + 1024
                    + len(record.get("payload", b""))
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(
        files.select(col("content").cast("binary")), parse_batches, RECORD_SCHEMA
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path``. Tasks load one whole file at a time, so each must be under 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))
