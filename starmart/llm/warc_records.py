"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """The fields that identify a record: page ID, URL, capture time and hex SHA-1 payload digest."""

    page_id: int | None
    url: str | None
    date: str
    digest: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, _URI_SAFE_CHARS) if self.url else "about:blank"

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the original page instead."""

    page_id: int | None
    url: str
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each archive file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: starmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        "WARC-Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a gzipped response or revisit record. Raises if the record is corrupt."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"{headers.get('WARC-Record-ID')} is not a whole {_VERSION} record"
        )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    is_response = headers["WARC-Type"] == "response"
    return Record(
        get_int_header("WARC-Page-ID"),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        get_int_header("WARC-Refers-To-Page-ID"),
        body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    )


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    record = (
        _encode_headers(_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
