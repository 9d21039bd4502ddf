"""Build and parse WARC 1.1 records. Each record is a separate gzip member, so it can be read by byte range."""

import base64
import gzip
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

_CRLF = b"\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
# Favor write throughput over a slightly better compression ratio.
_COMPRESSION_LEVEL = 1


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def compress(data: bytes) -> bytes:
    return gzip.compress(data, _COMPRESSION_LEVEL, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        file_name,
        date,
        headers,
        _encode_fields({"software": "platterlake", "format": "WARC/1.1"}),
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit without the payload if ``refers_to`` identifies a page with the same one."""
    headers = {
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = b"HTTP/1.1 200 OK" + _CRLF + _encode_fields(http_headers) + _CRLF
    name = f"page {page_id} {sha1.hex()}"
    if refers_to is None:
        return _build_record("response", name, date, headers, block + payload)
    original_id = _make_record_id(f"page {refers_to} {sha1.hex()}", date)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "Refers-To-Page-ID": refers_to,
    }
    return _build_record("revisit", name, date, headers, block)


def parse(member: bytes) -> Record:
    """Parse a compressed record into its WARC headers and HTTP body. The gzip checksum detects corruption."""
    header_bytes, _, content = gzip.decompress(member).partition(2 * _CRLF)
    version, *lines = header_bytes.decode().split(_CRLF.decode())
    if not version.startswith("WARC/"):
        raise ValueError(f"A record begins with {version[:20]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    return Record(
        headers, content[: int(headers["Content-Length"])].partition(2 * _CRLF)[2]
    )


def _make_record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {date}').urn}>"


def _encode_fields(fields: Mapping[str, object]) -> bytes:
    return b"".join(
        f"{name}: {value}".encode() + _CRLF
        for name, value in fields.items()
        if value is not None
    )


def _build_record(
    record_type: str, name: str, date: str, headers: Mapping[str, object], block: bytes
) -> bytes:
    common_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(name, date),
        "WARC-Date": date,
    }
    header_bytes = _encode_fields(
        {**common_headers, **headers, "Content-Length": len(block)}
    )
    return compress(b"WARC/1.1" + _CRLF + header_bytes + _CRLF + block + 2 * _CRLF)
