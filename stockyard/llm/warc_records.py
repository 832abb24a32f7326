"""Serialize and parse WARC 1.1 response and revisit records for HTML pages."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]")


class WarcRecord(NamedTuple):
    """A parsed WARC record. For a revisit, `payload` is None and the size and digest describe the referenced payload."""

    record_id: str
    record_type: str
    url: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def serialize(
    record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None
) -> bytes:
    """Serialize a response record, or a revisit record if `refers_to` is set to another record's id."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        **(
            {
                "WARC-Refers-To": f"<{refers_to}>",
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            }
            if refers_to
            else {}
        ),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def parse(record: bytes) -> WarcRecord:
    """Parse a WARC record. Raise ValueError if a response's payload does not match its declared size and digest."""
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    record_id = warc_headers["WARC-Record-ID"].strip("<>")
    record_type = warc_headers["WARC-Type"]
    url = warc_headers["WARC-Target-URI"]
    size = int(http_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        return WarcRecord(
            record_id,
            record_type,
            url,
            warc_headers["WARC-Refers-To"].strip("<>"),
            size,
            digest,
            None,
        )
    if (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(f"The payload of {record_id} does not match its headers.")
    return WarcRecord(record_id, record_type, url, None, size, digest, payload)


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *[f"{name}: {value}" for name, value in headers.items()]]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
