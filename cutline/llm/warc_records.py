"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_HEADER_TERMINATOR = b"\r\n\r\n"


def _format_header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _labelled_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str, duplicate_index: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{duplicate_index}').urn}>"


def format_record(page: Mapping[str, Any], date: str, duplicate_index: int) -> bytes:
    """Serialize a page's ``page_id``, ``url`` and ``payload`` as a WARC record.

    The record is a revisit if ``refers_to`` is set. ``duplicate_index`` is the number of earlier
    records with the same id and payload, and keeps record ids unique.
    """
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = _labelled_sha1(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or UNKNOWN_URL, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _labelled_sha1(block),
        "X-Page-ID": page["page_id"],
    }
    if original_id is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["X-Refers-To-Page-ID"] = original_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Parse records written by ``format_record``. Raise ValueError on a block digest mismatch."""

    def parse_optional_int(value: str | None) -> int | None:
        return None if value is None else int(value)

    while header := stream.readline():
        while (line := stream.readline()).strip():
            header += line
        fields = _parse_header_fields(header)
        block = stream.read(int(fields["content-length"]))
        is_terminated = stream.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        if not is_terminated or _labelled_sha1(block) != fields["warc-block-digest"]:
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        yield {
            "page_id": parse_optional_int(fields.get("x-page-id")),
            "url": fields["warc-target-uri"],
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "refers_to": parse_optional_int(fields.get("x-refers-to-page-id")),
            "payload_bytes": int(_parse_header_fields(http_header)["content-length"]),
            "payload_digest": digest.hex(),
            "payload": payload if fields["warc-type"] == "response" else None,
        }
