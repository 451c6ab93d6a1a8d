"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")


class WarcFormatError(ValueError):
    """Raised for malformed WARC data. The message describes the problem."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message body without chunk sizes, chunk extensions or trailers. Content-Encoding is not decoded."""
    headers, _, body = message.partition(b"\r\n\r\n")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise WarcFormatError("broken chunks")


def serialize_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a serialized record, plus continuations if `block` exceeds `segment_bytes`. Fields set to None are omitted."""
    origin_id = _new_id()
    starts = range(0, len(block), segment_bytes)
    segment_fields = {
        "WARC-Record-ID": origin_id,
        "WARC-Segment-Number": 1 if len(starts) > 1 else None,
    }
    yield _serialize_record(fields | segment_fields, block[:segment_bytes])
    for segment_number, start in enumerate(starts[1:], start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _new_id(),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        yield _serialize_record(continuation, block[start : start + segment_bytes])


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (names lowercased) and content block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        while line := stream.readline():
            if not line.isspace():
                yield _read_record(line, stream)
    except (OSError, EOFError, zlib.error) as error:
        raise WarcFormatError("broken compression") from error


def _read_record(
    version: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    remaining_bytes = parse_int64(fields.get("content-length"))
    if (
        not version.startswith(b"WARC/")
        or remaining_bytes is None
        or remaining_bytes < 0
    ):
        raise WarcFormatError("broken header")
    # Content-Length is untrusted, so cap the size of each read to avoid a huge allocation.
    parts = []
    while remaining_bytes and (part := stream.read(min(remaining_bytes, 1 << 24))):
        parts.append(part)
        remaining_bytes -= len(part)
    if remaining_bytes:
        raise WarcFormatError("truncated record")
    return fields, b"".join(parts)


def parse_int64(field: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(field)
        if field
        and re.fullmatch("-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
        else None
    )


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers.encode(),
        len(block),
        block,
    )


def _new_id() -> str:
    return f"<{uuid.uuid4().urn}>"
