"""Decode one layer of URL encoding, Unicode escaping, base64 or compression, mapping offsets back to the source bytes."""

import binascii
import bisect
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from skytally.llm.words import Span


class DecodedSpan(NamedTuple):
    """The decoded `data` for the `source` span of the input. `locate` maps a span of `data` back to input offsets."""

    encoding: str
    source: Span
    data: bytes
    locate: Callable[[int, int], Span]


URL_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
UNICODE_ESCAPE = re.compile(
    rb"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nrt]"
    rb"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[a-z]{2,6};"
    # UTF-8 sequences for full-width ASCII, zero-width characters, the word joiner, the BOM and the soft hyphen.
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad"
)
# The shortest secret is 14 bytes, or 19 base64 characters. Long runs may be line-wrapped.
BASE64_RUN = re.compile(
    rb"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]*={0,2}|[A-Za-z0-9+/_-]{19,}={0,2}"
)

_FORM_ESCAPE = re.compile(URL_ESCAPE.pattern + rb"|\+")
_LINE_BREAK = re.compile(rb"\r?\n")
_BACKSLASH_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=256 << 20),
}
# Decompress in small chunks so that most of the data before a corrupt section is recovered.
_FEED_BYTES = 16


def unwrap(data: bytes, max_bytes: int) -> Iterator[DecodedSpan]:
    """Yield every candidate single-layer decoding of a span of `data`. Decompression stops just past `max_bytes`."""
    for start, end in _lines_with(URL_ESCAPE, data):
        yield _unescape("url", URL_ESCAPE, _decode_url_escape, data, start, end)
        if data.find(b"+", start, end) >= 0:
            yield _unescape("url", _FORM_ESCAPE, _decode_url_escape, data, start, end)
    for start, end in _lines_with(UNICODE_ESCAPE, data):
        yield _unescape(
            "unicode", UNICODE_ESCAPE, _decode_unicode_escape, data, start, end
        )
    for run in BASE64_RUN.finditer(data):
        # Unrelated leading characters misalign base64's four-character groups, so try all four offsets.
        encoded = _unescape("base64", _LINE_BREAK, lambda _: b"", data, *run.span())
        yield from (_decode_base64(encoded, offset) for offset in range(4))
    for magic in _COMPRESSION_MAGIC.finditer(data):
        yield _decompress(magic.lastgroup, data, magic.start(), max_bytes)


def _lines_with(pattern: re.Pattern, data: bytes) -> Iterator[Span]:
    """Yield the span of each matching line. Whole lines are decoded because a secret may be only partially escaped."""
    end = 0
    while match := pattern.search(data, end):
        end = data.find(b"\n", match.end()) + 1 or len(data)
        yield data.rfind(b"\n", 0, match.start()) + 1, end


def _decode_url_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.unhexlify(escape[1:])


def _decode_unicode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if len(escape) == 2:
        return _BACKSLASH_ESCAPES.get(escape[1:], escape[1:])
    return chr(min(int(escape[2:].strip(b"{}"), 16), 0x10FFFF)).encode(errors="replace")


def _unescape(
    encoding: str,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
    data: bytes,
    start: int,
    end: int,
) -> DecodedSpan:
    """Replace the escapes in a span, tracking source and decoded offsets of the alternating literal and escaped segments."""
    decoded, decoded_offsets, source_offsets = bytearray(), [0], [start]
    for escape in pattern.finditer(data, start, end):
        for segment in (data[source_offsets[-1] : escape.start()], replace(escape[0])):
            decoded += segment
            decoded_offsets.append(len(decoded))
        source_offsets += escape.span()
    decoded += data[source_offsets[-1] : end]

    def map_to_source(offset: int) -> Span:
        idx = bisect.bisect_right(decoded_offsets, offset) - 1
        source_pos = source_offsets[idx] + offset - decoded_offsets[idx]
        return (
            (source_offsets[idx], source_offsets[idx + 1])
            if idx % 2
            else (source_pos, source_pos + 1)
        )

    return DecodedSpan(
        encoding,
        (start, end),
        bytes(decoded),
        lambda a, b: (map_to_source(a)[0], map_to_source(b - 1)[1]),
    )


def _decode_base64(run: DecodedSpan, offset: int) -> DecodedSpan:
    encoded = run.data[offset:].rstrip(b"=").translate(_FROM_URL_SAFE)
    decoded = binascii.a2b_base64(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + b"=="
    )
    return run._replace(
        data=decoded,
        locate=lambda a, b: run.locate(offset + 4 * a // 3, offset + (4 * b + 2) // 3),
    )


def _decompress(encoding: str, data: bytes, start: int, max_bytes: int) -> DecodedSpan:
    """Decompress until EOF, corrupt data or the size limit. Any span of the result maps back to the whole stream."""
    decompressor = _DECOMPRESSORS[encoding]()
    decoded = bytearray()
    end = start
    while end < len(data) and not decompressor.eof and len(decoded) <= max_bytes:
        chunk = data[end : end + _FEED_BYTES]
        end += len(chunk)
        try:
            decoded += decompressor.decompress(chunk, max_bytes + 1 - len(decoded))
        except (zlib.error, lzma.LZMAError, OSError):
            break
    source = start, end - len(decompressor.unused_data)
    return DecodedSpan(encoding, source, bytes(decoded), lambda a, b: source)
