"""Credential detection and redaction, including inside arbitrarily nested encodings.

The original text is the first layer on a worklist. Each layer is scanned, and any decodable content in it is queued
as a new layer until no new layers appear. Findings are mapped back through the layers to offsets in the original text.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_text_batches, with_struct_fields
from skytally.llm.decoding import (
    BASE64_RUN,
    UNICODE_ESCAPE,
    URL_ESCAPE,
    DecodedSpan,
    unwrap,
)
from skytally.llm.words import Span, to_code_point_spans, replace_spans

# Maps each kind to a pattern that captures the secret, and the secret's minimum length.
_DETECTORS = {
    "assign": (
        re.compile(
            rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
KINDS = tuple(_DETECTORS)
OPAQUE_KIND = "opaque"
# Budget cost of mapping a span back through one decoding step, which takes about as long as scanning this many bytes.
_BYTES_PER_STEP = 64

# A text that matches none of these patterns has no findings and nothing to decode.
_PATTERNS = [
    *(pattern for pattern, _ in _DETECTORS.values()),
    URL_ESCAPE,
    UNICODE_ESCAPE,
    BASE64_RUN,
]
_PREFILTER_PATTERN = "|".join(pattern.pattern.decode() for pattern in _PATTERNS)

_SECRET_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int32()),
    ("end", pa.int32()),
    ("encodings", pa.list_(pa.string())),
    ("match_start", pa.int32()),
]
_FINDINGS_TYPE = pa.struct(
    [("secrets", pa.list_(pa.struct(_SECRET_FIELDS))), ("redacted_text", pa.string())]
)


class Secret(NamedTuple):
    """A detected secret, with its code point span (end exclusive) and its encodings (outermost first).

    Plaintext secrets also have `match_start`, the start of the full match. For an assignment, this is the key name.
    """

    kind: str
    start: int
    end: int
    encodings: list[str]
    match_start: int | None = None


def scan_for_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", decoded_bytes: int = 32 << 20
) -> DataFrame:
    """Add `secrets`, sorted by start and then kind, and `redacted_text`, with secrets replaced by `placeholder`.

    The kinds are `assign` (a value of eight or more characters assigned to a password, secret, token or API key),
    `access` (a key that starts with AKIA) and `hex` (32 or more lowercase hex digits). Plaintext secrets have empty
    `encodings`. Each encoded span has a decoding budget of `decoded_bytes` plus a multiple of its own size. A span
    that exceeds it, such as a compression bomb, is reported as `opaque` and fully redacted so nothing passes unscanned.

    Only the value of an assignment is redacted. In plaintext, the full assignment spans `match_start` to `end`.
    Null text has no secrets and stays null. Each row is scanned independently and in full, with no shuffle.
    """

    def scan_batch(texts: pa.Array) -> list[tuple]:
        findings = [([], None)] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts.cast(pa.large_binary()), _PREFILTER_PATTERN)
        ):
            text = texts[index].as_py()
            if secrets := find_secrets(text, decoded_bytes):
                spans = [(secret.start, secret.end) for secret in secrets]
                findings[index.as_py()] = secrets, replace_spans(
                    text, spans, placeholder
                )
        return findings

    scanned = with_struct_fields(
        docs, map_text_batches(docs, scan_batch, _FINDINGS_TYPE)
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def find_secrets(text: str, decoded_bytes: int = 32 << 20) -> list[Secret]:
    """Return the secrets in `text`. A secret found in several layers is reported for the outermost one."""
    data = text.encode()
    plaintext_matches = {
        (kind, match.span(1)): match for kind, match in _iter_matches(data)
    }
    findings = {finding: [] for finding in plaintext_matches}
    for decoded_span in unwrap(data, decoded_bytes):
        for kind, span, encodings in _scan_encoded_layers(
            decoded_span, decoded_bytes + 16 * len(decoded_span.data)
        ):
            findings[kind, span] = min(
                findings.get((kind, span), encodings), encodings, key=len
            )
    if not findings:
        return []
    secrets = []
    for (kind, span), (start, end) in zip(
        findings, to_code_point_spans(data, [span for _, span in findings])
    ):
        # Matches are ASCII-only, so their byte length equals their code point length.
        match_start = (
            end - len(plaintext_matches[kind, span][0])
            if (kind, span) in plaintext_matches
            else None
        )
        secrets.append(Secret(kind, start, end, findings[kind, span], match_start))
    return sorted(
        secrets,
        key=lambda secret: (
            secret.start,
            (*KINDS, OPAQUE_KIND).index(secret.kind),
            secret.end,
        ),
    )


def _iter_matches(data: bytes) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in _DETECTORS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _scan_encoded_layers(
    root: DecodedSpan, byte_budget: int
) -> Iterator[tuple[str, Span, list[str]]]:
    """Scan all layers of one encoded span breadth-first. A layer is the chain of decoding steps that produces it."""
    worklist, seen = deque([(root,)]), set()
    while worklist:
        layer = worklist.popleft()
        for kind, match in _iter_matches(layer[-1].data):
            yield kind, _to_source_span(layer, match.span(1)), [
                step.encoding for step in layer
            ]
        for inner in unwrap(layer[-1].data, byte_budget):
            # Deduplicate by content and source span to break cycles and skip equivalent unescaping orders.
            dedup_key = hashlib.sha256(inner.data).digest(), _to_source_span(
                layer, inner.source
            )
            if not inner.data or dedup_key in seen:
                continue
            seen.add(dedup_key)
            byte_budget -= len(inner.data) + _BYTES_PER_STEP * len(layer)
            if byte_budget < 0:
                yield OPAQUE_KIND, root.source, [
                    step.encoding for step in (*layer, inner)
                ]
                return
            worklist.append((*layer, inner))


def _to_source_span(layer: tuple[DecodedSpan, ...], span: Span) -> Span:
    for step in reversed(layer):
        span = step.locate(*span)
    return span
