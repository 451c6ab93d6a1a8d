import base64
import bz2
import gzip
import lzma
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import secret_scan
from skytally.llm.decoding import DecodedSpan
from skytally.llm.queries import secret_findings
from skytally.llm.secret_scan import KINDS, Secret, find_secrets, scan_for_secrets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    sha256,
    read_parquet_rows,
    sort_rows,
)

# All credentials in this file are fake test values.
SECRET_ASSIGNMENT = "password=made-up-value"
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04X" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: ENCODERS["url"](lzma.compress(data)),
}
FRAGMENTS = [
    "PassWord",
    "toKen",
    "api_key",
    "ſecret",
    *"\"' :=é\n",
    "AKIA",
    "A1B2C3",
    "0123456789abcdef",
    "x",
]


def find_plaintext_secrets(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (match.span(group), 0)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    findings += [
        (match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        (match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        (KINDS[kind], *span)
        for span, kind in sorted(findings, key=lambda item: (item[0][0], item[1]))
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_secrets_match_regex_reference(text):
    assert [
        secret[:3] for secret in find_secrets(text) if not secret.encodings
    ] == find_plaintext_secrets(text)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_finds_secret_within_encoded_span_for_nested_encodings(encodings):
    encoded = SECRET_ASSIGNMENT.encode()
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    secrets = find_secrets(f"é🛫 ({encoded.decode()}) end")
    assert "assign" in {secret.kind for secret in secrets}
    assert all(4 <= secret.start < secret.end <= 4 + len(encoded) for secret in secrets)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é ?token%3Dmade%2Dup%2Dvalue&x=1", Secret("assign", 11, 28, ["url"])),
        ("token%2525253Dmade-up-value", Secret("assign", 14, 27, ["url"] * 4)),
        ("token+%3D+%22made-up-value%22", Secret("assign", 13, 26, ["url"])),
        ('{\\"secret\\": \\"made-up-value\\"}', Secret("assign", 15, 28, ["unicode"])),
        ("ｔｏ\u200bken＝made-up-value", Secret("assign", 7, 20, ["unicode"])),
        (
            f"see {base64.b64encode(SECRET_ASSIGNMENT.encode()).decode()}",
            Secret("assign", 16, 34, ["base64"]),
        ),
        (
            f"a/{base64.b64encode(SECRET_ASSIGNMENT.encode()).decode()}",
            Secret("assign", 14, 32, ["base64"]),
        ),
        (
            base64.encodebytes(b"." * 45 + SECRET_ASSIGNMENT.encode()).decode(),
            Secret("assign", 72, 91, ["base64"]),
        ),
    ],
)
def test_spans_map_back_to_encoded_characters(text, expected):
    assert find_secrets(text) == [expected]


def test_scans_readable_prefix_of_truncated_stream():
    stream = gzip.compress(
        f"{SECRET_ASSIGNMENT} {' '.join(random_words(1, 300))}".encode()
    )[:400]
    assert [
        secret.encodings for secret in find_secrets(base64.b64encode(stream).decode())
    ] == [["base64", "gzip"]]


def test_reports_entire_decompression_bomb_as_opaque():
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 5_000_000))).decode()
    secrets = find_secrets(f"x {bomb} y", decoded_bytes=100_000)
    assert [secret[:3] for secret in secrets] == [("opaque", 2, 2 + len(bomb))]


def test_decodes_deep_nesting_and_reports_excessive_nesting_as_opaque():
    assert [
        len(secret.encodings)
        for secret in find_secrets(f"token&{'amp;' * 299}#61;made-up-value")
    ] == [300]
    assert [
        secret.kind
        for secret in find_secrets(f"token&{'amp;' * 3_000}#61;made-up-value")
    ] == ["opaque"]


def test_decoding_cycle_visits_each_layer_once(monkeypatch):
    visited = []

    def fake_unwrap(data, max_bytes):
        visited.append(data)
        yield DecodedSpan(
            "mirror",
            (0, len(data)),
            data[::-1],
            lambda start, end: (len(data) - end, len(data) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", fake_unwrap)
    assert find_secrets(SECRET_ASSIGNMENT[::-1]) == [
        Secret("assign", 0, 13, ["mirror"])
    ]
    assert len(visited) <= 4


def test_redacts_all_secrets_and_leaves_other_rows_unchanged(spark):
    long_text = " ".join(random_words(1, 200_000))
    raw_texts = [
        f"{long_text} {SECRET_ASSIGNMENT}",
        f'token: "{"ab12" * 10}", AKIA{"X" * 12}',
        "ｔｏｋｅｎ＝made-up-value!",
    ]
    redacted_texts = [f"{long_text} password=*", 'token: "*", *', "ｔｏｋｅｎ＝*!"]
    scanned_df = scan_for_secrets(
        spark.createDataFrame(
            EDGE_CASE_ROWS + list(enumerate(raw_texts)), DOCUMENT_SCHEMA
        ),
        placeholder="*",
    )
    assert sort_rows(scanned_df.select("doc_id", "redacted_text")) == sort_rows(
        EDGE_CASE_ROWS + list(enumerate(redacted_texts))
    )


def test_findings_list_full_matches_ordered_by_start_offset(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), "", ""),
        (f"é🛫 {SECRET_ASSIGNMENT}", (1, 0, 0), "assign:3:25", ""),
        (f'"Token" : "{"ab12" * 8}"', (1, 0, 1), "assign:1:43,hex:11:43", ""),
        (
            f"AKIA{'X' * 12}TOKEN=made-up-value",
            (1, 1, 0),
            "access:0:21,assign:16:35",
            "",
        ),
        (
            f"secret=short {SECRET_ASSIGNMENT} token%3Dmade-up-value",
            (1, 0, 0),
            "assign:13:35",
            ",url_assign:44:57",
        ),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents")
    expected = [
        (doc_id, *counts, sha256(plaintext), plaintext + encoded)
        for doc_id, (_, counts, plaintext, encoded) in enumerate(cases)
    ]
    assert sort_rows(secret_findings(spark, str(tmp_path))) == sort_rows(expected)


def test_sample_matches_regex_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        findings = find_plaintext_secrets(text, group=0)
        serialized = ",".join(":".join(map(str, secret)) for secret in findings)
        expected.append(
            (
                doc_id,
                *([kind for kind, *_ in findings].count(name) for name in KINDS),
                sha256(serialized),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(secret_findings(spark, sample_dir)) == sort_rows(expected)
