"""Small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null, empty and blank text, unusual whitespace, non-ASCII scripts, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r "),
    (-4, "no\u00a0break\u2003em\x1cseparator\x85next \x00nul"),
    (-5, "Ünï çödé 日本語 🛫🛬 e\u0301 İı ſ K"),
    (None, "a row without an id"),
    (None, None),
    (-6, "one id"),
    (-6, "two texts"),
    (-7, "the same row twice"),
    (-7, "the same row twice"),
]

# Names that collide with output or intermediate columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    n_words KEPT distance base_failed group point count size node label bucket text_digest class_id secrets
    redacted_text item_ids hit_spans contaminated id start end spans walk kept_text host path rule verdict
    prefix_tokens n_tokens token_ids decoded payload content turns part original
    _fields0 _doc_id0 _paths0 _group0 _fit0 _match0 _digest0 a.b
""".split()


def random_words(seed: int, n_words: int, vocabulary_size: int = 100_000) -> list[str]:
    """Generate random lowercase words of two to eight letters."""
    rng = random.Random(seed)
    digests = (
        hashlib.sha256(str(rng.randrange(vocabulary_size)).encode()).digest()
        for _ in range(n_words)
    )
    return [
        "".join(chr(97 + byte % 26) for byte in digest[: 2 + digest[-1] % 7])
        for digest in digests
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
