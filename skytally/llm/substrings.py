"""Exact substring deduplication by compacting the de Bruijn graph of a corpus.

Each word k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1, so a document
is a walk. A node visited more than once is a junction unless all visits use the same incoming and outgoing edges.
A path cannot branch between two junctions, so every walk that enters it follows it to the end. Joining the
junctions back to the walks therefore compacts every such path in one step, regardless of length (Minkin, Pham and
Medvedev, 2017). A path traversed more than once is a repeated passage.

Shuffling every node would move several times the corpus size. Instead, consecutive nodes that share a minimizer
(their short n-gram with the smallest hash) are first grouped into a stretch, also known as a super-k-mer. All visits
to a node have the same minimizer, so if all stretches for a minimizer are identical, none contains a junction. Only
the remaining stretches are expanded into nodes.

Nodes are identified by 64-bit hashes. Each path is verified with a SHA-256 digest of its source words, so a node
hash collision cannot cause a false removal.
"""

import hashlib
import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    map_text_batches,
    aggregate_by_key,
    unique_column_name,
    with_struct_fields,
)
from skytally.llm.words import (
    TokenizedTexts,
    to_code_point_spans,
    build_list_array,
    merge_spans,
    replace_spans,
    expand_counts,
)
from skytally.sources.storage import materialize

# Sentinel context for a visit at the start or end of a walk.
_END_OF_WALK = 0
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# A word `span` is packed into one int64 (start in the high bits, length in the low), halving the shuffled span lists.
_VISIT_TYPE = pa.struct(
    [("id", pa.int64()), ("context", pa.int64()), ("span", pa.int64())]
)
_PATH_TYPE = pa.struct([("id", pa.binary()), ("span", pa.int64())])
_SPAN_START_MULTIPLIER = 1 << 32
_REMOVAL_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        (
            "removed_spans",
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        ),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by an n-gram of `window_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first and any repeats within a document. Adds `n_words`, `n_removed`, `removed_spans` (code point offsets,
    end exclusive) and `kept_text` (the text with those spans removed).

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a separate document:
    `doc_id` may be null or duplicated, and two identical rows count as repeats. Empty input returns no rows.
    """
    if window_words < 2:
        raise ValueError("an edge needs at least two words")
    paths = _find_repeated_paths(docs.select("doc_id", "text"), window_words)
    paths_col = unique_column_name(docs, "paths")
    docs = _with_spans(docs, paths, paths_col, "left")
    return with_struct_fields(
        docs, map_text_batches(docs, _remove_passages, _REMOVAL_TYPE, F.col(paths_col))
    ).drop(paths_col)


def _find_repeated_paths(docs: DataFrame, k: int) -> DataFrame:
    """Return each document's word spans for the non-branching paths that are traversed more than once."""

    def explode_visits(
        df: DataFrame, extract_fn, element_type: pa.DataType, *extra_cols: Column
    ) -> DataFrame:
        visits = map_text_batches(
            df, partial(extract_fn, k=k), pa.list_(element_type), *extra_cols
        )
        return df.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(visits)
        )

    is_repeated = F.count("*") > 1
    is_branching = is_repeated & (
        (F.min("context") != F.max("context")) | (F.min("context") == _END_OF_WALK)
    )

    # Materialize the stretches so their shuffle data is no longer needed by the time the texts are shuffled.
    stretches = materialize(
        _spans_having(
            explode_visits(docs, _split_by_minimizer, _VISIT_TYPE), is_branching
        )
    )
    nodes = explode_visits(
        _with_spans(docs, stretches, "spans"), _nodes, _VISIT_TYPE, F.col("spans")
    )
    paths = explode_visits(
        _with_spans(docs, _spans_having(nodes, is_branching), "spans"),
        _compact_paths,
        _PATH_TYPE,
        F.col("spans"),
    )
    return _spans_having(paths, is_repeated)


def _spans_having(visits: DataFrame, condition: Column) -> DataFrame:
    """Keep the ids whose visits satisfy an aggregate condition, and collect their spans per document."""
    matching_ids = aggregate_by_key(visits, "id", condition.alias("chosen")).where(
        "chosen"
    )
    spans = F.sort_array(F.collect_set("span")).alias("spans")
    return (
        visits.join(matching_ids, "id", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(spans)
    )


def _with_spans(
    docs: DataFrame, spans: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join spans to their documents. The join key stays an expression so these joins reuse one shuffle of the texts."""
    doc_id_col = unique_column_name(docs, "doc_id")
    text_hash_col = unique_column_name(docs, "text_hash")
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(text_hash_col)
    )
    return docs.join(
        spans.toDF(doc_id_col, text_hash_col, output_col), join_condition, how
    ).drop(doc_id_col, text_hash_col)


def _split_by_minimizer(texts: pa.Array, k: int) -> pa.Array:
    """Split each walk into stretches of consecutive nodes that share the same minimizer occurrence."""
    words = TokenizedTexts(texts)
    minimizer_words = (k + 2) // 3
    text_indices, positions = expand_counts(
        np.where(words.counts >= k, words.counts - k + 2, 0)
    )
    n_ngrams = max(0, len(words) - minimizer_words + 1)
    ngram_hashes = words.hash_runs(
        slice(0, n_ngrams), slice(minimizer_words, minimizer_words + n_ngrams)
    )
    sort_keys = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(n_ngrams, dtype=np.uint64)
    minimizers = (
        _sliding_minimum(sort_keys, k - minimizer_words)[
            words.first[text_indices] + positions
        ]
        & _LOW_32_BITS_MASK
    ).view("i8")
    first = np.flatnonzero(np.diff(minimizers, prepend=-1))
    last = np.flatnonzero(np.diff(minimizers, append=-1))
    return _build_visits(
        words,
        ngram_hashes[minimizers[first]],
        text_indices[first],
        positions[first],
        positions[last] + k - 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _nodes(texts: pa.Array, stretches: pa.ListArray, k: int) -> pa.Array:
    """Expand the given stretches into one visit per node."""
    words = TokenizedTexts(texts)
    starts, lengths = np.divmod(stretches.flatten().to_numpy(), _SPAN_START_MULTIPLIER)
    stretch_indices, node_offsets = expand_counts(lengths - k + 2)
    text_indices = expand_counts(stretches.value_lengths().to_numpy())[0][
        stretch_indices
    ]
    positions = starts[stretch_indices] + node_offsets
    batch_positions = words.first[text_indices] + positions
    return _build_visits(
        words,
        words.hash_runs(batch_positions, batch_positions + k - 1),
        text_indices,
        positions,
        positions + k - 1,
    )


def _build_visits(
    words: TokenizedTexts,
    ids: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Group visits by text. The context hash adds one word on each side to capture the incoming and outgoing edges."""
    is_interior = (starts > 0) & (ends < words.counts[text_indices])
    text_offsets = words.first[text_indices]
    contexts = np.where(
        is_interior,
        words.hash_runs(
            text_offsets + starts - is_interior, text_offsets + ends + is_interior
        ),
        _END_OF_WALK,
    )
    fields = [
        ids.view(np.int64),
        contexts.view(np.int64),
        starts * _SPAN_START_MULTIPLIER + ends - starts,
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, type=_VISIT_TYPE),
        text_indices,
        len(words.texts),
    )


def _compact_paths(
    texts: pa.Array, junctions: pa.ListArray, k: int
) -> list[list[tuple]]:
    """Compact each walk into paths between consecutive junctions, each keyed by a digest of its words."""
    paths = []
    for text, nodes in zip(texts.cast(pa.large_binary()).to_pylist(), junctions):
        words, starts = (
            text.split(),
            (nodes.values.to_numpy() // _SPAN_START_MULTIPLIER).tolist(),
        )
        spans = [
            (start, next_start + k - 1)
            for start, next_start in itertools.pairwise(starts)
        ]
        paths.append(
            [
                (
                    _digest(words[start:end]),
                    start * _SPAN_START_MULTIPLIER + end - start,
                )
                for start, end in spans
            ]
        )
    return paths


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()[:16]


def _remove_passages(texts: pa.Array, paths: pa.ListArray) -> list[tuple]:
    words, results = TokenizedTexts(texts), []
    for text_index, (text, packed_spans) in enumerate(
        zip(words.texts, paths.to_pylist())
    ):
        unpacked_spans = (
            divmod(span, _SPAN_START_MULTIPLIER) for span in packed_spans or ()
        )
        passages = merge_spans(
            (start, start + length) for start, length in unpacked_spans
        )
        byte_spans = [words.byte_span(text_index, passage) for passage in passages]
        n_removed = sum(end - start for start, end in passages)
        removed_spans = to_code_point_spans(text, byte_spans) if byte_spans else []
        results.append(
            (
                words.counts[text_index],
                n_removed,
                removed_spans,
                replace_spans(text, byte_spans, b""),
            )
        )
    return results
