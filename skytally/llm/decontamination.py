"""Detect benchmark contamination in training text using a word-level FM-index per shard.

Each task splits its documents into bounded-size shards and indexes them one at a time. The benchmark n-grams are
broadcast and looked up in every index, so the corpus is read once and never shuffled.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.batches import (
    fold_broadcast_blocks,
    map_text_batches,
    text_or_empty,
    with_struct_fields,
)
from skytally.llm.fm_index import FMIndex
from skytally.llm.words import (
    Span,
    TokenizedTexts,
    to_code_point_spans,
    merge_spans,
    replace_spans,
    expand_counts,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ABSENT, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2

_HIT_SPANS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int32()) for name in ("start", "end", "start_word", "end_word")]
    )
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("hit_spans", _HIT_SPANS_TYPE),
        ("clean_text", pa.string()),
    ]
)


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the word spans in each document that match an n-gram from `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is any
    `window_words` consecutive words of an item, or the whole item if it is shorter. Adds `n_words`, `n_hit`,
    `contaminated`, `item_ids` (matched items, sorted as strings), `hit_spans` (merged, as code point and word offsets,
    end exclusive) and `clean_text` (the text with those spans removed). A benchmark larger than `block_bytes` is
    searched in multiple passes.

    Null text in either input is treated as empty. Items with a null id still match but are not listed, and ids are
    deduplicated. Each row of `docs_df` is checked independently, and an empty benchmark flags nothing.
    """
    if window_words < 1:
        raise ValueError("a phrase needs at least one word")

    def search_block(df: DataFrame, items: pa.Table) -> DataFrame:
        broadcast_ngrams = df.sparkSession.sparkContext.broadcast(
            _BenchmarkNgrams(items, window_words)
        )

        def search(*columns: pa.Array) -> list[tuple]:
            return _search_shard(broadcast_ngrams.value, *columns)

        prev_hit_cols = F.col("item_ids"), F.col("hit_spans")
        return with_struct_fields(
            df,
            map_text_batches(
                df, search, _FINDINGS_TYPE, *prev_hit_cols, batch_bytes=shard_bytes
            ),
        )

    empty_hit_cols = {
        name: F.array().cast(from_arrow_type(_FINDINGS_TYPE[name].type))
        for name in ("item_ids", "hit_spans")
    }
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    results_df = fold_broadcast_blocks(
        docs_df.withColumns(empty_hit_cols), items_df, search_block, block_bytes
    )
    return results_df.withColumns(
        {
            "contaminated": F.col("n_hit") > 0,
            "clean_text": F.coalesce("clean_text", text_or_empty()),
        }
    )


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges in one dictionary-encoded word sequence."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks(), _SEPARATORS)
        encoded = words.lowered().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word_numbers = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].to_pylist()
        widths = np.minimum(words.counts, window_words)
        self.items, word_offsets = expand_counts(
            np.where(widths > 0, words.counts - widths + 1, 0)
        )
        self.starts = words.first[self.items] + word_offsets
        self.ends = self.starts + widths[self.items]


class _ShardIndex:
    """Word-level FM-index of a shard, with a sentinel after each document so that matches cannot span documents."""

    def __init__(self, words: TokenizedTexts):
        encoded = words.lowered().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._text_starts = words.first + np.arange(len(words.first))
        self._index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _END_OF_TEXT
            )
        )

    def find(
        self, ngrams: _BenchmarkNgrams
    ) -> tuple[dict[int, list[Span]], dict[int, set[str]]]:
        """Return the matching word spans and their benchmark item ids, both keyed by document index."""
        vocab_idx = (
            pc.index_in(self._vocabulary, ngrams.vocabulary).fill_null(-1).to_numpy()
        )
        word_to_symbol = np.full(len(ngrams.vocabulary), _ABSENT)
        word_to_symbol[vocab_idx[vocab_idx >= 0]] = (
            np.flatnonzero(vocab_idx >= 0) + _FIRST_WORD
        )
        starts, ends = ngrams.starts, ngrams.ends
        low, high = self._index.search(
            word_to_symbol[ngrams.word_numbers], starts, ends
        )

        # Deduplicate the ranges so that an n-gram shared by several items is located only once.
        matched = low < high
        ranges, ngram_to_range = np.unique(
            np.stack([low, high, ends - starts])[:, matched],
            axis=1,
            return_inverse=True,
        )
        ids_by_range = defaultdict(set)
        for range_idx, item_idx in zip(
            ngram_to_range.ravel().tolist(), ngrams.items[matched].tolist()
        ):
            ids_by_range[range_idx].add(ngrams.item_ids[item_idx])

        low, high, widths = ranges
        range_indices, range_offsets = expand_counts(high - low)
        positions = self._index.locate(low[range_indices] + range_offsets)
        doc_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        word_offsets = positions - self._text_starts[doc_indices]
        spans_by_doc = defaultdict(list)
        ids_by_doc = defaultdict(set)
        for doc_idx, start, end in zip(
            doc_indices.tolist(),
            word_offsets.tolist(),
            (word_offsets + widths[range_indices]).tolist(),
        ):
            spans_by_doc[doc_idx].append((start, end))
        for doc_idx, range_idx in set(
            zip(doc_indices.tolist(), range_indices.tolist())
        ):
            ids_by_doc[doc_idx] |= ids_by_range[range_idx]
        return spans_by_doc, ids_by_doc


def _search_shard(
    ngrams: _BenchmarkNgrams, texts: pa.Array, prev_ids: pa.Array, prev_spans: pa.Array
) -> list[tuple]:
    words = TokenizedTexts(texts, _SEPARATORS)
    spans_by_doc, ids_by_doc = _ShardIndex(words).find(ngrams)
    findings = []
    for doc_idx, (text, ids, spans) in enumerate(
        zip(words.texts, prev_ids.to_pylist(), prev_spans.to_pylist())
    ):
        hits = merge_spans(
            [
                *spans_by_doc[doc_idx],
                *((span["start_word"], span["end_word"]) for span in spans),
            ]
        )
        if not hits:
            findings.append((words.counts[doc_idx], 0, [], [], None))
            continue
        byte_spans = [words.byte_span(doc_idx, hit) for hit in hits]
        hit_spans = [
            (*span, *hit)
            for span, hit in zip(to_code_point_spans(text, byte_spans), hits)
        ]
        n_hit = sum(end - start for start, end in hits)
        ids = sorted(ids_by_doc[doc_idx].union(ids) - {None})
        findings.append(
            (
                words.counts[doc_idx],
                n_hit,
                ids,
                hit_spans,
                replace_spans(text, byte_spans, b""),
            )
        )
    return findings
