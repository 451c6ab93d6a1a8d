"""Vectorized tokenization and n-gram hashing for batches of texts, plus span utilities."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import AnyStr

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

Span = tuple[int, int]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into an Arrow list array by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


class TokenizedTexts:
    """A batch of texts split into words on `separators`, which must be ASCII and include the space.

    Word indices are global to the batch: text t covers the range `[first[t], first[t + 1])`. `starts` and `ends`
    hold the words' byte offsets in `data`, where text t begins at `text_starts[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.texts: list[bytes] = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that 8-byte reads from the last word stay in bounds.
        self.data = b" ".join([b"", *self.texts, b" " * 8])
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in self.texts])
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            np.bool_,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def lowered(self) -> pa.Array:
        """Return the words with ASCII letters lowercased."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data.lower()),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def byte_span(self, text_index: int, word_span: Span) -> Span:
        """Convert a word span to a byte span, both relative to the start of the given text."""
        first = self.first[text_index]
        text_start = self.text_starts[text_index]
        return int(self.starts[first + word_span[0]] - text_start), int(
            self.ends[first + word_span[1] - 1] - text_start
        )

    def hash_runs(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit hash of each word range `[start, end)`. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self._hashes() * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self) + 1, _GOLDEN_GAMMA_INVERSE))

    def _hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_chunks(self.starts, self.ends)
        word_idx, chunk_idx = expand_counts((self.ends - self.starts - 1) >> 3)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + 8 * (chunk_idx + 1), self.ends[word_idx]
            ),
        )
        return hashes


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Merge the spans and replace each resulting range of `text` with `replacement`."""
    boundaries = [
        0,
        *(boundary for span in merge_spans(spans) for boundary in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def to_code_point_spans(text: bytes, spans: Sequence[Span]) -> list[Span]:
    """Convert UTF-8 byte spans to code point spans."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return [
        (start, end)
        for start, end in (
            np.asarray(spans) - np.searchsorted(continuations, spans)
        ).tolist()
    ]
