"""Byte-level BPE as a reduction over a monoid.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. Input can therefore be encoded
by encoding each half and joining the results, and a join only needs to inspect the boundary. This works because a
token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes. (The first merge
across a pair's boundary would also occur for that pair in isolation.) If re-encoding a window around the boundary
preserves its outermost tokens, every adjacent pair comes from a valid encoding, so nothing outside it can change.

Halves and windows repeat far more often than whole words, so most tree nodes are cache hits.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_text_batches, with_struct_fields
from skytally.llm.vocabulary import (
    SPLIT_PATTERN,
    BoundedCache,
    PreTokenizer,
    read_ranks,
)
from skytally.llm.words import counts_to_offsets
from skytally.shipping import ship_package

# Internally, an encoding is a string with one code point per token id, which is compact and fast to slice and hash.
Tokens = str

_LEAF_BYTES = 4
_LEAF_TOKENS = 256
# Total length of the pieces cached per worker. Including cached halves and windows, this uses up to about 200 MB.
_CACHE_CAPACITY = 4_000_000


def encode_texts(
    docs_df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Add `token_ids` by encoding the full text with a `.tiktoken` rank file, one `pattern` match at a time.

    No special tokens are used. If `decode` is set, the same task also decodes the ids into a binary `decoded` column.
    Null or empty text yields no tokens. Rows are encoded independently, so duplicates are kept and there is no shuffle.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(
        TreeCodec.from_file(ranks_path, pattern)
    )
    result_type = pa.struct(
        [
            ("token_ids", pa.list_(pa.int32())),
            *([("decoded", pa.binary())] if decode else []),
        ]
    )

    def encode(texts: pa.Array) -> pa.Array:
        codec = broadcast_codec.value
        encodings = [codec.encode(text) for text in texts.to_pylist()]
        offsets = counts_to_offsets([len(ids) for ids in encodings]).astype(np.int32)
        fields = [pa.ListArray.from_arrays(offsets, np.concatenate(encodings))]
        if decode:
            fields.append(
                pa.array([codec.decode(ids.tolist()) for ids in encodings], pa.binary())
            )
        return pa.StructArray.from_arrays(fields, type=result_type)

    return with_struct_fields(docs_df, map_text_batches(docs_df, encode, result_type))


def decode_tokens(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null if the ids are null or include an unknown id."""
    ship_package(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        TreeCodec.from_file(ranks_path)
    )

    def decode_or_null(ids: list[int] | None) -> bytes | None:
        try:
            return None if ids is None else broadcast_codec.value.decode(ids)
        except KeyError:
            return None

    @F.arrow_udf("binary")
    def decode(encodings: pa.Array) -> pa.Array:
        return pa.array([decode_or_null(ids.as_py()) for ids in encodings], pa.binary())

    return df.withColumn("decoded", decode("token_ids"))


class TreeCodec:
    """BPE encoder and decoder backed by a token rank table, which must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int], pre_tokenizer: PreTokenizer):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks, self._split = ranks, pre_tokenizer
        self._spelling = {rank: token for token, rank in ranks.items()}.__getitem__
        self._token = {token: chr(rank) for token, rank in ranks.items()}.get
        self._pieces = BoundedCache(self._encode_piece, _CACHE_CAPACITY)
        self._nodes = BoundedCache(self._encode_halves, _CACHE_CAPACITY // 3)
        self._windows = BoundedCache(
            lambda window: self._merge(self.decode([*map(ord, window)])),
            _CACHE_CAPACITY // 3,
        )

    def __reduce__(self):
        return TreeCodec, (self._ranks, self._split)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "TreeCodec":
        """Load a `.tiktoken` rank file."""
        return cls(read_ranks(path), PreTokenizer(pattern))

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids. Tokens never span pre-tokenized pieces, so their encodings are just concatenated."""
        tokens = "".join(map(self._pieces.__getitem__, self._split(text)))
        return np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), "<i4")

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes by recursively decoding each half and concatenating the results."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self._spelling, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubling it on each side whose outermost token changes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = self._windows[left[-n_left:] + right[:n_right]]
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _encode_piece(self, piece: str) -> Tokens:
        # A piece that is in the vocabulary becomes a single token, even if no sequence of merges produces it.
        data = piece.encode()
        return self._token(data) or self._encode_halves(data)

    def _encode_halves(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._nodes[data[:middle]], self._nodes[data[middle:]])

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_token, size = self._token, len(data)
        # Each segment's start and end offsets point to each other. Offsets inside a segment have an end of -1.
        ends = [*range(1, size + 1), -1]
        starts = [*range(-1, size)]
        pairs = [
            (token, i, i + 2)
            for i in range(size - 1)
            if (token := get_token(data[i : i + 2]))
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, -1, start
            if start > 0 and (token := get_token(data[starts[start] : end])):
                heapq.heappush(pairs, (token, starts[start], end))
            if end < size and (token := get_token(data[start : ends[end]])):
                heapq.heappush(pairs, (token, start, ends[end]))
        return "".join(
            [get_token(data[start:end]) for start, end in enumerate(ends) if end > 0]
        )
