"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a BPE encoding at a token boundary gives the encoding of that prefix. A prefix therefore has one more
token than the prefix that ends where its last token starts. That last token is derived from those of shorter
prefixes: the new byte keeps merging leftward while its merge precedes the one that would consume the left token.

The table is computed once per distinct piece (pre-token) in a batch, with all pieces advancing in lockstep. Once it
is stored, truncation and token budget queries are lookups in Spark SQL.
"""

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import map_text_batches, text_or_empty
from skytally.llm.vocabulary import BoundedCache, PreTokenizer, read_vocabulary_file
from skytally.llm.words import counts_to_offsets

_WHITESPACE_RUNS = regex.compile(r"\s\s+")
_LONG_CONTRACTIONS = pa.array(["'re", "'ve", "'ll"])
_NO_MERGE = -1
# Vectorized lockstep processing is only worthwhile with at least this many unfinished pieces.
_MIN_LOCKSTEP_SIZE = 32


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens` and `prefix_tokens`, where entry i is the token count of the first i characters encoded alone.

    `tokenizer_path` points to a byte-level BPE `tokenizer.json`. No special tokens are added, but one that appears in
    the text counts as one token. Null text is treated as empty and yields [0]. Rows are counted independently and
    without truncation.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(read_vocabulary_file(tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return counter.value.count(texts.to_pylist())

    counted_docs = docs.withColumn(
        "prefix_tokens",
        map_text_batches(docs, count_batch, pa.list_(pa.int32()), batch_bytes=2 << 20),
    )
    return counted_docs.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to `n_chars` characters. Requires the `prefix_tokens` column."""
    return F.get(
        "prefix_tokens",
        F.least(F.lit(n_chars), F.size("prefix_tokens") - 1).cast("int"),
    )


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens, or null if `budget` is negative.

    Requires the `prefix_tokens` column. A longer prefix can have fewer tokens than a shorter one, so the array is
    searched from the end.
    """
    within_budget = F.reverse(
        F.transform("prefix_tokens", lambda count: count <= budget)
    )
    position_from_end = F.when(
        F.element_at("prefix_tokens", -1) <= budget, 1
    ).otherwise(F.array_position(within_budget, True))
    return F.when(F.lit(budget) >= 0, F.size("prefix_tokens") - position_from_end)


def truncated_to(budget: Column | int) -> Column:
    """Return the longest prefix of the text with at most `budget` tokens. Requires the `prefix_tokens` column."""
    return F.left(text_or_empty(), max_chars_within_budget(budget).cast("int"))


class PrefixTokenCounter:
    """Computes prefix token count tables for one tokenizer."""

    def __init__(
        self, tokenizer_json: bytes, pre_tokenizer: PreTokenizer | None = None
    ):
        self._source = tokenizer_json
        self._split = pre_tokenizer or PreTokenizer()
        tokenizer = json.loads(tokenizer_json)
        _require_plain_byte_level(tokenizer)
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

        # Internal token ids follow merge rank: the 256 bytes first, then the result of each merge in order.
        token_ids = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        self._merged = {}
        self._right_part = [None] * 256
        lengths = [1] * 256
        for merge in tokenizer["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            token_ids[left + right] = self._merged[
                token_ids[left], token_ids[right]
            ] = len(lengths)
            self._right_part.append(token_ids[right])
            lengths.append(len(left + right))
        self._lengths = np.array(lengths)
        self._absorbed = BoundedCache(self._absorb, 500_000, weigh=lambda pair: 1)

    def __reduce__(self):
        return PrefixTokenCounter, (self._source, self._split)

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """Return the prefix token counts of each text. An incomplete special token is counted as ordinary text."""
        special_matches = [list(self._specials.finditer(text)) for text in texts]
        segments = [
            text[start:end]
            for text, matches in zip(texts, special_matches)
            for start, end in zip(
                [0, *(match.end() for match in matches)],
                [*(match.end() - 1 for match in matches), None],
            )
        ]
        segment_tables = iter(self._count_ordinary(segments))
        tables = []
        for matches in special_matches:
            parts = [next(segment_tables)]
            for match in matches:
                parts.append(next(segment_tables) + parts[-1][-len(match[0])] + 1)
            tables.append(np.concatenate(parts))
        return tables

    def _count_ordinary(self, texts: list[str]) -> list[np.ndarray]:
        pieces_by_text = [pa.array(self._split(text), pa.string()) for text in texts]
        # A whitespace run at the end of a prefix is a single piece, but may be split into two in the full text.
        whitespace_runs = [
            (text_index, run)
            for text_index, text in enumerate(texts)
            for run in _WHITESPACE_RUNS.finditer(text)
        ]
        pieces = pa.concat_arrays(
            [
                *pieces_by_text,
                pa.array([run[0] for _, run in whitespace_runs], pa.string()),
            ]
        )
        encoded = pieces.dictionary_encode()
        deltas = (
            self._steps_by_character(encoded.dictionary)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
        )

        totals = counts_to_offsets(deltas)
        offsets = counts_to_offsets(
            [*map(len, texts), *(len(run[0]) for _, run in whitespace_runs)]
        )
        tables = [
            (totals[start : end + 1] - totals[start]).astype("i4")
            for start, end in itertools.pairwise(offsets)
        ]
        for (text_index, run), run_table in zip(whitespace_runs, tables[len(texts) :]):
            tables[text_index][run.end()] = (
                tables[text_index][run.start()] + run_table[-1]
            )
        return tables[: len(texts)]

    def _steps_by_character(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token count delta for each character of each piece."""
        byte_offsets = counts_to_offsets(pc.binary_length(pieces).to_numpy())
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: byte_offsets[-1]]
        counts = self._count_by_byte(data, byte_offsets)
        # A contraction missing its last letter is split into two pieces.
        counts[
            byte_offsets[:-1][
                pc.is_in(pieces, _LONG_CONTRACTIONS).to_numpy(zero_copy_only=False)
            ]
            + 1
        ] = 2

        counts = counts[np.roll(data & 0xC0 != 0x80, -1)]
        char_offsets = counts_to_offsets(pc.utf8_length(pieces).to_numpy())
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[char_offsets[:-1]] = counts[char_offsets[:-1]]
        return pa.ListArray.from_arrays(char_offsets.astype(np.int32), deltas)

    def _count_by_byte(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its piece up to and including that byte."""
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        for depth in itertools.count(1):
            unfinished = starts + depth < ends
            starts = starts[unfinished]
            ends = ends[unfinished]
            if len(starts) < _MIN_LOCKSTEP_SIZE:
                break
            self._extend_all(last_tokens, counts, starts + depth, depth)
        for start, end in zip(starts.tolist(), ends.tolist()):
            for position in range(start + depth, end):
                self._extend_one(last_tokens, counts, position, start)
        return counts

    def _extend_one(
        self, last_tokens: np.ndarray, counts: np.ndarray, position: int, start: int
    ) -> None:
        """Store the last token and the token count of the prefix ending at byte `position`."""
        token = int(last_tokens[position])
        prev_position = position - 1
        while (
            prev_position >= start
            and (
                merged := self._absorbed[int(last_tokens[prev_position]) << 32 | token]
            )
            != _NO_MERGE
        ):
            token = merged
            prev_position = position - self._lengths[merged]
        last_tokens[position], counts[position] = token, 1 + (
            counts[prev_position] if prev_position >= start else 0
        )

    def _extend_all(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        positions: np.ndarray,
        depth: int,
    ) -> None:
        """Vectorized `_extend_one` for prefixes that each have `depth` bytes before their last byte."""
        active_positions = positions
        prev_positions = positions - 1
        while len(active_positions):
            pairs = pa.array(
                last_tokens[prev_positions] << 32 | last_tokens[active_positions]
            ).dictionary_encode()
            merge_results = np.fromiter(
                map(self._absorbed.__getitem__, pairs.dictionary.to_numpy().tolist()),
                np.int64,
            )
            merged = merge_results[pairs.indices.to_numpy()]
            merged_indices = np.flatnonzero(merged != _NO_MERGE)
            active_positions = active_positions[merged_indices]
            merged = merged[merged_indices]
            last_tokens[active_positions] = merged
            active_positions = active_positions[self._lengths[merged] <= depth]
            prev_positions = (
                active_positions - self._lengths[last_tokens[active_positions]]
            )
        lengths = self._lengths[last_tokens[positions]]
        counts[positions] = 1 + np.where(
            lengths <= depth, counts[positions - lengths], 0
        )

    def _absorb(self, pair: int) -> int:
        """Return the earliest merge of a token with the previous token or, recursively, with that token's right part.

        A part is only available until the merge that combines it into the next larger token.
        """
        part, token = divmod(pair, 1 << 32)
        earliest_merge = _NO_MERGE
        rank_limit = len(self._right_part)
        while part is not None:
            merged = self._merged.get((part, token), rank_limit)
            if merged < rank_limit:
                earliest_merge = merged
            part, rank_limit = self._right_part[part], part
        return earliest_merge


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: printable Latin-1 maps to itself, other bytes to U+0100 onward."""
    fallback_chars = map(chr, itertools.count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer that leaves the text as it is"
        )
