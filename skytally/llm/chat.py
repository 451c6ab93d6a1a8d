"""Format conversations as prefix trees for training, so that shared leading turns are computed once.

A turn is serialized as `<turn>role<says>text</turn>`, where each marker is a special token appended to the vocabulary.
Marker-like strings in roles and texts are reversibly escaped by adding a backslash after the "<".

Conversations that share a first turn are range-partitioned and sorted by their turns. This makes those with the
longest common prefix adjacent and spreads even a heavily skewed prefix over as many tasks as it needs. In that order,
appending the suffix that each conversation does not share with the previous one builds the tree depth-first.
All other conversations become unbranched trees and are packed in the partition where their turns were grouped.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import map_rows, aggregate_by_key, text_or_empty
from skytally.llm.bpe import TreeCodec
from skytally.llm.vocabulary import SPLIT_PATTERN, PreTokenizer, read_ranks
from skytally.llm.words import Span, merge_spans
from skytally.sources.storage import materialize, materialize_join_keys

Turn = tuple[str, str]

MARKERS = ("<turn>", "<says>", "</turn>")
_MARKER_LOOKAHEAD = rf"(?=\\*(?:{'|'.join(marker[1:] for marker in MARKERS)}))"
_TO_ESCAPE = re.compile(f"<{_MARKER_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_MARKER_LOOKAHEAD}")
_TURN_PATTERN = re.compile("(.*?)".join(MARKERS), re.DOTALL)
# tiktoken's regex overflows on very long whitespace runs, so longer texts use TreeCodec, which produces the same ids.
_MAX_TIKTOKEN_LENGTH = 100_000

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_FIELDS,
        ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
        ("conversations", pa.int32()),
    ]
)
_TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
_SEQUENCE_FIELDS = [
    ("conv_id", pa.int64()),
    ("part", pa.int64()),
    ("n_parts", pa.int64()),
]
_TREE_SCHEMA = pa.schema(
    [
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("nodes", pa.list_(_NODE_TYPE)),
        (
            "members",
            pa.list_(pa.struct([*_SEQUENCE_FIELDS, ("last_node", pa.int32())])),
        ),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        *_SEQUENCE_FIELDS,
        ("formatted", pa.string()),
        ("turns", pa.list_(_TURN_TYPE)),
        ("loss_text", pa.string()),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def build_prefix_trees(
    turns: DataFrame,
    ranks_path: str,
    trained_role: str = "assistant",
    tree_tokens: int = 16_384,
    tree_members: int = 1_024,
    part_turns: int = 4_096,
) -> DataFrame:
    """Pack conversation turns (integer `conv_id` and `turn`, plus `role` and `text`) into one row per prefix tree.

    Each tree has `token_ids`; `position_ids`, relative to each conversation; a `loss_mask` selecting only the text of
    `trained_role`; `nodes`; and `members`, each with its last node. A node represents one turn: its token interval,
    the intervals of its `ancestors` (the only other tokens it may attend to), and the number of `conversations`
    that include it, which can be used as a loss weight. A new tree starts when the current one would exceed
    `tree_tokens` or `tree_members`. Nothing is truncated: a conversation over the token limit gets its own tree, and
    conversations are split every `part_turns` turn numbers into parts that are packed independently. Each member
    records its `part` and its conversation's `n_parts`.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input produces no trees.
    """
    broadcast_codec = turns.sparkSession.sparkContext.broadcast(_ChatCodec(ranks_path))

    def pack_trees(conversations: Iterator[dict]) -> Iterator[dict]:
        tree = _PrefixTree(broadcast_codec.value, trained_role)
        for row in conversations:
            member = row["conv_id"], row["part"], row["n_parts"]
            messages = [(turn["role"], turn["text"]) for turn in row["turns"]]
            if len(tree.members) >= tree_members or not tree.add(
                member, messages, tree_tokens
            ):
                yield tree.as_row()
                tree = _PrefixTree(broadcast_codec.value, trained_role)
                tree.add(member, messages, tree_tokens)
        if tree.members:
            yield tree.as_row()

    part = F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0))
    turn = F.struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), part.alias("part"))
    keyed_df = turns.select(key.alias("key"), turn.alias("said"))

    first_turns_df = materialize(_hash_first_turns(keyed_df))
    shared_hashes_df = aggregate_by_key(
        first_turns_df, "opening", F.count("*").alias("count")
    ).where("count > 1")
    shared_prefix_keys_df = materialize_join_keys(
        first_turns_df.join(shared_hashes_df, "opening", "left_semi").select("key")
    )
    part_counts_df = first_turns_df.groupBy("key.conv_id").agg(
        F.count_distinct("key.part").alias("n_parts")
    )
    part_counts_df = materialize_join_keys(part_counts_df.where("n_parts > 1"))

    def group_conversations(join_type: str) -> DataFrame:
        sorted_turns = F.transform(
            F.sort_array(F.collect_list("said")), lambda said: said.dropFields("turn")
        )
        return (
            keyed_df.groupBy("key")
            .agg(sorted_turns.alias("turns"))
            .join(shared_prefix_keys_df, "key", join_type)
            .join(part_counts_df, F.expr("key.conv_id <=> conv_id"), "left")
            .select("key.*", F.coalesce("n_parts", F.lit(1)).alias("n_parts"), "turns")
        )

    sort_keys = F.transform("turns", _turn_hash), "conv_id", "part"
    sorted_df = (
        group_conversations("left_semi")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_rows(sorted_df, pack_trees, _TREE_SCHEMA).union(
        map_rows(group_conversations("left_anti"), pack_trees, _TREE_SCHEMA)
    )


def decode_conversations(trees_df: DataFrame, ranks_path: str) -> DataFrame:
    """Reconstruct each conversation as the model sees it, using only the trees' tokens, intervals and masks.

    Returns one row per member: `conv_id`, `part`, `n_parts`, the `formatted` text, the `turns` parsed from it, and the
    unescaped `loss_text` selected by the loss mask. Does not shuffle.
    """
    broadcast_codec = trees_df.sparkSession.sparkContext.broadcast(
        _ChatCodec(ranks_path)
    )

    def unpack_trees(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _decode_member(broadcast_codec.value, tree, member)
            for tree in rows
            for member in tree["members"]
        )

    return map_rows(
        trees_df.select("token_ids", "loss_mask", "nodes", "members"),
        unpack_trees,
        _CONVERSATION_SCHEMA,
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Aggregate the output of `decode_conversations` by `conv_id` for validation against the source.

    Returns `n_turns`, `turns_sha256` (over each role and text, newline-terminated), `loss_chars`, `loss_sha256` and
    `formatted_chars`. Single-part conversations are hashed without a shuffle. Only multi-part ones are shuffled, and
    their parts are hashed incrementally in order, so they are never held in memory in full.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    is_multipart = F.col("n_parts") > 1
    digests_df = materialize(
        parts.withColumn("lines", F.array_join(lines, "")).select(
            *(name for name, _ in _SEQUENCE_FIELDS),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2("lines", 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            *(
                F.when(is_multipart, F.col(name)).alias(name)
                for name in ("lines", "loss_text")
            ),
        )
    )
    sorted_df = (
        digests_df.where(is_multipart)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        digests_df.where(~is_multipart)
        .select(_DIGEST_SCHEMA.names)
        .union(map_rows(sorted_df, _iter_digests, _DIGEST_SCHEMA))
    )


def escape(text: str) -> str:
    """Escape the text so that it contains no literal markers."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPED.sub("<", text)


def _turn_hash(said: Column) -> Column:
    return F.xxhash64(said.role, said.text)


def _hash_first_turns(keyed_df: DataFrame) -> DataFrame:
    """Return the hash of each key's first turn, including ties. Hashing first avoids shuffling the text."""
    hashed_df = keyed_df.select(
        "key", "said.turn", _turn_hash(F.col("said")).alias("opening")
    )
    turn_rank = F.rank().over(Window.partitionBy("key").orderBy("turn"))
    return (
        hashed_df.withColumn("place", turn_rank)
        .where("place = 1")
        .select("key", "opening")
        .distinct()
    )


class _ChatCodec:
    """Tokenizer that extends a rank file's vocabulary with one special token per marker."""

    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self.marker_ids = dict(zip(MARKERS, itertools.count(max(ranks.values()) + 1)))
        self._for_long_texts = TreeCodec(ranks, PreTokenizer())
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.marker_ids,
        )

    def encode(self, text: str) -> list[int]:
        if len(text) > _MAX_TIKTOKEN_LENGTH:
            return self._for_long_texts.encode(text).tolist()
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")


class _PrefixTree:
    """Prefix tree built depth-first. A new conversation can share a prefix only with the most recently added one."""

    def __init__(self, codec: _ChatCodec, trained_role: str):
        self._codec = codec
        self._trained_role = trained_role
        self._token_ids = []
        self._position_ids = []
        self._loss_mask = []
        self._nodes = []
        self.members = []
        self._path: list[tuple[Turn, int]] = []

    def add(self, member: tuple, turns: list[Turn], max_tokens: int) -> bool:
        """Add a conversation and return True if the tree is empty, or if the first turn matches and the rest fits."""
        prefix_len = 0
        while (
            prefix_len < min(len(turns), len(self._path))
            and turns[prefix_len] == self._path[prefix_len][0]
        ):
            prefix_len += 1
        if self.members and not prefix_len:
            return False
        rendered = [self._render(turn) for turn in turns[prefix_len:]]
        if (
            self.members
            and rendered
            and len(self._token_ids) + sum(len(ids) for ids, _ in rendered) > max_tokens
        ):
            return False

        del self._path[prefix_len:]
        for turn, (ids, mask) in zip(turns[prefix_len:], rendered):
            self._append(ids, mask)
            self._path.append((turn, len(self._nodes) - 1))
        for _, node_idx in self._path:
            self._nodes[node_idx]["conversations"] += 1
        self.members.append((*member, self._path[-1][1]))
        return True

    def as_row(self) -> dict:
        columns = (
            self._token_ids,
            self._position_ids,
            self._loss_mask,
            self._nodes,
            self.members,
        )
        return dict(zip(_TREE_SCHEMA.names, columns))

    def _render(self, turn: Turn) -> tuple[list[int], list[bool]]:
        role_ids, text_ids = (self._codec.encode(escape(field)) for field in turn)
        start_id, separator_id, end_id = self._codec.marker_ids.values()
        mask = (
            [False] * (len(role_ids) + 2)
            + [turn[0] == self._trained_role] * len(text_ids)
            + [False]
        )
        return [start_id, *role_ids, separator_id, *text_ids, end_id], mask

    def _append(self, ids: list[int], mask: list[bool]) -> None:
        ancestors: list[Span] = []
        if self._path:
            parent = self._nodes[self._path[-1][1]]
            ancestors = merge_spans(
                [*parent["ancestors"], (parent["start"], parent["end"])]
            )
        start, position_offset = len(self._token_ids), sum(
            end - start for start, end in ancestors
        )
        self._nodes.append(
            {
                "start": start,
                "end": start + len(ids),
                "ancestors": ancestors,
                "conversations": 0,
            }
        )
        self._token_ids += ids
        self._position_ids += range(position_offset, position_offset + len(ids))
        self._loss_mask += mask


def _decode_member(codec: _ChatCodec, tree: dict, member: dict) -> dict:
    last_node = tree["nodes"][member["last_node"]]
    path_slices = [
        slice(interval["start"], interval["end"])
        for interval in (*last_node["ancestors"], last_node)
    ]
    ids, mask = (
        np.concatenate([tree[name][span] for span in path_slices])
        for name in ("token_ids", "loss_mask")
    )
    formatted = codec.decode(ids)
    loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return member | {
        "formatted": formatted,
        "turns": [
            (unescape(role), unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ],
        "loss_text": "".join(
            unescape(codec.decode(ids[start:end])) for start, end in loss_spans
        ),
    }


def _iter_digests(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in itertools.groupby(
        parts, key=lambda part: part["conv_id"]
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in conv_parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss_text"].encode())
            totals = {name: total + part[name] for name, total in totals.items()}
        yield totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
