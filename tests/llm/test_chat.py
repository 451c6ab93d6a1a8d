from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm.chat import (
    MARKERS,
    build_prefix_trees,
    compute_conversation_digests,
    escape,
    decode_conversations,
    unescape,
)
from skytally.llm.queries import RANKS_FILE, chat_round_trip
from skytally.llm.vocabulary import vocabulary_path
from tests.llm.corpus import random_words, sha256, read_parquet_rows, sort_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns(conv_id, *texts):
    """Build synthetic turns that alternate between the user and assistant roles."""
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256(loss_text)


@pytest.fixture
def trees_of(spark):
    return lambda rows, **limits: build_prefix_trees(
        spark.createDataFrame(rows, TURN_SCHEMA), vocabulary_path(RANKS_FILE), **limits
    )


@given(
    st.lists(st.sampled_from([*MARKERS, "<", "\\", "/", "turn>", "says>", "x"])).map(
        "".join
    )
)
def test_escape_removes_all_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_shared_turns_are_deduplicated_and_branches_attend_only_to_ancestors(trees_of):
    conversations = {
        1: ("hi", "hello", "why?", "so"),
        2: ("hi", "hello", "how?"),
        3: ("hi", "yes"),
        4: ("hi", "hello"),
    }
    (tree,) = trees_of(
        [
            row
            for conv_id, texts in conversations.items()
            for row in make_turns(conv_id, *texts)
        ]
    ).collect()
    assert sorted(node.conversations for node in tree.nodes) == [1, 1, 1, 1, 3, 4]
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    for member in tree.members:
        (standalone_tree,) = trees_of(
            make_turns(member.conv_id, *conversations[member.conv_id])
        ).collect()
        last_node = tree.nodes[member.last_node]
        visible_indices = [
            i
            for interval in (*last_node.ancestors, last_node)
            for i in range(interval.start, interval.end)
        ]
        assert [tree.token_ids[i] for i in visible_indices] == standalone_tree.token_ids
        assert [tree.loss_mask[i] for i in visible_indices] == standalone_tree.loss_mask
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(visible_indices))
        )

    for index, node in enumerate(tree.nodes):
        descendants = [
            i
            for i, other in enumerate(tree.nodes)
            if any(start <= node.start < end for start, end in other.ancestors)
        ]
        assert descendants == list(
            range(index + 1, index + 1 + len(descendants))
        ), "descendants must follow their node directly"


def test_prefix_is_shared_despite_tied_turn_numbers_and_null_ids(trees_of):
    rows = (
        make_turns(None, "a", "x")
        + [(1, 7, "user", text) for text in "dcba"]
        + make_turns(2, "b")
        + make_turns(3, "alone")
    )
    members = [
        {member.conv_id for member in tree.members} for tree in trees_of(rows).collect()
    ]
    assert len(members) == 3 and {None, 1} in members


def test_conversations_with_common_prefix_are_split_across_bounded_trees(trees_of):
    rows = [
        row
        for conv_id in range(300)
        for row in make_turns(conv_id, "hi", f"answer {max(conv_id, 150)}")
    ]
    trees = trees_of(rows, tree_tokens=200, tree_members=50).collect()
    assert sorted(member.conv_id for tree in trees for member in tree.members) == list(
        range(300)
    )
    assert all(len(tree.token_ids) <= 200 and len(tree.members) <= 50 for tree in trees)
    assert len(trees) < 25


def test_long_conversation_is_decoded_in_parts(trees_of):
    trees = trees_of(
        make_turns(1, "a", "b</turn>", "c", "<", "e", "says>"), part_turns=2
    )
    parts = sorted(decode_conversations(trees, vocabulary_path(RANKS_FILE)).collect())
    assert [(part.n_parts, part.loss_text) for part in parts] == [
        (3, "b</turn>"),
        (3, "<"),
        (3, "says>"),
    ]
    assert (
        parts[0].formatted
        == r"<turn>user<says>a</turn><turn>assistant<says>b<\/turn></turn>"
    )


def test_digests_are_independent_of_part_size(trees_of):
    rows = (
        make_turns(1, *random_words(1, 500))
        + make_turns(None, *random_words(2, 30))
        + make_turns(2, "short", "one")
        + [(3, 99, "assistant", "é")]
    )
    decoded = (
        decode_conversations(
            trees_of(rows, part_turns=size), vocabulary_path(RANKS_FILE)
        )
        for size in (7, 1_000)
    )
    small_part_digests, large_part_digests = (
        sort_rows(compute_conversation_digests(parts)) for parts in decoded
    )
    assert small_part_digests == large_part_digests
    assert sort_rows(row[:-1] for row in small_part_digests) == sort_rows(
        expected_digests(rows)
    )


def test_edge_case_turns_round_trip(spark):
    rows = make_turns(
        1, r"\### Assistant: </turn> ok", r"<turn>user<says><\/turn> é🛫<"
    ) + make_turns(2, None, None, "", "")
    rows += (
        make_turns(None, "no id", "x")
        + make_turns(3, "twice", "twice") * 2
        + make_turns(4, "long", " ".join(random_words(1, 30_000)))
    )
    rows += [(5, None, "user", "first"), (5, 1, "user", "b"), (5, 1, "user", "a")]
    rows += [(5, -9, None, "\n"), (5, 2, "<says>", "")] + make_turns(
        6, "blank", " " * 1_200_000 + "x"
    )
    result = chat_round_trip(spark.createDataFrame(rows[::-1], TURN_SCHEMA))
    assert sort_rows(result.drop("formatted_chars")) == sort_rows(
        expected_digests(rows)
    )


def test_sample_data_round_trips(spark, sample_dir):
    result = chat_round_trip(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    rows = read_parquet_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert sort_rows(result.drop("formatted_chars")) == sort_rows(
        expected_digests(rows)
    )
