"""Compare the BPE encoder and prefix token counts with their reference libraries, tiktoken and tokenizers."""

import base64
import sys
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.bpe import TreeCodec, decode_tokens, encode_texts
from skytally.llm.queries import (
    RANKS_FILE,
    TOKENIZER_FILE,
    token_budgets,
    token_round_trip,
)
from skytally.llm.token_counts import (
    PrefixTokenCounter,
    max_chars_within_budget,
    count_prefix_tokens,
    tokens_in_prefix,
    truncated_to,
)
from skytally.llm.vocabulary import (
    SPLIT_PATTERN,
    BoundedCache,
    PreTokenizer,
    vocabulary_path,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    sha256,
    read_parquet_rows,
    sort_rows,
)

FRAGMENTS = [
    *" \n\t'aelrsv1!.é日🛫\u00a0\x1c\x85",
    "  ",
    "\n\n",
    "'re",
    "'ll",
    " the",
    "ing",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
LONG_TEXTS = [
    "a" * 20_001,
    "".join(random_words(1, 4_000)),
    " ".join(random_words(2, 60_000)),
    " " * 3_000 + "x",
    "=-" * 4_001,
]


@pytest.fixture(scope="module")
def codec():
    return TreeCodec.from_file(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library_encode():
    lines = Path(vocabulary_path(RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(Path(vocabulary_path(TOKENIZER_FILE)).read_bytes())


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_encoding_matches_library_and_round_trips(codec, library_encode, text):
    assert codec.encode(text).tolist() == library_encode(text)
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab"), min_size=3, max_size=3),
)
def test_join_is_associative_for_any_merge_ranks(tokens, parts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    codec = TreeCodec(ranks, PreTokenizer(".+"))
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    # The dash prefix never merges, and prevents an entire part from being looked up as a single token.
    first, second, third = (
        "".join(map(chr, codec.encode(f"-{part}")[1:])) for part in parts
    )
    expected = "".join(map(chr, reference.encode_ordinary(f"-{''.join(parts)}")[1:]))
    assert (
        codec.join(codec.join(first, second), third)
        == codec.join(first, codec.join(second, third))
        == expected
    )


def test_edge_case_and_long_texts_round_trip(spark, library_encode):
    rows = EDGE_CASE_ROWS + list(enumerate(LONG_TEXTS))
    ranks_path = vocabulary_path(RANKS_FILE)
    decoded_df = decode_tokens(
        encode_texts(spark.createDataFrame(rows, DOCUMENT_SCHEMA), ranks_path),
        ranks_path,
    )
    expected = [
        (doc_id, library_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(decoded_df.select("doc_id", "token_ids", "decoded")) == sort_rows(
        expected
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([10**6],)], "token_ids array<int>"
    )
    assert (
        decode_tokens(tokens_df, vocabulary_path(RANKS_FILE))
        .where("decoded IS NULL")
        .count()
        == 4
    )


def test_sample_encoding_matches_library(spark, sample_dir, library_encode):
    rows = [
        (*row, library_encode(row[1]))
        for row in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    ]
    assert sort_rows(token_round_trip(spark, sample_dir)) == sort_rows(expected)


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_prefix_counts_match_encoding_each_prefix_separately(
    counter, library_count, texts
):
    expected = [
        [library_count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]
    assert [
        prefix_counts.tolist() for prefix_counts in counter.count(texts)
    ] == expected


def test_large_batch_prefix_counts_match_library(counter, library_count):
    texts = [" ".join(random_words(seed, 6)) + "'ve  été" for seed in range(200)]
    expected = [
        [library_count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]
    assert [
        prefix_counts.tolist() for prefix_counts in counter.count(texts)
    ] == expected


def test_edge_case_and_long_texts_are_counted_without_truncation(spark, library_count):
    rows = EDGE_CASE_ROWS + list(enumerate(LONG_TEXTS))
    counts_df = count_prefix_tokens(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), vocabulary_path(TOKENIZER_FILE)
    )
    expected = [
        (doc_id, library_count(text or ""), library_count((text or "")[:1_001]))
        for doc_id, text in rows
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_tokens", tokens_in_prefix(1_001))
    ) == sort_rows(expected)


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(
    spark, library_count
):
    text = "An international understanding, they're told"
    counts = [library_count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(
        spark.createDataFrame([(1, text)], DOCUMENT_SCHEMA),
        vocabulary_path(TOKENIZER_FILE),
    )
    longest_prefixes = [
        text[: max(end for end, count in enumerate(counts) if count <= budget)]
        for budget in range(9)
    ]
    assert list(
        counts_df.select(
            *map(truncated_to, range(9)), max_chars_within_budget(-1)
        ).first()
    ) == [*longest_prefixes, None]


def test_sample_token_counts_match_library(spark, sample_dir, library_count):
    rows = [
        (*row, library_count(row[1]))
        for row in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 512) for doc_id, text, count in rows
    ]
    assert sort_rows(
        token_budgets(spark, sample_dir).drop("chars_within_limit")
    ) == sort_rows(expected)


def test_letter_and_digit_splitting_matches_libraries_across_unicode_versions(
    spark, library_encode, library_count
):
    blocks = regex.findall(
        r"\p{L}+|\p{N}+", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    rows = list(
        enumerate(
            f"a{block[0]}'s 1{block[-1]}'re.{block[len(block) // 2]}'d"
            for block in blocks
        )
    )
    encoded_df = encode_texts(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), vocabulary_path(RANKS_FILE)
    )
    counts_df = count_prefix_tokens(encoded_df, vocabulary_path(TOKENIZER_FILE))
    expected = [
        (doc_id, library_encode(text), library_count(text)) for doc_id, text in rows
    ]
    assert sort_rows(counts_df.select("doc_id", "token_ids", "n_tokens")) == sort_rows(
        expected
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(Path(vocabulary_path("word_bpe_49k.json")).read_bytes())


def test_bounded_cache_respects_capacity():
    cache = BoundedCache(str.upper, capacity=40)
    assert [cache[word] for word in random_words(1, 100)] == [
        word.upper() for word in random_words(1, 100)
    ]
    assert sum(map(len, cache)) <= 48
