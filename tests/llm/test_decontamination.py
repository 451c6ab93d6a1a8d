import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.decontamination import find_benchmark_passages
from skytally.llm.fm_index import FMIndex, suffix_array
from skytally.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    sha256,
    read_parquet_rows,
    sort_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(1, 5), min_size=1, max_size=200)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(
    SEQUENCES, st.lists(st.integers(1, 5), min_size=1, max_size=4), st.integers(1, 20)
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    index = FMIndex(np.array(symbols), sample_rate)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_edge_case_rows_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows = [
        (seed, " ".join(random_words(seed, seed, 7))) for seed in range(60)
    ] + EDGE_CASE_ROWS
    rows.append((60, ", ".join(random_words(60, 120_000, 7)).upper()))
    items = [
        (seed % 12, " ".join(random_words(-seed, 3 + seed % 5, 7)))
        for seed in range(100, 125)
    ]
    items += [
        (None, "Same ROW"),
        (20, None),
        (21, "?!"),
        (22, "日本語"),
        (23, "ünï"),
        (24, "id two"),
        items[0],
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_benchmark_passages(docs, benchmark, 4, **sizes)
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert sort_rows(result.select(*columns)) == sort_rows(
        brute_force_overlap(rows, items, 4)
    )


def test_overlapping_hits_merge_into_one_removal_span(spark):
    docs = spark.createDataFrame(
        [(1, "É🛫: One, two; THREE four! Five and six."), (2, "one two")],
        DOCUMENT_SCHEMA,
    )
    benchmark = spark.createDataFrame(
        [(9, "one two three"), (10, "two three four"), (11, "six")], BENCHMARK_SCHEMA
    )
    contaminated, clean = (
        find_benchmark_passages(docs, benchmark).orderBy("doc_id").collect()
    )
    assert [tuple(span) for span in contaminated.hit_spans] == [
        (4, 24, 1, 5),
        (35, 38, 7, 8),
    ]
    assert (contaminated.item_ids, contaminated.clean_text, clean.clean_text) == (
        ["10", "11", "9"],
        "É🛫: ! Five and .",
        "one two",
    )
    assert (
        find_benchmark_passages(docs, benchmark.limit(0))
        .where("contaminated")
        .isEmpty()
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        brute_force_overlap(
            rows, read_parquet_rows(sample_dir, "benchmark", "item_id", "text"), 10
        )
    )
    digests = [
        (*counts, len(ids), sha256(",".join(ids)), contaminated)
        for *counts, ids, contaminated in expected
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_overlap(spark, sample_dir).drop("n_spans")) == sort_rows(
        digests
    )
