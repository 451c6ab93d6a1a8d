import random
import re
from collections import Counter

import pytest

from skytally.llm.queries import repeated_passages
from skytally.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    sha256,
    read_parquet_rows,
    sort_rows,
)
from tests.support import get_physical_plan


def brute_force_remove_passages(rows, k):
    word_lists = [(text or "").encode().split() for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + k])
        for words in word_lists
        for i in range(len(words) - k + 1)
    )
    for (doc_id, _), words in zip(rows, word_lists):
        starts = [
            i
            for i in range(len(words) - k + 1)
            if ngram_counts[tuple(words[i : i + k])] > 1
        ]
        removed = {i + offset for i in starts for offset in range(k)}
        yield doc_id, len(words), len(removed), b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def run_operator(spark, rows, k):
    for row in remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), k
    ).collect():
        yield row.doc_id, row.n_words, row.n_removed, b" ".join(
            row.kept_text.encode().split()
        )


@pytest.mark.parametrize(("k", "vocabulary"), [(2, 40), (5, 5), (11, 2)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, k, vocabulary):
    rows = [
        (seed, " ".join(random_words(seed, seed % 45, vocabulary)))
        for seed in range(90)
    ] + EDGE_CASE_ROWS
    assert sort_rows(run_operator(spark, rows, k)) == sort_rows(
        brute_force_remove_passages(rows, k)
    )


def test_near_duplicate_periodic_and_long_texts_match_brute_force(spark):
    rng = random.Random(1)
    original = random_words(1, 400)
    long_doc = random_words(2, 150_000)
    near_duplicates = [
        [word if rng.random() > 0.01 else rng.choice("XY") for word in original]
        for _ in range(30)
    ]
    word_lists = [
        *near_duplicates,
        long_doc,
        long_doc[70_000:70_035],
        long_doc[90_000:90_034],
        ["la"] * 35,
        ["lu"] * 36,
        random_words(3, 20) * 4,
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)] + [
        (None, " ".join(random_words(4, 35)))
    ] * 2
    assert sort_rows(run_operator(spark, rows, 35)) == sort_rows(
        brute_force_remove_passages(rows, 35)
    )


def test_spans_use_code_point_offsets_and_remaining_whitespace_is_preserved(spark):
    docs_df = spark.createDataFrame(
        [(1, "é🛫  a b\tc\nend"), (2, "a\n\nb c")], DOCUMENT_SCHEMA
    )
    first, second = remove_repeated_passages(docs_df, 3).orderBy("doc_id").collect()
    assert (sort_rows(first.removed_spans), first.kept_text) == ([(4, 9)], "é🛫  \nend")
    assert (sort_rows(second.removed_spans), second.kept_text) == ([(0, 6)], "")


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_remove_passages(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    assert sort_rows(repeated_passages(spark, sample_dir)) == sort_rows(
        (*row[:3], sha256(row[3])) for row in expected
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    plan = get_physical_plan(repeated_passages(session, sample_dir))
    assert len(re.findall(r"- Exchange hashpartitioning\(.*xxhash64\(text", plan)) == 1
