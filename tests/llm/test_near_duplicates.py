import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytally.llm.bag_minhash import compute_signatures
from skytally.llm.components import label_connected_components
from skytally.llm.near_duplicates import keep_representatives, cluster_near_duplicates
from skytally.llm.queries import near_duplicates
from skytally.llm.words import mix64
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    read_parquet_rows,
    sort_rows,
)


def brute_force_clusters(rows):
    """Cluster documents by exact pairwise weighted Jaccard similarity, labeling each cluster with its smallest id."""
    postings = defaultdict(list)
    sizes = Counter()
    overlaps = Counter()
    for doc_id, text in rows:
        words = text.split()
        for shingle, count in Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        ).items():
            postings[shingle].append((doc_id, count))
            sizes[doc_id] += count
    for posting_list in postings.values():
        for (left, count), (right, right_count) in itertools.combinations(
            posting_list, 2
        ):
            overlaps[left, right] += min(count, right_count)
    clusters = {doc_id: {doc_id} for doc_id in sizes}
    for (left, right), overlap in overlaps.items():
        if (
            5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap)
            and clusters[left] is not clusters[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def sign(weight_lists, signature_size):
    bag_ids = np.repeat(
        np.arange(len(weight_lists)), [len(weights) for weights in weight_lists]
    )
    elements = mix64(
        np.concatenate(
            [
                np.arange(1, len(weights) + 1, dtype=np.uint64)
                for weights in weight_lists
            ]
        )
    )
    weights = np.concatenate(weight_lists)
    return compute_signatures(
        bag_ids[weights > 0],
        elements[weights > 0],
        weights[weights > 0],
        len(weight_lists),
        signature_size,
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5, 0, 7], [6, 2, 11]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([600_000_000, 3], [1_000_000_000, 40]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    signature_size = 8_192
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    first, second = sign([one, other], signature_size)
    assert abs(np.mean(first == second) - jaccard) < 4 * np.sqrt(
        jaccard * (1 - jaccard) / signature_size
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [[1], [2, 9], *([1 + seed % 3] * 400 for seed in range(60))]
    assert np.array_equal(
        sign(bags, 125)[:5], np.vstack([sign([bag], 125) for bag in bags[:5]])
    )


@pytest.mark.parametrize("links_per_task", [400, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 1_200)
    chain = nodes[:200]
    star = nodes[200:1_100]
    rest = nodes[1_100:]
    pairs = list(zip(rest[0::2], rest[1::2]))
    edges = [*itertools.pairwise(chain), *((node, star[0]) for node in star), *pairs]
    labels = label_connected_components(
        spark.createDataFrame(edges, "a long, b long"), len(edges), links_per_task
    )
    components = defaultdict(list)
    for node, label in labels.collect():
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_chains_edited_copies_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    words = random_words(1, 1_000)
    original = random_words(2, 150)
    passage = random_words(3, 170)
    chain = [words[start : start + 200] for start in range(0, 800, 20)]
    edited_copies = [
        [word if rng.random() > 0.02 else f"e{copy_id}" for word in original]
        for copy_id in range(200)
    ]
    shared_passage_texts = [passage + random_words(100 + i, 15 + i) for i in range(60)]
    # The first two have the same set of shingles, but not the same multiset. The last two meet the threshold exactly.
    edge_cases = [
        random_words(4, 10) * 3,
        random_words(4, 10) * 9,
        random_words(5, 60_000),
        random_words(5, 55_000),
        random_words(6, 84),
        random_words(6, 104),
    ]
    texts = [
        *chain,
        *edited_copies,
        *shared_passage_texts,
        *edge_cases,
        *[random_words(7, 30)] * 50,
    ]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))
    clusters = cluster_near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert sort_rows(clusters.drop("text_digest")) == sort_rows(
        brute_force_clusters(rows)
    )


def test_edge_case_rows_are_clustered_and_one_row_per_cluster_is_kept(spark):
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    clusters = cluster_near_duplicates(docs)
    blank_cluster = [(doc_id, -3, 4, doc_id == -3) for doc_id in (-1, -2, -3, None)]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (-4, -5, None, -6, -6)]
    assert sort_rows(clusters.drop("text_digest")) == sort_rows(
        [*blank_cluster, *singletons, *[(-7, -7, 2, True)] * 2]
    )
    assert sort_rows(keep_representatives(docs, clusters)) == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[1]}
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(near_duplicates(spark, sample_dir)) == sort_rows(expected)
