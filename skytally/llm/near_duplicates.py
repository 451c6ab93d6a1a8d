"""Near-duplicate document clustering using BagMinHash over multisets of word shingles.

Two texts share an edge if the weighted Jaccard similarity of their shingles meets a threshold, and clusters are the
connected components. Every edge is verified against the multisets. No step enumerates all pairs in a group:

1. Exact duplicates are collapsed into one node.
2. Nodes whose signatures match on a band share an LSH bucket, and each is compared only with the bucket's anchor.
   This resolves pairs and groups of duplicates of any size.
3. A bucket that still spans several clusters may contain edges that do not involve its anchor. Its nodes go through
   an exact search using prefix filtering (Xiao et al., 2008) on the shingles that occur in more than one cluster.
   Texts that only share a passage are pruned without comparison, and nodes in the same cluster are not compared.

An edge is therefore missed only if no band matches. With the defaults, the false negative rate is 1 in 20,000 at the
threshold and 1 in 5 billion at a similarity of 0.9.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.bag_minhash import compute_signatures
from skytally.llm.batches import (
    map_text_batches,
    aggregate_by_key,
    unique_column_name,
    text_or_empty,
)
from skytally.llm.components import label_connected_components
from skytally.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    build_list_array,
    mix64,
    counts_to_offsets,
    expand_counts,
)
from skytally.sources.storage import (
    materialize,
    materialize_and_measure,
    materialize_join_keys,
)

_INITIAL_PIVOTS = 8
_PIVOT_GROWTH = 32
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `text_digest`, `class_id`, `class_size` (in rows) and `is_representative` for each row.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle counts as
    one shingle, so null, empty and blank texts form one cluster. A cluster's representative is the row with the
    smallest `doc_id`, which is also the `class_id`; null ids sort last, and ties are broken by digest. Rows with the
    same id and text get the same result. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    compute_band_keys = partial(
        _band_keys, shingle_words=shingle_words, bands=bands, band_size=band_size
    )
    rows = docs.select("doc_id", "text", _text_digest().alias("text_digest"))
    nodes = materialize(
        rows.withColumn(
            "buckets", map_text_batches(rows, compute_band_keys, pa.list_(pa.int64()))
        )
        .groupBy("text_digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize(
        _find_bucket_collisions(
            nodes.select("node", F.explode("buckets").alias("bucket")), F.min("node")
        )
    )
    candidates = materialize_join_keys(
        nodes.join(members, "node", "left_semi").select(
            "first_id", "text_digest", "node"
        )
    )
    # Fetch each node's text from its first row. Including the id in the join key avoids skew from exact duplicates.
    is_first = F.expr("doc_id <=> first_id AND text_digest = first_digest")
    texts = (
        rows.join(candidates.toDF("first_id", "first_digest", "node"), is_first)
        .select("node", "text")
        .distinct()
    )
    bag = map_text_batches(
        texts, partial(_bags, shingle_words=shingle_words), pa.list_(pa.int64())
    )
    linker = _Linker(materialize(texts.select("node", bag.alias("bag"))), threshold)

    linker.verify(
        members.where("node != anchor").select("node", F.col("anchor").alias("pivot"))
    )
    linker.search_exactly(
        linker.in_mixed_groups(members.where("members > 2"), "bucket")
        .select("node")
        .distinct()
    )

    labelled = linker.labelled(
        nodes.select("node", "text_digest", "first_id", "copies")
    )
    first = F.min(F.struct(F.isnull("first_id"), "first_id", "text_digest"))
    agg_exprs = (
        first.first_id.alias("class_id"),
        first.text_digest.alias("first"),
        F.sum("copies").alias("class_size"),
    )
    clusters = labelled.join(aggregate_by_key(labelled, "label", *agg_exprs), "label")
    return rows.join(clusters, "text_digest").selectExpr(
        "doc_id",
        "text_digest",
        "class_id",
        "class_size",
        "doc_id <=> class_id AND text_digest = first AS is_representative",
    )


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs` to exactly one row per cluster, with all columns, even if that row is itself duplicated."""
    # Materialize before grouping, or Spark cannot split partitions skewed by duplicates in the upstream cluster join.
    duplicates = materialize(clusters.where("class_size > 1"))
    key = ["doc_id", "text_digest"]
    repeated_keys = (
        duplicates.where("is_representative")
        .groupBy(key)
        .count()
        .where("count > 1")
        .select(key)
    )
    repeated_keys, metrics = materialize_and_measure(
        repeated_keys, repeats=F.count("*")
    )
    doc_id_col = unique_column_name(docs, "doc_id")
    digest_col = unique_column_name(docs, "digest")

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
            _text_digest() == F.col(digest_col)
        )
        return docs.join(
            materialize_join_keys(keys.toDF(doc_id_col, digest_col)), condition, how
        )

    unique_docs = join_docs(
        duplicates.where("NOT is_representative").select(key).union(repeated_keys),
        "left_anti",
    )
    if not metrics["repeats"]:
        return unique_docs
    repeated_docs = join_docs(repeated_keys, "left_semi").withColumn(
        digest_col, _text_digest()
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates(["doc_id", digest_col]).drop(digest_col)
    )


class _Linker:
    """Tracks the cluster labels of the nodes in `bags`, merging clusters as edges are found."""

    def __init__(self, bags: DataFrame, threshold: float):
        self._bags, self._threshold = bags, threshold
        self._labels = bags.select("node", F.col("node").alias("label")).limit(0)

    def labelled(
        self, df: DataFrame, node: str = "node", label: str = "label"
    ) -> DataFrame:
        """Add each node's cluster label, which is the id of one of the cluster's nodes."""
        return df.join(self._labels.toDF(node, label), node, "left").withColumn(
            label, F.coalesce(label, node)
        )

    def in_mixed_groups(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key occurs in more than one cluster, adding the key's `frequency`."""
        is_mixed = (F.min("label") != F.max("label")).alias("mixed")
        key_stats = aggregate_by_key(
            self.labelled(df), key, is_mixed, F.count("*").alias("frequency")
        )
        return df.join(key_stats.where("mixed").drop("mixed"), key)

    def verify(self, pairs: DataFrame) -> None:
        """Compute the similarity of each (`node`, `pivot`) pair and merge their clusters if it meets the threshold."""
        pairs, metrics = materialize_and_measure(pairs.distinct(), pairs=F.count("*"))
        if not metrics["pairs"]:
            return
        bags = self._bags_of(
            pairs.select(F.explode(F.array("node", "pivot")).alias("node")).distinct()
        )
        # The pivot may be a hot key. Join it last, when rows are at full size, so Spark can split the skewed partition.
        bag_pairs = pairs.join(bags, "node").join(bags.toDF("pivot", "other"), "pivot")
        is_similar = self._suffices(
            F.size(F.array_intersect("bag", "other")), F.size("bag"), F.size("other")
        )
        edges = bag_pairs.where(is_similar).select("node", "pivot").union(self._labels)
        edges, metrics = materialize_and_measure(edges, links=F.count("*"))
        self._labels = label_connected_components(edges, metrics["links"])

    def search_exactly(self, nodes: DataFrame) -> None:
        """Run an exact similarity search over `nodes` and merge all clusters connected by an edge.

        In each `_prefixes` bucket, nodes outside the anchor's cluster probe the other nodes, which serve as pivots in
        batches of increasing size. Most probes merge into the anchor's cluster early and skip the later batches.
        """
        entries = materialize(self._prefixes(self._bags_of(nodes)))
        batch_start, batch_end = 0, _INITIAL_PIVOTS
        while True:
            pending = self.labelled(entries.where(F.col("members") > batch_start))
            unmerged = self.labelled(pending, "anchor", "anchor_label").where(
                "label != anchor_label"
            )
            probes, metrics = materialize_and_measure(unmerged, probes=F.count("*"))
            if not metrics["probes"]:
                return
            pivots = pending.where(F.col("turn").between(batch_start, batch_end - 1))
            pivots = pivots.select(
                "bucket", F.struct("node", "label", "size", "rest").alias("other")
            )
            is_candidate = self._suffices(
                F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
            )
            pairs = probes.join(pivots, "bucket").where(
                is_candidate & (F.col("label") != F.col("other.label"))
            )
            self.verify(
                pairs.selectExpr(
                    "greatest(node, other.node) AS node",
                    "least(node, other.node) AS pivot",
                )
            )
            batch_start = batch_end
            batch_end = batch_end * _PIVOT_GROWTH

    def _prefixes(self, bags: DataFrame) -> DataFrame:
        """Build the prefix index: bucket each node by every shingle that could be the rarest it shares with a match.

        `rest` counts the node's shingles from that one onward in frequency order, an upper bound on the overlap. A
        bucket's anchor is the node with the fewest preceding shingles, since it is the most likely to match.
        """
        shingles = bags.select(
            "node", F.size("bag").alias("size"), F.explode("bag").alias("bucket")
        )
        by_frequency = F.sort_array(
            F.collect_list(F.struct("frequency", "bucket"))
        ).bucket
        shared = (
            self.in_mixed_groups(shingles, "bucket")
            .groupBy("node", "size")
            .agg(by_frequency.alias("shared"))
        )
        size, max_overlap = F.col("size"), F.col("rest")
        entries = (
            shared.select(
                "node",
                "size",
                F.size("shared").alias("n_shared"),
                F.posexplode("shared"),
            )
            .selectExpr("col AS bucket", "node", "size", "n_shared - pos AS rest")
            .where(self._suffices(max_overlap, size, max_overlap))
        )
        anchor = F.min(F.struct(size - max_overlap, "node")).node
        entries = _find_bucket_collisions(
            entries, anchor, F.min("size").alias("least_size")
        )
        # Give a node the same relative pivot rank in all its buckets, so they generate the same candidate pairs.
        hash_rank = F.floor(
            F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40) * F.col("members")
        )
        pivot_rank = F.when(F.col("node") == F.col("anchor"), 0).otherwise(hash_rank)
        return entries.where(
            self._suffices(max_overlap, size, F.col("least_size"))
        ).withColumn("turn", pivot_rank)

    def _bags_of(self, nodes: DataFrame) -> DataFrame:
        return self._bags.join(materialize_join_keys(nodes), "node", "left_semi")

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap
            >= self._threshold * (size + other_size - overlap) - _ROUNDING_TOLERANCE
        )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _find_bucket_collisions(
    entries: DataFrame, anchor: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the entries that share a `bucket`, adding the bucket's `members` count and `anchor`."""
    buckets = aggregate_by_key(
        entries,
        "bucket",
        F.count("*").alias("members"),
        anchor.alias("anchor"),
        *extra_aggs
    )
    return entries.join(buckets.where("members > 1"), "bucket")


def _weighted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and occurrence count of each distinct shingle in each text."""
    words = TokenizedTexts(texts)
    widths = np.minimum(words.counts, shingle_words)
    offsets = counts_to_offsets(words.counts - widths + 1)
    text_indices, positions = expand_counts(np.diff(offsets))
    starts = words.first[text_indices] + positions
    hashes = words.hash_runs(starts, starts + widths[text_indices])
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    return (
        text_indices[distinct],
        hashes[distinct],
        np.diff(distinct, append=len(hashes)),
    )


def _band_keys(
    texts: pa.Array, shingle_words: int, bands: int, band_size: int
) -> pa.Array:
    signatures = compute_signatures(
        *_weighted_shingles(texts, shingle_words), len(texts), bands * band_size
    )
    text_indices, keys = expand_counts(np.full(len(texts), bands))
    keys = mix64(keys.view(np.uint64))
    for component in signatures.view(np.uint32).reshape(-1, band_size).T:
        keys = mix64(keys + component)
    return build_list_array(keys.view(np.int64), text_indices, len(texts))


def _bags(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Encode each shingle multiset as a set of numbered occurrences, so set intersection gives the multiset overlap."""
    text_indices, hashes, weights = _weighted_shingles(texts, shingle_words)
    shingle_indices, occurrences = expand_counts(weights)
    occurrence_hashes = hashes[shingle_indices] + GOLDEN_GAMMA * occurrences.view(
        np.uint64
    )
    return build_list_array(
        occurrence_hashes.view(np.int64), text_indices[shingle_indices], len(texts)
    )
