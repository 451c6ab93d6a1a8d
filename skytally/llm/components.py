"""Connected components of graphs that are mostly stars, such as the links between near duplicates.

Each task joins up a bounded share of the links on its own. Where a node comes out under different roots in different
tasks, those roots are the links of the next, smaller graph. A star with any number of links thus shrinks to one row
per task before anything is shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import aggregate_by_key
from skytally.llm.words import mix64
from skytally.shipping import ship_package
from skytally.sources.storage import materialize, materialize_and_measure


def label_connected_components(
    edges_df: DataFrame, n_edges: int, edges_per_task: int = 500_000, depth: int = 0
) -> DataFrame:
    """Map each `node` to a `label`, its component's representative, given a materialized table of `n_edges` pairs of longs."""
    ship_package(edges_df.sparkSession)
    n_tasks = max(1, math.ceil(n_edges / edges_per_task))
    # Range-partition the edges by their second node, the hub, so that a small star stays in one task.
    partitioned_df = (
        edges_df.toDF("node", "hub").repartitionByRange(n_tasks, "hub", "node")
        if n_tasks > 1
        else edges_df.coalesce(1)
    )
    roots_df = materialize(
        partitioned_df.mapInArrow(
            partial(_find_local_roots, seed=depth), "node long, label long"
        )
    )
    if n_tasks == 1:
        return roots_df

    min_roots_df = aggregate_by_key(roots_df, "node", F.min("label").alias("root"))
    root_edges_df = (
        roots_df.join(min_roots_df, "node")
        .where("label != root")
        .select("label", "root")
        .distinct()
    )
    root_edges_df, metrics = materialize_and_measure(root_edges_df, links=F.count("*"))
    root_labels_df = label_connected_components(
        root_edges_df, metrics["links"], edges_per_task, depth + 1
    ).toDF("root", "label")
    return materialize(
        min_roots_df.join(root_labels_df, "root", "left").selectExpr(
            "node", "coalesce(label, root) AS label"
        )
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, linking roots in a different random order at each recursion depth."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1)
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
    _, first_seen, node_idx = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints.ravel()[first_seen]
    parents = np.arange(len(first_seen))
    while (node_idx := node_idx[:, node_idx[0] != node_idx[1]]).size:
        np.minimum.at(parents, node_idx.max(axis=0), node_idx.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        node_idx = parents[node_idx]
    yield pa.record_batch({"node": nodes, "label": nodes[parents]})
