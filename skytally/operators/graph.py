"""Graph algorithms implemented as joins and aggregations over an edge table with the columns `src` and `dst`.

Each algorithm adds a self-loop to every node to carry its state into the next iteration. An iteration is then one
join and one aggregation that read the previous state only once, so several iterations chain into one Spark job.
Between jobs the state is materialized to shared storage, and only a few aggregates are collected to the driver.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skytally.sources.storage import materialize, materialize_and_measure

_PAGERANK_ITERATIONS_PER_JOB = 8
_PATH_ITERATIONS_PER_JOB = 6
_HOPS_PER_CONTRACTION = 4


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, within a relative `tolerance`.

    The random walk follows an edge, chosen by `weight`, with probability `damping`. Otherwise, and always from a
    dangling node, it teleports to any node. Scores are proportional to the solution of y = 1 + damping * P y, which
    needs no global sum per iteration. If an iteration changes no y by more than e, the relative error is at most e.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", (F.col("weight") / F.col("outflow")).alias("share")
    )
    message_edges = materialize(
        transitions.unionByName(
            _build_self_loops(edges).withColumn("share", F.lit(0.0))
        )
    )

    # Each job starts from y0 and keeps y1, y2, ... as columns, because the next y0 is a linear combination of them.
    iterate_names = [f"y{step}" for step in range(_PAGERANK_ITERATIONS_PER_JOB + 1)]
    iterates = [F.col(name) for name in iterate_names[1:]]
    carried_iterates = [_self_message_value(name).alias(name) for name in iterate_names]
    updates = [
        (1 + damping * F.sum(F.col("share") * F.col(old))).alias(new)
        for old, new in itertools.pairwise(iterate_names)
    ]
    deltas = [f"({new} - {old})" for old, new in itertools.pairwise(iterate_names)]
    metric_exprs = {
        "total": F.sum(iterates[-1]),
        "largest_move": F.expr(f"max(abs({deltas[-1]}))"),
        "total_move": F.expr(f"sum(abs({deltas[-1]}))"),
        "products": F.expr(
            f"array({', '.join(f'sum({left} * {right})' for left in deltas for right in deltas)})"
        ),
    }

    state = message_edges.where(_is_self_loop()).select(
        F.col("src").alias("node"), F.lit(1.0).alias("y0")
    )
    previous_total_delta = math.inf
    use_extrapolation = True
    while True:
        for step, update in enumerate(updates, start=1):
            state = _send_messages(state, message_edges).agg(
                *carried_iterates[:step], update
            )
        state, metrics = materialize_and_measure(state, **metric_exprs)
        if (metrics["largest_move"] or 0.0) <= tolerance / (2 + tolerance):
            return state.select(
                "node", (iterates[-1] / (metrics["total"] or 1.0)).alias("score")
            )

        # Plain iteration is guaranteed to shrink the total delta. Disable extrapolation if it ever falls behind.
        use_extrapolation = (
            use_extrapolation
            and metrics["total_move"] <= damping * previous_total_delta
        )
        previous_total_delta = metrics["total_move"]
        initial_score = (
            _extrapolate_scores(iterates, metrics["products"])
            if use_extrapolation
            else iterates[-1]
        )
        state = state.select("node", initial_score.alias("y0"))


def _extrapolate_scores(iterates: list[Column], delta_products: list[float]) -> Column:
    """Combine the iterates to minimize the residual (reduced rank extrapolation). This halves the iteration count."""
    gram_matrix = np.reshape(delta_products, (len(iterates), len(iterates)))
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(len(iterates))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(iterates)))
    return sum(
        iterate * float(weight)
        for iterate, weight in zip(iterates, weights / weights.sum())
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum total `length` and minimum `hops` for each `node` reachable from `sources`.

    The two minimums may come from different paths. Lengths must be non-negative integers.
    """
    edge_costs = edges.select(
        "src",
        "dst",
        F.col("length").alias("added_length"),
        F.lit(1).alias("added_hops"),
    )
    message_edges = materialize(
        edge_costs.unionByName(
            _build_self_loops(edges).withColumns(
                dict.fromkeys(edge_costs.columns[2:], F.lit(0))
            )
        )
    )

    min_length = F.min(F.col("length") + F.col("added_length"))
    min_hops = F.min(F.col("hops") + F.col("added_hops"))
    improved = F.coalesce(
        (min_length < _self_message_value("length"))
        | (min_hops < _self_message_value("hops")),
        F.lit(True),
    )
    state = sources.select(
        "node", F.lit(0).cast("long").alias("length"), F.lit(0).alias("hops")
    )
    while True:
        for _ in range(_PATH_ITERATIONS_PER_JOB):
            state = _send_messages(state, message_edges).agg(
                min_length.alias("length"),
                min_hops.alias("hops"),
                improved.alias("improved"),
            )
        state, metrics = materialize_and_measure(state, improved=F.count_if("improved"))
        if not metrics["improved"]:
            return state.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component` (identified by its smallest node) and the component `size`.

    Edge direction is ignored. Each round, nodes elect a leader within a few hops using a reseeded hash, and the graph
    is contracted to its leaders until no edges remain. Even a long chain therefore takes only O(log n) jobs.
    """
    message_edges = materialize(_to_undirected(edges))
    labels = None
    for seed in itertools.count():
        leaders = materialize(_elect_leaders(message_edges, seed))
        labels = (
            leaders
            if labels is None
            else _replace_with_leaders(labels, "leader", leaders)
        )
        contracted = _replace_with_leaders(
            _replace_with_leaders(message_edges, "src", leaders), "dst", leaders
        ).where(F.col("src") < F.col("dst"))
        message_edges, metrics = materialize_and_measure(
            _to_undirected(contracted), links=F.count("*")
        )
        if not metrics["links"]:
            break
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(components, "leader").select("node", "component", "size")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate = F.struct(
        F.xxhash64("src", F.lit(seed)).alias("priority"), F.col("src").alias("leader")
    )
    state = edges.groupBy(F.col("dst").alias("node")).agg(
        F.min(candidate).alias("ballot")
    )
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        state = _send_messages(state, edges).agg(F.min("ballot").alias("ballot"))
    return state.select("node", "ballot.leader")


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = df.join(leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, plus a self-loop at each endpoint."""
    endpoints = F.col("src"), F.col("dst")
    pairs = [
        F.struct(src.alias("src"), dst.alias("dst"))
        for src in endpoints
        for dst in endpoints
    ]
    return edges.select(F.inline(F.array(*pairs))).distinct()


def _build_self_loops(edges: DataFrame) -> DataFrame:
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    return nodes.withColumn("dst", F.col("src"))


def _is_self_loop() -> Column:
    return F.col("src") == F.col("dst")


def _self_message_value(column: str) -> Column:
    """Return the value a node sent to itself, for use in a `_send_messages` aggregation."""
    return F.max(F.when(_is_self_loop(), F.col(column)))


def _send_messages(state: DataFrame, edges: DataFrame) -> GroupedData:
    """Send each node's state along its outgoing edges and group the messages by destination node."""
    return state.join(edges, F.expr("node = src")).groupBy(F.expr("dst AS node"))
