"""Minimum-value propagation along edges, the basis of shortest paths and connected components.

Edges have ``src, dst, cost``. A *state* has a ``value`` for each ``node``. In each superstep, a node
takes the minimum of its own value and each in-neighbor's value plus the edge cost. Where a function
takes ``by``, propagation runs independently for each group of those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    try_add,
    xxhash64,
)

from pairstats.graph.adjacency import Adjacency, with_small_broadcasts
from pairstats.operators.ordering import top_per_group
from pairstats.operators.skew import join_skew_aware, join_many
from pairstats.workspace import Scratch, materialize, materialize_with_metrics, store

_STEPS_PER_CHECKPOINT = 7
# Shortcut edges need extra joins, so add them only once slow convergence indicates long paths.
_CHECKPOINTS_WITHOUT_SHORTCUTS = 3
_SHORTCUTS_PER_NODE = 3
_JUMPS_PER_TABLE = 4


def assign_random_ids(nodes: DataFrame) -> DataFrame:
    """Assign each of the distinct nodes a unique, pseudorandom ``value``."""
    # Hashing a single 64-bit integer is collision-free.
    return materialize(
        nodes.withColumn("value", xxhash64(monotonically_increasing_id()))
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by minimum cost, adding zero-cost self-loops so nodes keep their values."""
    edges_with_loops = edges.selectExpr(
        "stack(3, src, dst, cost, src, src, 0, dst, dst, 0) AS (src, dst, cost)"
    )
    return edges_with_loops.groupBy("src", "dst").agg(F.min("cost").alias("cost"))


def spread(
    graph: Adjacency, state: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Run one checkpoint interval of supersteps, and return the state and whether it converged.

    The edges of ``graph`` must come from :func:`with_self_loops`.
    """
    min_expr = "min(value + cost)"
    decreased_expr = f"coalesce({min_expr} < min(value) FILTER (WHERE own), true)"
    state = state.withColumn("fresh", lit(True))
    for _ in range(_STEPS_PER_CHECKPOINT):
        messages = graph.send(state).filter("own OR fresh").groupBy(*by, "node")
        state = messages.agg(
            expr(f"{min_expr} AS value"), expr(f"{decreased_expr} AS fresh")
        )
    state, metrics = materialize_with_metrics(state, changes=count_if("fresh"))
    return state.drop("fresh"), metrics["changes"] == 0


@with_small_broadcasts
def lowest_values(
    edges: DataFrame, state: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Propagate minimum values until convergence.

    If convergence is slow, path doubling adds shortcut edges. They cannot change the result, but
    make the number of supersteps needed to traverse a path logarithmic in its length.
    """
    shortcuts = None
    while True:
        with Adjacency(with_self_loops(edges)) as graph:
            for _ in range(_CHECKPOINTS_WITHOUT_SHORTCUTS if shortcuts is None else 1):
                state, converged = spread(graph, state, by)
                if converged:
                    return state
        if shortcuts is None:
            shortcuts = _limit_paths_per_node(graph.edges)
        shortcuts = _double_paths(_double_paths(shortcuts, graph.size), graph.size)
        edges = graph.edges.unionByName(shortcuts)


@with_small_broadcasts
def longest_chains(edges: DataFrame) -> DataFrame:
    """Return ``node, depth``, the longest path length to each node of a DAG of ``src, dst`` edges.

    Uses policy iteration: after a few supersteps, every node selects its deepest in-neighbor as its
    parent. Pointer jumping finds the depths of that forest in a logarithmic number of rounds, and
    propagation resumes from them. The work is therefore sublinear in the longest path's length,
    even when shorter paths reach the same nodes.
    """
    # With a cost of -1 per edge, the minimum value corresponds to the longest path.
    weighted_edges = with_self_loops(edges.withColumn("cost", lit(-1)))
    with Scratch() as scratch, Adjacency(weighted_edges) as graph:
        state, converged = spread(graph, graph.nodes().withColumn("value", lit(0)))
        while not converged:
            messages = graph.send(state.withColumn("sender", col("node"))).groupBy(
                "node"
            )
            parent_expr = "min_by(sender, (value, hash(sender, node, value))) FILTER (WHERE NOT own)"
            depths = _forest_depths(messages.agg(expr(parent_expr).alias("ahead")))
            state, converged = spread(
                graph, depths.selectExpr("node", "-hops AS value")
            )
        return scratch.keep(state.selectExpr("node", "-value AS depth"))


def _forest_depths(parents: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``hops`` to its root, given its parent ``ahead`` (null for roots)."""
    paths = store(parents.withColumn("hops", isnotnull("ahead").cast("int")))
    while not paths.filter("ahead IS NOT NULL").isEmpty():
        jump_table = paths.toDF("next", "further", "more")
        for _ in range(_JUMPS_PER_TABLE):
            # Nodes that reached their root join on their own ID to avoid skew on a null join key.
            keyed_paths = paths.withColumn("next", coalesce("ahead", "node"))
            paths = join_skew_aware(keyed_paths, jump_table, ["next"]).selectExpr(
                "node",
                "nvl2(ahead, further, NULL) AS ahead",
                "hops + nvl2(ahead, more, 0) AS hops",
            )
        paths = store(paths)
    return paths


def _limit_paths_per_node(paths: DataFrame) -> DataFrame:
    outgoing = (
        paths.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("cost").alias("cost"))
    )
    sampled = top_per_group(outgoing, ["src"], [xxhash64("dst")], _SHORTCUTS_PER_NODE)
    return store(sampled.drop("rank"))


def _double_paths(paths: DataFrame, max_cost: int) -> DataFrame:
    left = paths.toDF("src", "middle", "there")
    right = paths.toDF("middle", "dst", "on")
    joined = join_many(left, right, ["middle"])
    doubled = joined.select("src", "dst", try_add("there", "on").alias("cost"))
    return _limit_paths_per_node(doubled.filter(col("cost") <= max_cost))
