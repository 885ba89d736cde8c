"""Strongly connected components (SCCs) and their topological order."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pairstats.graph.adjacency import (
    join_endpoint_labels,
    label_groups_by_min_node,
    with_small_broadcasts,
)
from pairstats.graph.propagation import longest_chains, lowest_values, assign_random_ids
from pairstats.operators.skew import join_skew_aware
from pairstats.workspace import materialize, store


@with_small_broadcasts
def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return ``node, group, size`` for the strongly connected components with two or more nodes.

    Edges are directed from ``src`` to ``dst``, and each SCC is labeled with its minimum node. Each
    iteration computes every node's minimum upstream and minimum downstream random id. If the two
    match, the node is in the same SCC as the node with that id, and that SCC is complete. An edge
    whose endpoints differ in either id is on no cycle and is pruned. The remaining subgraph is
    processed again with new ids.
    """
    edges = materialize(edges.filter("src != dst").select("src", "dst").distinct())
    scc_dfs = [
        edges.selectExpr("src AS node", "0 AS search", "0L AS label").filter("false")
    ]
    for iteration in count():
        nodes = assign_random_ids(_nodes_with_in_and_out_edges(edges))
        if nodes.isEmpty():
            break
        ids = nodes.withColumnRenamed("value", "label")
        min_ids = _propagate_min_ids(join_endpoint_labels(edges, ids), nodes)
        resolved = min_ids.filter("upstream = downstream")
        scc_dfs.append(resolved.select("node", lit(iteration), "upstream"))
        unresolved = min_ids.filter("upstream != downstream")
        labeled_edges = join_endpoint_labels(
            edges, unresolved.selectExpr("node", "(upstream, downstream) AS label")
        )
        edges = store(
            labeled_edges.filter("src_label = dst_label").select("src", "dst")
        )
    return label_groups_by_min_node(
        reduce(DataFrame.union, scc_dfs), ["search", "label"]
    ).filter("size > 1")


@with_small_broadcasts
def start_waves(nodes: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return ``node, group, wave``, a topological order where each ``src`` starts after its ``dst``.

    Nodes in the same SCC start together, and every other node forms a singleton group. A group's
    wave is the length of the longest chain of other groups that it depends on.
    """
    edges = store(dependencies.select("src", "dst").distinct())
    members = nodes.join(cycle_groups(edges), "node", "left")
    members = store(members.selectExpr("node", "coalesce(`group`, node) AS label"))
    cross_group_edges = join_endpoint_labels(edges, members).filter(
        "src_label != dst_label"
    )
    dag_edges = cross_group_edges.selectExpr("dst_label AS src", "src_label AS dst")
    depths = longest_chains(dag_edges).toDF("label", "depth")
    waves = members.groupBy("label").count().join(depths, "label", "left")
    with_depths = join_skew_aware(members, store(waves), ["label"], "count")
    return with_depths.selectExpr(
        "node", "label AS group", "coalesce(depth, 0) AS wave"
    )


def _nodes_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return the nodes that have both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(leaves) AND any(NOT leaves) AS passable")
    )
    return node_flags.filter("passable").select("node")


def _propagate_min_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's minimum ancestor id (``upstream``) and descendant id (``downstream``).

    Both are propagated in the same iterations, over the graph and a reversed copy of it.
    """
    flipped = expr("explode(array(false, true)) AS flipped")
    doubled_edges = edges.select("src", "dst", flipped).selectExpr(
        "(flipped, IF(flipped, dst, src) AS node) AS src",
        "(flipped, IF(flipped, src, dst) AS node) AS dst",
        "0 AS cost",
    )
    initial_state = nodes.select("*", flipped).selectExpr(
        "(flipped, node) AS node", "value"
    )
    return materialize(
        lowest_values(doubled_edges, initial_state)
        .select("node.*", "value")
        .groupBy("node")
        .agg(
            expr("min(value) FILTER (WHERE NOT flipped) AS upstream"),
            expr("min(value) FILTER (WHERE flipped) AS downstream"),
        )
    )
