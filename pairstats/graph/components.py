"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairstats.graph.adjacency import (
    Adjacency,
    join_endpoint_labels,
    label_groups_by_min_node,
    compose_labels,
)
from pairstats.graph.propagation import assign_random_ids, spread, with_self_loops
from pairstats.workspace import materialize, store


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, group, size`` for undirected ``src, dst`` edges; ``group`` is the minimum node.

    Each node adopts the minimum random id within a few hops, and nodes that share an id are
    contracted into one. Each level shrinks even a long path severalfold, so the number of levels is
    logarithmic in the component size rather than proportional to its diameter.
    """
    return label_groups_by_min_node(_component_labels(links), ["label"])


def _component_labels(links: DataFrame, contracted: bool = False) -> DataFrame:
    edges = links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "0 AS cost")
    with Adjacency(with_self_loops(edges)) as graph:
        if contracted:
            ids = graph.nodes().selectExpr("node", "xxhash64(node) AS value")
        else:
            ids = assign_random_ids(graph.nodes())
        state, has_converged = spread(graph, ids)
    labels = state.selectExpr("node", "value AS label")
    if has_converged:
        return labels

    cut_edges = join_endpoint_labels(graph.edges, labels).filter(
        "src_label < dst_label"
    )
    coarse_edges = store(
        cut_edges.selectExpr("src_label AS src", "dst_label AS dst").distinct()
    )
    merged_labels = _component_labels(coarse_edges, contracted=True)
    # Converged components are absent from the contracted graph; assign the id they would have had.
    groups = (
        labels.selectExpr("label AS node")
        .distinct()
        .join(merged_labels, "node", "left")
    )
    coarse_labels = groups.selectExpr(
        "node", "coalesce(label, xxhash64(node)) AS label"
    )
    return materialize(compose_labels(labels, coarse_labels))
