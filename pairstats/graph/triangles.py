"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pairstats.graph.adjacency import join_endpoint_labels
from pairstats.operators.skew import join_skew_aware, join_tiled
from pairstats.workspace import store


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, triangles, clustering`` for distinct undirected ``src, dst`` edges.

    Each edge is oriented from its lower-degree endpoint to the other, and a triangle is found at
    the vertex with two outgoing edges. This avoids enumerating a hub's neighbor pairs and bounds
    every out-degree by the square root of twice the edge count.
    """
    edges = store(edges.select("src", "dst"))
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node")
    degrees = store(endpoints.groupBy("node").agg(count("*").alias("degree")))
    ranked = join_endpoint_labels(
        edges, degrees.selectExpr("node", "(degree, node) AS label")
    )
    low, high = (f"{func}(src_label, dst_label).node" for func in ("least", "greatest"))
    oriented = store(ranked.selectExpr(f"{low} AS corner", f"{high} AS src"))

    wedges = join_tiled(oriented, oriented.toDF("corner", "dst"), ["corner"]).filter(
        "src < dst"
    )
    closing_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    # The number of wedges an edge closes is bounded by the smaller degree of its endpoints.
    closing_edges = join_endpoint_labels(closing_edges, degrees.toDF("node", "label"))
    closing_edges = store(
        closing_edges.selectExpr("src", "dst", "least(src_label, dst_label) AS wedges")
    )
    triangles = join_skew_aware(wedges, closing_edges, ["src", "dst"], "wedges")
    counts = (
        triangles.selectExpr("explode(array(corner, src, dst)) AS node")
        .groupBy("node")
        .count()
    )
    return degrees.join(counts, "node", "left").selectExpr(
        "node",
        "degree",
        "coalesce(count, 0) AS triangles",
        "coalesce(try_divide(2 * count, degree * (degree - 1D)), 0) AS clustering",
    )
