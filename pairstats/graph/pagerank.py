"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pairstats.graph.adjacency import Adjacency
from pairstats.operators.collocation import head_counts
from pairstats.operators.skew import join_lookup
from pairstats.workspace import materialize_with_metrics

_STEPS_PER_CHECKPOINT = 6


def pagerank(
    counts: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``node, score`` for ``source, target, pair_count`` edges. The scores sum to 1.

    Dangling nodes (those without outgoing edges) distribute their score uniformly over all nodes.
    This only rescales the solution, so the final normalization accounts for it. Iteration stops
    once the L1 error of the scores is provably below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be in [0, 1), not {damping}")
    weighted_edges = join_lookup(counts, head_counts(counts), ["source"], "head_count")
    transitions = weighted_edges.selectExpr(
        """stack(3, source, target, pair_count / head_count, source, source, 0D, target, target, 0D)
            AS (src, dst, share)"""
    )
    with Adjacency(
        transitions.groupBy("src", "dst").agg(F.sum("share").alias("share"))
    ) as graph:
        state = graph.nodes().withColumn("score", lit(1.0))
        while graph.size:
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = (
                    graph.send(state.select("node", "score"))
                    .groupBy("node")
                    .agg(
                        expr(f"1 + {damping}D * sum(score * share) AS score"),
                        expr("max(score) FILTER (WHERE own) AS before"),
                    )
                )
            state, metrics = materialize_with_metrics(
                state,
                total=F.sum("score"),
                change=expr("sum(abs(score - before))"),
                drift=expr("avg(score - before)"),
            )
            if (
                2 * metrics["change"] * damping / (1 - damping)
                <= tolerance * metrics["total"]
            ):
                return state.select(
                    "node", (col("score") / metrics["total"]).alias("score")
                )
            # The total converges more slowly than the relative scores, so extrapolate to its limit.
            state = state.withColumn(
                "score", 1 + (col("score") - 1) / (1 - metrics["drift"])
            )
        return state
