"""Recommend new children for each parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least

from pairstats.operators.cooccurrence import cooccurrence_matrix, explode_children
from pairstats.operators.ordering import top_per_group, with_rank
from pairstats.operators.skew import join_skew_aware, join_lookup, join_tiled
from pairstats.workspace import materialize, store

_MAX_RANKS_PER_ROW = 1024
_TRANSITIONS_PER_PAGE = 32


def recommend_children(entries: DataFrame, top: int = 10) -> DataFrame:
    """Recommend to each non-empty parent the ``top`` known children that it has never had.

    The model is a two-step random walk: from parent to child, weighted by interaction count, then
    to a neighboring child, weighted by co-occurrence. A candidate is scored by its most likely
    walk. A parent with n children has seen at most n of any child's neighbors, so only each child's
    first ``n + top`` neighbors are needed and the rest can be pruned for high-degree children. If
    the walks produce too few candidates, the children with the most parents backfill the list.

    Returns ``parent, rank, child``.
    """
    interactions = store(explode_children(entries).groupBy("parent", "child").count())
    seen_pairs = interactions.filter("parent != ''")

    def select_top_unseen(scored: DataFrame) -> DataFrame:
        unseen = scored.join(seen_pairs, ["parent", "child"], "anti")
        return top_per_group(unseen, ["parent"], [desc("score"), "child"], top)

    search_depths = store(
        seen_pairs.groupBy("parent").agg((count("*") + top).alias("depth"))
    )
    pages = expr(f"explode(sequence(0, depth DIV {_TRANSITIONS_PER_PAGE}))")
    seeds = join_skew_aware(seen_pairs, search_depths, ["parent"], "depth")
    transitions = _transition_probabilities(entries)
    degrees = store(transitions.groupBy("child").agg(count("*").alias("width")))
    seeds = join_skew_aware(seeds, degrees, ["child"]).withColumn(
        "depth", least("depth", "width")
    )
    walk_scores = (
        join_tiled(
            store(seeds.withColumn("page", pages)), transitions, ["child", "page"]
        )
        .filter("rank <= depth")
        .groupBy("parent", col("neighbor").alias("child"))
        .agg(expr("max(count * share) AS score"))
    )
    walk_candidates = materialize(select_top_unseen(walk_scores))
    complete_parents = walk_candidates.filter(col("rank") == top)
    fallback_candidates = _popularity_fallback(
        interactions, search_depths.join(complete_parents, "parent", "anti")
    )
    candidates = walk_candidates.drop("rank").unionByName(fallback_candidates)
    deduplicated = candidates.groupBy("parent", "child").agg(
        F.max("score").alias("score")
    )
    return select_top_unseen(deduplicated).select("parent", "rank", "child")


def _transition_probabilities(entries: DataFrame) -> DataFrame:
    """Store and return ``child, neighbor, share``, with each child's top neighbor at ``rank`` 1."""
    matrix = cooccurrence_matrix(entries).filter("word != neighbor")
    totals = matrix.groupBy("word").agg(F.sum("score").alias("total"))
    probabilities = join_lookup(matrix, totals, ["word"], "total").selectExpr(
        "word AS child", "neighbor", "score / total AS share"
    )
    ranked = with_rank(probabilities, [desc("share"), "neighbor"], by=["child"])
    return store(ranked.withColumn("page", expr(f"rank DIV {_TRANSITIONS_PER_PAGE}")))


def _popularity_fallback(interactions: DataFrame, parents: DataFrame) -> DataFrame:
    """Pair each parent with the ``depth`` children with the most parents, scored below any walk."""
    popularity = interactions.groupBy("child").agg(count("*").alias("parents"))
    ranking = store(with_rank(popularity, [desc("parents"), "child"]))
    range_starts = parents.selectExpr(
        "*", f"explode(sequence(1, depth, {_MAX_RANKS_PER_ROW})) AS start"
    )
    ranks = range_starts.repartition("parent", "start").selectExpr(
        "parent",
        f"explode(sequence(start, least(depth, start + {_MAX_RANKS_PER_ROW - 1}))) AS rank",
    )
    return join_skew_aware(ranks, ranking, ["rank"]).selectExpr(
        "parent", "child", "-rank AS score"
    )
