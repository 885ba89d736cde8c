"""Score how anomalous the order of an entry's children is, using bigram surprisal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, ln

from pairstats.operators.documents import adjacent_bigrams
from pairstats.operators.skew import join_skew_aware
from pairstats.workspace import store

_TRANSITION_KEYS = ["source", "target"]


def score_entry_surprisal(training: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``line_id, step_count, mean_surprise, max_surprise`` for entries with a transition."""
    return (
        score_transition_surprisal(training, entries)
        .groupBy("line_id")
        .agg(
            count("*").alias("step_count"),
            avg("surprise").alias("mean_surprise"),
            F.max("surprise").alias("max_surprise"),
        )
    )


def score_transition_surprisal(training: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``line_id, source, target, surprise`` for every transition in ``entries``.

    The Laplace-smoothed surprisal of a transition from child a to the next child b is
    -ln((c + 1) / (h + V)). In ``training``, c is the count of that transition, h is the count of
    all transitions from a, and V is the number of distinct children plus 1.

    Both inputs are counted together, so a hot join key is spread across tasks even if it does not
    occur in ``training``.
    """
    # A null terminator makes every child a source, so the same pass also yields the vocabulary.
    terminated = training.selectExpr(
        "concat(children, array(NULL)) AS children", "true AS trains"
    )
    combined = terminated.union(entries.selectExpr("children", "false"))
    count_exprs = expr("count_if(trains) AS pair_count"), expr(
        "count_if(NOT trains) AS asked"
    )
    transition_counts = store(
        adjacent_bigrams(combined, ["trains"])
        .groupBy(*_TRANSITION_KEYS)
        .agg(*count_exprs)
    )
    source_stats = store(
        transition_counts.groupBy("source").agg(
            expr("sum(IF(target IS NULL, 0, pair_count)) AS head_count"),
            expr("max(pair_count) > 0 AS is_known"),
            count("*").alias("targets"),
        )
    )
    vocab_size = source_stats.selectExpr("count_if(is_known) + 1").scalar()
    surprisal = ln((col("head_count") + vocab_size) / (col("pair_count") + 1))
    to_score = join_skew_aware(
        transition_counts.filter("asked > 0"), source_stats, ["source"], "targets"
    )
    scored = store(
        to_score.select(*_TRANSITION_KEYS, "asked", surprisal.alias("surprise"))
    )
    entry_transitions = join_skew_aware(
        adjacent_bigrams(entries, ["line_id"]), scored, _TRANSITION_KEYS, "asked"
    )
    return entry_transitions.select("line_id", *_TRANSITION_KEYS, "surprise")
