"""Operators on the saved output of earlier runs, whose input is no longer available.

Each saved row has the ``run_date`` of its run, the ``written_at`` timestamp of its file and a
``line_id``. A run's directory may still contain stale files from an earlier attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    left,
    length,
    row_number,
    substring_index,
    when,
)

from pairstats.functions.numbers import parse_integer
from pairstats.operators import cooccurrence
from pairstats.operators.collocation import bigram_counts, min_llr
from pairstats.operators.ordering import with_rank
from pairstats.operators.skew import join_lookup
from pairstats.operators.tables import latest_per_key
from pairstats.sources.sinks import saved_line
from pairstats.sources.text import extract_saved_score
from pairstats.workspace import materialize

# Critical value of the log-likelihood ratio (G2) at p = 0.001.
LLR_CRITICAL_VALUE_P001 = 10.83


def get_latest_scores(saved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, returning the keys and the most recently written ``score``."""
    return latest_per_key(saved, keys, ["written_at", "line_id"]).select(*keys, "score")


def rerank_runs(
    saved: DataFrame, threshold: float = LLR_CRITICAL_VALUE_P001
) -> DataFrame:
    """Filter scored bigrams by a stricter LLR threshold and add their ``rank`` within each run."""
    filtered = min_llr(
        get_latest_scores(saved, ["run_date", "source", "target"]), threshold
    )
    return with_rank(filtered, [desc("score"), "source", "target"], by=["run_date"])


def diff_latest_runs(saved: DataFrame) -> DataFrame:
    """Return bigrams ``added``, ``dropped`` or ``changed`` between each scorer's last two runs."""
    runs = saved.groupBy("scorer", "run_date").agg(count("*").alias("lines"))
    # Each window partition is small: one row per calendar day.
    recency_rank = row_number().over(
        Window.partitionBy("scorer").orderBy(desc("run_date"))
    )
    ranked_runs = materialize(runs.withColumn("age", recency_rank))
    latest_score_expr = "max_by(score, (written_at, line_id))"
    comparison = (
        join_lookup(saved, ranked_runs, ["scorer", "run_date"], "lines")
        .filter("age <= 2")
        .groupBy("scorer", "source", "target")
        .agg(
            expr(f"{latest_score_expr} FILTER (WHERE age = 2) AS old_score"),
            expr(f"{latest_score_expr} FILTER (WHERE age = 1) AS new_score"),
        )
    )
    return _classify_changes(comparison)


def diff_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``pair, old_score, new_score, status`` where two sets of saved lines differ.

    Pairs and scores come from :func:`aggregate_saved_lines`, so both saved formats are supported.
    """
    combined = old.selectExpr("line", "false AS is_new").union(
        new.selectExpr("line", "true")
    )
    comparison = (
        aggregate_saved_lines(combined, ["is_new"])
        .groupBy("pair")
        .agg(
            expr("max(score) FILTER (WHERE NOT is_new) AS old_score"),
            expr("max(score) FILTER (WHERE is_new) AS new_score"),
        )
    )
    return _classify_changes(comparison)


def _classify_changes(comparison: DataFrame) -> DataFrame:
    return comparison.filter("NOT old_score <=> new_score").selectExpr(
        "*",
        """CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'dropped'
            ELSE 'changed' END AS status""",
    )


def merge_neighbor_runs(saved: DataFrame) -> DataFrame:
    """Return each word's top neighbors by total count across all runs, with ``run_count``."""
    merged = (
        get_latest_scores(saved, ["run_date", "word", "neighbor"])
        .groupBy("word", "neighbor")
        .agg(
            # Counts may span the 64-bit range. Sum as decimal so only the final total has to fit.
            expr("bigint(sum(CAST(score AS DECIMAL(19)))) AS score"),
            count("*").alias("run_count"),
        )
    )
    return cooccurrence.top_neighbors(cooccurrence.min_count(merged))


def aggregate_saved_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group saved lines by pair and sum their scores, returning ``pair, line_count, score``.

    The pair is all the text before the last comma, so tokens containing commas are preserved.
    """
    score_text = substring_index("line", ",", -1)
    pair = left("line", length("line") - length(score_text) - 1)
    return lines.groupBy(*by, pair.alias("pair")).agg(
        count("*").alias("line_count"), F.sum(score_text.cast("double")).alias("score")
    )


def audit_saved_format(bigrams: DataFrame) -> DataFrame:
    """Count the pairs that cannot round-trip through the saved format because a token has a comma.

    ``outcome`` is ``misread`` if the ``saved_line`` would silently parse as a different pair, and
    ``unreadable`` if it would be malformed.
    """
    affected = bigrams.filter("contains(source, ',') OR contains(target, ',')")
    line = saved_line("source", "target", "pair_count")
    is_parseable = parse_integer(extract_saved_score("saved_line")).isNotNull()
    outcome = when(is_parseable, "misread").otherwise("unreadable")
    return (
        bigram_counts(affected)
        .withColumn("saved_line", line)
        .withColumn("outcome", outcome)
    )
