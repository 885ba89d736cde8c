"""Approximate statistics that use bounded-size sketches or samples instead of every pair."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from pairstats.operators.cooccurrence import WINDOW, cooccurrence_matrix, neighbor_pairs

# Log2 of the HyperLogLog bucket counts, for standard errors of 1.6% and 0.8%.
_WORD_SKETCH_BITS = 12
_DAY_SKETCH_BITS = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def frequent_pairs(
    bigrams: DataFrame, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return ``source, target, estimate, total`` for pairs with at least ``share`` of observations.

    Each task keeps a Misra-Gries sketch whose size depends only on ``error``. Estimates never
    undercount, and overcount by at most ``error * total``. Every pair that reaches ``share`` is
    therefore returned, and none below ``share - error``.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, not {error}")
    capacity = math.ceil(4 / error)
    keyed = bigrams.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS part",
        "concat(length(source), ':', source, target) AS pair",
    )
    # Add a null pair (dropped below) so that even an empty input produces a sketch to merge.
    padded = keyed.union(bigrams.sparkSession.sql("SELECT 0, string(NULL)"))
    partial_sketches = padded.groupBy("part").agg(
        expr(f"approx_top_k_accumulate(pair, {capacity}) AS sketch"),
        count("pair").alias("seen"),
    )
    # Move the few partial sketches to one partition, because combining fails on an empty partition.
    merged = partial_sketches.repartition(1).selectExpr(
        f"approx_top_k_combine(sketch, {capacity}) AS sketch", "sum(seen) AS total"
    )
    k = min(capacity, math.ceil(1 / (share - error)) + 1)
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {k})) AS (pair, estimate)"
    frequent = (
        merged.selectExpr("total", top_k_expr)
        .dropna()
        .filter(f"estimate >= {share}BD * total")
    )
    source_start = "instr(pair, ':') + 1"
    source_length = "int(substring_index(pair, ':', 1))"
    return frequent.selectExpr(
        f"substr(pair, {source_start}, {source_length}) AS source",
        f"substr(pair, {source_start} + {source_length}) AS target",
        "estimate",
        "total",
    )


def distinct_neighbors(entries: DataFrame, window: int = 2) -> DataFrame:
    """Return exact pair ``occurrences`` and approximate ``distinct_neighbors`` per ``word``."""
    sketch = hll_sketch_agg(xxhash64("neighbor"), _WORD_SKETCH_BITS)
    return (
        neighbor_pairs(entries, window)
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_estimate(sketch).alias("distinct_neighbors"),
        )
    )


def daily_summaries(bigrams: DataFrame) -> DataFrame:
    """Return ``observations`` and HLL sketches of ``pairs`` and ``tokens`` per ``log_date``."""

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _DAY_SKETCH_BITS)

    return bigrams.groupBy("log_date").agg(
        count("*").alias("observations"),
        build_sketch("source", "target").alias("pairs"),
        hll_union(build_sketch("source"), build_sketch("target")).alias("tokens"),
    )


def vocabulary_growth(summaries: DataFrame) -> DataFrame:
    """Estimate each day's distinct pairs, and the cumulative distinct pairs and tokens to date."""
    running_window = (
        "OVER (ORDER BY log_date)"  # Unpartitioned, but only one row per calendar day.
    )
    return summaries.selectExpr(
        "log_date",
        "observations",
        "hll_sketch_estimate(pairs) AS day_pairs",
        f"hll_sketch_estimate(hll_union_agg(pairs) {running_window}) AS pairs_so_far",
        f"hll_sketch_estimate(hll_union_agg(tokens) {running_window}) AS tokens_so_far",
    )


def vocabulary_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a single row of ``observations, pairs, tokens`` for an inclusive date range."""
    return summaries.filter(col("log_date").between(start_date, end_date)).selectExpr(
        "coalesce(sum(observations), 0) AS observations",
        "hll_sketch_estimate(hll_union_agg(pairs)) AS pairs",
        "hll_sketch_estimate(hll_union_agg(tokens)) AS tokens",
    )


def score_quantiles(
    scored: DataFrame,
    permilles: Sequence[int] = (500, 750, 900, 950, 990, 999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Compute approximate quantiles of ``score`` without a sort.

    Returns ``permille, score, pairs_scored``, or no rows if the input is empty.
    """
    fractions = [permille / 1000 for permille in permilles]
    summary = scored.agg(
        percentile_approx("score", fractions, math.ceil(1 / rank_error)).alias("score"),
        count("*").alias("pairs_scored"),
    )
    labelled = summary.withColumn("permille", lit(list(permilles)))
    return labelled.select(inline(arrays_zip("permille", "score")), "pairs_scored")


def sampled_cooccurrence(
    entries: DataFrame, one_in: int = 10, window: int = WINDOW, seed: int = 0
) -> DataFrame:
    """Return ``word, neighbor, estimate`` by scaling up the counts from a sample of whole entries.

    Sampling hashes ``line_id``, so it is independent of partitioning and row order. Spark pushes
    the filter down, so it runs before the lines are split.
    """
    in_sample = pmod(xxhash64(lit(seed), "line_id"), lit(one_in)) == 0
    matrix = cooccurrence_matrix(entries.filter(in_sample), window)
    return matrix.select("word", "neighbor", (col("score") * one_in).alias("estimate"))
