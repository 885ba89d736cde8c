"""Reports for interpreting a collocation ranking and tuning its thresholds.

All functions take pair counts: one ``source, target, pair_count`` row per distinct pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    explode,
    lag,
    lit,
    when,
)

from pairstats.functions import scores
from pairstats.functions.scores import exact_product
from pairstats.operators import collocation
from pairstats.operators.ordering import with_rank
from pairstats.operators.skew import join_tiled
from pairstats.workspace import materialize, materialize_with_metrics

# Critical value of G2 at a significance level of 0.01.
LLR_CRITICAL_VALUE_P01 = 6.63


def association_measures(counts: DataFrame) -> DataFrame:
    """Return the G2 collocations with their signed G2, PMI, Dice, t-score and chi-square."""
    score = col("score")
    return collocation.score_counts(counts).select(
        "source",
        "target",
        "pair_count",
        when(scores.is_positively_associated(), score)
        .otherwise(-score)
        .alias("signed_g2"),
        scores.pmi().alias("pmi"),
        scores.dice().alias("dice"),
        scores.t_score().alias("t_score"),
        scores.chi_square().alias("chi_square"),
    )


def frequency_coverage(counts: DataFrame) -> DataFrame:
    """Add each pair's ``rank`` by count and the cumulative ``coverage`` of the input at that rank.

    The cumulative sum is derived from a histogram of the counts. N observations have at most
    sqrt(2N) distinct counts, which bounds the size of the unpartitioned window and the broadcast.
    """
    ranked = with_rank(counts, [desc("pair_count"), "source", "target"])
    cumulative_window = "OVER (ORDER BY pair_count DESC)"
    histogram = ranked.groupBy("pair_count").agg(count("*").alias("pairs"))
    cumulative_histogram = histogram.selectExpr(
        "pair_count",
        f"sum(pairs) {cumulative_window} AS last_rank",
        f"sum(pairs * pair_count) {cumulative_window} AS covered",
        "sum(pairs * pair_count) OVER () AS total",
    )
    coverage_expr = "(covered - (last_rank - rank) * pair_count) / total AS coverage"
    joined = ranked.join(broadcast(cumulative_histogram), "pair_count")
    return joined.selectExpr(*counts.columns, "rank", coverage_expr)


def threshold_sweep(
    counts: DataFrame,
    supports: Sequence[int] = (1, 2, 5, 10, 50),
    llrs: Sequence[int] = (1, 4, 7, 11, 100),
) -> DataFrame:
    """Count the pairs, observations and sources retained at each minimum support and score."""

    def explode_threshold_grid(df: DataFrame) -> DataFrame:
        return df.withColumn("min_support", explode(lit(list(supports)))).withColumn(
            "min_score", explode(lit(list(llrs)))
        )

    scored = collocation.score_counts(counts, min(supports), min(llrs))
    retained = explode_threshold_grid(scored).filter(
        "pair_count >= min_support AND score >= min_score"
    )
    by_source = retained.groupBy("min_support", "min_score", "source").agg(
        count("*").alias("pairs"), F.sum("pair_count").alias("observations")
    )
    # Add a zero row per threshold combination so that those retaining no pairs are still reported.
    zero_rows = explode_threshold_grid(
        counts.sparkSession.sql("SELECT 0L AS pairs, 0L AS observations")
    )
    return (
        by_source.unionByName(zero_rows, allowMissingColumns=True)
        .groupBy("min_support", "min_score")
        .agg(
            F.sum("pairs").alias("pairs_kept"),
            F.sum("observations").alias("observations"),
            count("source").alias("sources"),
        )
    )


def find_underrepresented_pairs(
    counts: DataFrame, min_expected: int = 5, min_ratio: int = 4
) -> DataFrame:
    """Find pairs that occur far less often than expected, including those never observed.

    The expected count must be at least ``min_expected`` and at least ``min_ratio`` times the
    observed count.

    To avoid a cross join, targets are bucketed into bands by the log2 of their count, and each
    source joins only the bands frequent enough to reach ``min_expected``. Expected counts sum to N,
    so there are at most about ``2 * N / min_expected`` candidates, regardless of vocabulary size.
    """
    counts = materialize(counts)
    unpivoted = counts.selectExpr(
        "stack(2, source, pair_count, 0L, target, 0L, pair_count)"
    )
    marginals = (
        unpivoted.toDF("token", "head", "tail").groupBy("token").sum("head", "tail")
    )
    tokens, metrics = materialize_with_metrics(
        marginals.toDF("token", "head_count", "tail_count"),
        total=F.sum("head_count"),
        top_head=F.max("head_count"),
        top_tail=F.max("tail_count"),
    )
    total, max_head_count, max_tail_count = (value or 1 for value in metrics.values())
    min_product = min_expected * total
    min_band_expr = f"length(bin({min_product} DIV head_count))"
    sources = tokens.filter(
        col("head_count") > (min_product - 1) // max_tail_count
    ).selectExpr(
        "token AS source",
        "head_count",
        f"{total}L AS total",
        f"explode(sequence({min_band_expr}, {max_tail_count.bit_length()})) AS band",
    )
    targets = tokens.filter(
        col("tail_count") > (min_product - 1) // max_head_count
    ).selectExpr("token AS target", "tail_count", "length(bin(tail_count)) AS band")
    candidates = join_tiled(sources, targets, ["band"])
    marginal_product = exact_product("head_count", "tail_count")
    underrepresented = (
        candidates.filter(marginal_product >= min_product)
        .join(counts, ["source", "target"], "left")
        .fillna(0, "pair_count")
        .filter(exact_product("pair_count", "total") * min_ratio <= marginal_product)
    )
    return collocation.g2_score(
        collocation.with_contingency_cells(underrepresented)
    ).select(
        "source",
        "target",
        "pair_count",
        scores.expected_count().alias("expected"),
        "score",
    )


def significant_pairs(
    counts: DataFrame, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return the repeated pairs significant under Benjamini-Hochberg, with their G2 ``score``."""
    scored = collocation.score_counts(counts, llr=0.0)
    tested, metrics = materialize_with_metrics(
        scored.select("source", "target", "pair_count", "score"), tests=count("*")
    )
    p_value = scores.chi_square_tail("score")
    ranked = with_rank(tested.select("score"), [desc("score")])
    passing = ranked.filter(
        p_value * metrics["tests"] <= false_discovery_rate * col("rank")
    )
    return tested.filter(col("score") >= passing.agg(F.min("score")).scalar())


def trending_pairs(
    weekly_counts: DataFrame,
    support: int = collocation.MIN_SUPPORT,
    llr: float = LLR_CRITICAL_VALUE_P01,
) -> DataFrame:
    """Return the pairs whose share rose significantly from one ``week_start`` to the next.

    G2 compares the pair's count with all other observations in each of the two weeks.
    """

    def lag_one_week(column: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("week_start")
        is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
        return when(is_consecutive, lag(column).over(window)).otherwise(0)

    # Each window partition and the broadcast table hold at most one row per calendar week.
    counts = weekly_counts.filter("week_start IS NOT NULL")
    totals = counts.groupBy("week_start").agg(F.sum("pair_count").alias("total"))
    totals = totals.withColumn("previous_total", lag_one_week("total"))
    scaled_current_share = exact_product("pair_count", "previous_total")
    scaled_previous_share = exact_product("previous_count", "total")
    contingency_cells = (
        counts.withColumn(
            "previous_count", lag_one_week("pair_count", "source", "target")
        )
        .filter(col("pair_count") >= support)
        .join(broadcast(totals), "week_start")
        .filter(scaled_current_share > scaled_previous_share)
        .selectExpr(
            "*",
            "pair_count AS k11",
            "total - pair_count AS k12",
            "previous_count AS k21",
            "previous_total - previous_count AS k22",
        )
    )
    trending = collocation.min_llr(collocation.g2_score(contingency_cells), llr)
    return trending.select(
        "week_start", "source", "target", "pair_count", "previous_count", "score"
    )
