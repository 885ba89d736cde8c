"""Count ordered pairs and rank them by relative frequency or G2.

*Bigrams* are rows of ``source, target``, one per observation. *Counts* have one row per distinct
pair, with ``pair_count``. Everything else is derived from the counts, so the input is scanned
once. Operators that take ``by`` compute their statistics independently for each group.

Passing ``shards`` makes an operator aggregate with :func:`sum_by_shard`. The result is the same,
and the shuffle is several times smaller if most pairs occur once, as in natural-language text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, lit, posexplode

from pairstats.functions.evaluation import evaluate_once
from pairstats.functions.scores import g2, is_positively_associated
from pairstats.operators.ordering import top_per_group
from pairstats.operators.parcels import sum_by_shard
from pairstats.operators.skew import join_lookup

MIN_SUPPORT = 2
MIN_LLR = 1.0


def valid_bigrams(bigrams: DataFrame) -> DataFrame:
    """Drop pairs whose source or target is null or a single space. Empty strings are valid."""
    return bigrams.filter("source != ' ' AND target != ' '")


def bigram_counts(
    bigrams: DataFrame, by: Sequence[str] = (), shards: int | None = None
) -> DataFrame:
    """Count each ordered pair; ``(a, b)`` and ``(b, a)`` are counted separately."""
    keys = [*by, "source", "target"]
    if shards:
        return sum_by_shard(
            bigrams.select(*keys, lit(1).alias("pair_count")), keys, shards
        )
    return bigrams.groupBy(*keys).agg(count("*").alias("pair_count"))


def bigram_total(counts: DataFrame) -> DataFrame:
    """Return a single row whose ``total`` is the number of observations."""
    return counts.selectExpr("coalesce(sum(pair_count), 0) AS total")


def head_counts(
    counts: DataFrame, by: Sequence[str] = (), shards: int | None = None
) -> DataFrame:
    """Compute ``head_count``, the number of times each token occurs as the source."""
    return _marginal_counts(counts, [*by, "source"], "head_count", shards)


def tail_counts(
    counts: DataFrame, by: Sequence[str] = (), shards: int | None = None
) -> DataFrame:
    """Compute ``tail_count``, the number of times each token occurs as the target."""
    return _marginal_counts(counts, [*by, "target"], "tail_count", shards)


def _marginal_counts(
    counts: DataFrame, keys: list[str], output_col: str, shards: int | None
) -> DataFrame:
    if shards:
        return sum_by_shard(
            counts.select(*keys, col("pair_count").alias(output_col)), keys, shards
        )
    return counts.groupBy(*keys).agg(F.sum("pair_count").alias(output_col))


def token_marginals(bigrams: DataFrame) -> DataFrame:
    """Compute ``token, head_count, tail_count, total`` without first aggregating by pair."""
    exploded = bigrams.select(
        posexplode(array("source", "target")).alias("side", "token")
    )
    marginals = exploded.groupBy("token").agg(
        expr("count_if(side = 0) AS head_count"),
        expr("count_if(side = 1) AS tail_count"),
    )
    # Using both counts keeps the two plan branches identical, so Spark reuses their shuffle.
    total = marginals.selectExpr("sum(head_count + tail_count) DIV 2")
    return marginals.withColumn("total", total.scalar())


def with_total(
    counts: DataFrame, population: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total`` to ``counts``: the sum of ``pair_count`` over its group in ``population``."""
    if not by:
        return counts.withColumn("total", bigram_total(population).scalar())
    totals = population.groupBy(*by).agg(F.sum("pair_count").alias("total"))
    return join_lookup(counts, totals, by, "total")


def relative_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``score``: the pair's share of all observations, unrounded."""
    scored = with_total(counts, counts, by).withColumn(
        "score", expr("pair_count / total")
    )
    return scored.drop("total")


def contingency(
    counts: DataFrame,
    by: Sequence[str] = (),
    support: int = 1,
    shards: int | None = None,
) -> DataFrame:
    """Add each pair's ``head_count``, ``tail_count``, ``total`` and 2x2 contingency table.

    Passing ``support`` gives the same rows as applying :func:`min_support` afterwards, and also
    filters out tokens below that support before the joins.
    """

    def filter_by_support(df: DataFrame, count_col: str) -> DataFrame:
        return df.filter(col(count_col) >= support) if support > 1 else df

    heads = head_counts(counts, by, shards)
    tails = tail_counts(counts, by, shards)
    source_counts = heads.withColumnRenamed("head_count", "pair_count")
    grand_total = bigram_total(source_counts).scalar()
    heads = filter_by_support(heads, "head_count")
    tails = filter_by_support(tails, "tail_count")
    if by:
        # Join group totals onto the head counts, which have far fewer rows than the pairs.
        heads = with_total(heads, source_counts, by)
    pairs = filter_by_support(counts, "pair_count")
    pairs = join_lookup(pairs, heads, [*by, "source"], "head_count", grand_total)
    pairs = join_lookup(pairs, tails, [*by, "target"], "tail_count", grand_total)
    total = col("total") if by else grand_total.alias("total")
    return with_contingency_cells(
        pairs.select(*counts.columns, "head_count", "tail_count", total)
    )


def with_contingency_cells(marginals: DataFrame) -> DataFrame:
    """Add the counts of observations matching both source and target (``k11``), only the source
    (``k12``), only the target (``k21``) and neither (``k22``)."""
    return marginals.selectExpr(
        "*",
        "pair_count AS k11",
        "head_count - pair_count AS k12",
        "tail_count - pair_count AS k21",
        "total - head_count - tail_count + pair_count AS k22",
    )


def min_support(cells: DataFrame, threshold: int = MIN_SUPPORT) -> DataFrame:
    """Keep the pairs seen *at least* ``threshold`` times.

    Spark pushes this filter below the joins with the marginals. The marginals still include the
    dropped pairs, so the threshold never changes the score of a remaining pair.
    """
    return cells.filter(col("k11") >= threshold)


def g2_score(cells: DataFrame) -> DataFrame:
    """Add ``score``: the G2 log-likelihood ratio of the row's 2x2 contingency table."""
    return cells.withColumn("score", evaluate_once(g2()))


def min_llr(scored: DataFrame, threshold: float = MIN_LLR) -> DataFrame:
    """Keep the pairs whose rounded score is *at least* ``threshold``."""
    return scored.filter(col("score") >= threshold)


def sort_by_score(scored: DataFrame) -> DataFrame:
    """Sort by descending score, then source and target."""
    return scored.orderBy(desc("score"), "source", "target")


def score_counts(
    counts: DataFrame,
    support: int = MIN_SUPPORT,
    llr: float = MIN_LLR,
    by: Sequence[str] = (),
    shards: int | None = None,
) -> DataFrame:
    """Return the pairs that pass both thresholds, with their marginals, cells and G2 ``score``."""
    return min_llr(g2_score(contingency(counts, by, support, shards)), llr)


def collocations_freq(bigrams: DataFrame) -> DataFrame:
    """Return ``source, target, score`` for every valid pair, scored by relative frequency."""
    scored = relative_frequency(bigram_counts(valid_bigrams(bigrams)))
    return scored.select("source", "target", "score")


def collocations_g2(
    bigrams: DataFrame, support: int = MIN_SUPPORT, llr: float = MIN_LLR
) -> DataFrame:
    """Return ``source, target, score`` for valid pairs that pass both thresholds, scored by G2."""
    scored = score_counts(bigram_counts(valid_bigrams(bigrams)), support, llr)
    return scored.select("source", "target", "score")


def top_targets_by_g2(counts: DataFrame, top: int = 5) -> DataFrame:
    """Return each source's ``top`` positively associated targets by G2.

    Unlike a ranking by count, this is not dominated by globally frequent targets.
    """
    positive_pairs = score_counts(counts).filter(is_positively_associated())
    scored = positive_pairs.select("source", "target", "pair_count", "score")
    return top_per_group(scored, ["source"], [desc("score"), "target"], top).drop(
        "rank"
    )


def top_followers(counts: DataFrame, min_count: int = 1, top: int = 5) -> DataFrame:
    """Return each source's ``top`` targets among those seen more than ``min_count`` times.

    ``probability`` is the pair's share of all observations of the source, before filtering.
    """
    frequent_pairs = counts.filter(col("pair_count") > min_count)
    top_pairs = top_per_group(
        frequent_pairs, ["source"], [desc("pair_count"), "target"], top
    )
    return top_pairs.join(head_counts(counts), "source").selectExpr(
        "source",
        "target",
        "pair_count",
        "rank",
        "pair_count / head_count AS probability",
    )
