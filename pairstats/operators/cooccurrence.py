"""Count co-occurrences of children within a sliding window over each entry.

*Entries* have an array column ``children``. *Scored pairs* are rows of ``word, neighbor, score``:
the sparse, symmetric co-occurrence matrix. The parent is never paired, entries with the same
parent are not merged, and a null child keeps its position but is never paired.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    when,
    zeroifnull,
)

from pairstats.functions.evaluation import explode_once
from pairstats.functions.tokens import zip_with_offsets
from pairstats.operators.ordering import top_per_group, with_rank
from pairstats.operators.skew import join_many
from pairstats.session import shuffle_partitions
from pairstats.sizing import bounded_entries
from pairstats.workspace import store

WINDOW = 1
MIN_COUNT = 1
TOP = 5
PAGE_SIZE = 10_000


def with_children(entries: DataFrame) -> DataFrame:
    """Keep the entries that have at least one child."""
    return entries.filter(size("children") > 0)


def explode_children(entries: DataFrame) -> DataFrame:
    """Explode entries into one ``parent, child`` row per child position."""
    return entries.select("parent", explode_once("children").alias("child"))


def forward_pairs(
    entries: DataFrame, window: int = WINDOW, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each child (``word``) with each later ``neighbor`` at ``distance`` 1 to ``window``.

    The columns in ``passthrough_cols`` are preserved. There is no shuffle, and each entry is
    exploded one distance at a time, so memory does not grow with the window.
    """
    max_distance = least(zeroifnull(size("children")) - 1, lit(max(window, 0))).cast(
        "int"
    )
    distances = explode(when(max_distance > 0, sequence(lit(1), max_distance))).alias(
        "distance"
    )
    pairs = inline(zip_with_offsets("children", col("distance"))).alias(
        "word", "neighbor"
    )
    exploded = entries.select(*passthrough_cols, "children", distances).select(
        *passthrough_cols, "distance", pairs
    )
    return exploded.filter("word IS NOT NULL AND neighbor IS NOT NULL")


def neighbor_pairs(entries: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``word, neighbor`` in both directions for any two positions at most ``window`` apart.

    Equal children pair too, so ``a a`` yields ``(a, a)`` twice. A window below 1 yields no rows.
    """
    both_directions_sql = "stack(2, word, neighbor, neighbor, word) AS (word, neighbor)"
    return forward_pairs(entries, window).selectExpr(both_directions_sql)


def pair_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``word, neighbor`` pair as ``score``."""
    return pairs.groupBy(*by, "word", "neighbor").agg(count("*").alias("score"))


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Reorder each pair so that ``word <= neighbor``. Both columns must be non-null."""
    ordered_cols = {
        "word": least("word", "neighbor"),
        "neighbor": greatest("word", "neighbor"),
    }
    return pairs.withColumns(ordered_cols)


def upper_triangular_matrix(
    entries: DataFrame, window: int = WINDOW, by: Sequence[str] = ()
) -> DataFrame:
    """Count co-occurrences once per pair, with ``word <= neighbor``, to halve the shuffle."""
    return pair_counts(canonicalize_pairs(forward_pairs(entries, window, by)), by)


def symmetrize(upper_triangle: DataFrame) -> DataFrame:
    """Mirror an :func:`upper_triangular_matrix`, doubling self-pairs to count both directions."""
    mirror_sql = """inline(IF(word = neighbor,
        array((word, neighbor)),
        array((word, neighbor), (neighbor AS word, word AS neighbor)))) AS (_word, _neighbor)"""
    columns = {
        "word": col("_word"),
        "neighbor": col("_neighbor"),
        "score": expr("IF(_word = _neighbor, 2 * score, score)"),
    }
    return (
        upper_triangle.selectExpr("*", mirror_sql)
        .withColumns(columns)
        .drop("_word", "_neighbor")
    )


def cooccurrence_matrix(entries: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the counts of all :func:`neighbor_pairs` as scored pairs."""
    return symmetrize(upper_triangular_matrix(entries, window))


def min_count(scored: DataFrame, threshold: int = MIN_COUNT) -> DataFrame:
    """Keep the pairs counted *more than* ``threshold`` times."""
    return scored.filter(col("score") > threshold)


def top_neighbors(
    scored: DataFrame, top: int = TOP, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each word's ``top`` neighbors by score, breaking ties by ascending ``neighbor``."""
    return top_per_group(scored, [*by, "word"], [desc("score"), "neighbor"], top)


def cooccurrence(
    entries: DataFrame, window: int = WINDOW, threshold: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """Return ``word, neighbor, score, rank`` for each word's top neighbors within the window."""
    return top_neighbors(
        min_count(cooccurrence_matrix(entries, window), threshold), top
    )


def rolling_cooccurrence(
    entries: DataFrame, end_dates: Collection[date], days: int = 7
) -> DataFrame:
    """Compute :func:`cooccurrence` per ``end_date`` over the trailing ``days`` of ``log_date``.

    Entries are aggregated once per day. The daily counts are repartitioned by pair before being
    exploded into the rolling windows, so the exploded rows are never shuffled. Returns a stored
    table.
    """
    with bounded_entries(entries, days, "log_date") as bounded:
        upper_triangle = (
            upper_triangular_matrix(bounded, by=["log_date"])
            # Rows fan out after this, so AQE must not coalesce partitions by input size.
            .repartition(shuffle_partitions(bounded), "word", "neighbor")
            .withColumn(
                "end_date", expr(f"explode(sequence(log_date, log_date + {days - 1}))")
            )
            .filter(col("end_date").isin(list(end_dates)))
            .groupBy("end_date", "word", "neighbor")
            .agg(F.sum("score").alias("score"))
        )
        return store(
            top_neighbors(min_count(symmetrize(upper_triangle)), by=["end_date"])
        )


def neighbor_lists(scored: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Collect ``(neighbor, score)`` records into ``word, page, neighbors``, highest score first.

    A high-degree word can neighbor the whole vocabulary, so lists are split into zero-indexed
    pages of ``page_size`` records. No row or task ever holds more than one page of a list.
    """
    ranked = with_rank(scored, [desc("score"), "neighbor"], by=["word"])
    neighbors_sql = """transform(sort_array(collect_list((rank, neighbor, score))),
        record -> (record.neighbor AS neighbor, record.score AS score)) AS neighbors"""
    page = expr(f"(rank - 1) DIV {page_size} AS page")
    return ranked.groupBy("word", page).agg(expr(neighbors_sql))


def render_neighbor_lists(pages: DataFrame) -> DataFrame:
    """Merge :func:`neighbor_lists` pages into one row per word, as ``neighbor:score`` text."""
    rendered = pages.selectExpr(
        "word",
        "page",
        "size(neighbors) AS neighbor_count",
        "aggregate(neighbors.score, 0L, (total, score) -> total + score) AS total",
        "array_join(transform(neighbors, it -> concat(it.neighbor, ':', it.score)), ' ') AS text",
    )
    return rendered.groupBy("word").agg(
        F.sum("neighbor_count").alias("neighbor_count"),
        F.sum("total").alias("total"),
        expr(
            "array_join(sort_array(collect_list((page, text))).text, ' ') AS neighbors"
        ),
    )


def mutual_neighbors(ranked_neighbors: DataFrame) -> DataFrame:
    """Return pairs of words in each other's :func:`top_neighbors`, with ``word < neighbor``."""
    directed = ranked_neighbors.filter("word != neighbor").withColumn(
        "_upward", expr("word < neighbor")
    )
    ranks = (
        canonicalize_pairs(directed)
        .groupBy("word", "neighbor", "score")
        .agg(
            expr("max(rank) FILTER (WHERE _upward) AS neighbor_rank"),
            expr("max(rank) FILTER (WHERE NOT _upward) AS word_rank"),
        )
    )
    return ranks.dropna()


def distance_profile(
    entries: DataFrame, window: int = 5, min_occurrences: int = 5
) -> DataFrame:
    """Compute the mean and mode of the distance from each ``word`` to each ``follower``."""
    histogram_sql = ", ".join(
        f"count_if(distance = {distance})" for distance in range(1, window + 1)
    )
    pairs = forward_pairs(entries, window).withColumnRenamed("neighbor", "follower")
    profile = pairs.groupBy("word", "follower").agg(
        count("*").alias("occurrences"),
        F.sum("distance").alias("distance_sum"),
        expr(f"array({histogram_sql}) AS tallies"),
    )
    return profile.filter(col("occurrences") >= min_occurrences).selectExpr(
        "word",
        "follower",
        "occurrences",
        "distance_sum / occurrences AS mean_distance",
        "int(array_position(tallies, array_max(tallies))) AS usual_distance",
        "array_max(tallies) / occurrences AS usual_share",
    )


def window_sweep(
    entries: DataFrame, max_window: int = 5, thresholds: Sequence[int] = (0, 1, 4, 9)
) -> DataFrame:
    """Compute the matrix size for each ``window`` up to ``max_window`` and each ``min_count``.

    Returns ``pairs_kept``, their total ``observations`` and the number of distinct ``words``,
    omitting combinations that keep no pairs. The entries are scanned once for all combinations.
    """
    windows = range(1, max_window + 1)
    window_counts = [count_if(col("distance") <= window) for window in windows]
    upper_triangle = (
        canonicalize_pairs(forward_pairs(entries, max_window))
        .groupBy("word", "neighbor")
        .agg(array(*window_counts).alias("tallies"))
        .selectExpr("word", "neighbor", "posexplode(tallies) AS (place, score)")
    )
    return (
        symmetrize(upper_triangle)
        .withColumn("min_count", explode(lit(list(thresholds))))
        .filter("score > min_count")
        .groupBy((col("place") + 1).alias("window"), "min_count")
        .agg(
            count("*").alias("pairs_kept"),
            F.sum("score").alias("observations"),
            count_distinct("word").alias("words"),
        )
    )


def generate_suggestion_candidates(
    edges: DataFrame, ranked_neighbors: DataFrame
) -> DataFrame:
    """Join stored ``parent, child`` rows to each child's neighbors, as ``suggestion, score``."""
    suggestions = store(
        ranked_neighbors.selectExpr("word AS child", "neighbor AS suggestion", "score")
    )
    return join_many(edges, suggestions, ["child"]).filter("suggestion != parent")


def child_suggestions(
    entries: DataFrame, ranked_neighbors: DataFrame, top: int = TOP
) -> DataFrame:
    """Recommend new children for each parent from the neighbors of its existing children.

    Returns ``parent, suggestion, score, rank``, excluding the parent and its existing children.
    The score is the sum of the suggestion's counts across those children's neighbor lists.
    """
    edges = store(explode_children(entries.filter("parent != ''")).distinct())
    grouped_candidates = generate_suggestion_candidates(
        edges, ranked_neighbors
    ).groupBy("parent", "suggestion")
    scored = grouped_candidates.agg(F.sum("score").alias("score"))
    new_suggestions = scored.join(
        edges.toDF("parent", "suggestion"), ["parent", "suggestion"], "anti"
    )
    return top_per_group(
        new_suggestions, ["parent"], [desc("score"), "suggestion"], top
    )
