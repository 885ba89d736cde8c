"""Co-occurrence analyses of entries and orders, from single operators to end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.jobs.cooccurrence import run_cooccurrence, run_rolling_cooccurrence
from pairstats.operators import baskets, jaccard, patterns
from pairstats.operators import cooccurrence as matrix
from pairstats.operators.collocation import bigram_counts, top_targets_by_g2
from pairstats.plans import inputs
from pairstats.sources.tables import load_table, write_table
from pairstats.workspace import new_folder_path


def cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each child's most frequent neighbors in the entry files, and write them as text."""
    input_dir = inputs.export_text_files(spark, data_dir, "entry_lines")
    return run_cooccurrence(
        spark, input_dir, output or new_folder_path(spark, "cooccurrence")
    )


def rolling_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each word's top neighbors for every day, over a trailing seven-day window."""
    output = output or new_folder_path(spark, "rolling_cooccurrence")
    return run_rolling_cooccurrence(inputs.entry_lines(spark, data_dir), output)


def with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that have at least one child, with their child counts."""
    entries = matrix.with_children(inputs.entries(spark, data_dir))
    return entries.selectExpr("line_id", "parent", "size(children) AS child_count")


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of two adjacent children, in both directions."""
    return matrix.neighbor_pairs(inputs.entries(spark, data_dir))


def pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full sparse co-occurrence matrix for a window of 2."""
    matrix_df = matrix.cooccurrence_matrix(inputs.entries(spark, data_dir), window=2)
    return write_table(matrix_df, output or new_folder_path(spark, "pair_counts"))


def min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of adjacent children with a count above 1."""
    return matrix.min_count(matrix.cooccurrence_matrix(inputs.entries(spark, data_dir)))


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's five most frequent neighbors, with their rank."""
    return matrix.top_neighbors(min_count(spark, data_dir))


def neighbor_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each word's repeated neighbors as an ordered list, and return the lists as text."""
    lists_df = matrix.neighbor_lists(min_count(spark, data_dir))
    stored_df = write_table(
        lists_df, output or new_folder_path(spark, "neighbor_lists")
    )
    return matrix.render_neighbor_lists(stored_df)


def mutual_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of words that are in each other's top neighbors."""
    return matrix.mutual_neighbors(top_neighbors(spark, data_dir))


def child_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new children for each parent from the top neighbors of its existing children."""
    entries = inputs.entries(spark, data_dir)
    return matrix.child_suggestions(entries, matrix.cooccurrence(entries))


def neighbor_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distance at which one child follows another, to help choose a window size."""
    return matrix.distance_profile(inputs.entries(spark, data_dir))


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the co-occurrence matrix size for each combination of window and minimum count."""
    return matrix.window_sweep(inputs.entries(spark, data_dir))


def neighbors_by_g2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top five neighbors within two positions, ranked by G2 instead of count."""
    matrix_df = matrix.cooccurrence_matrix(inputs.entries(spark, data_dir), window=2)
    top_targets = top_targets_by_g2(matrix_df.toDF("source", "target", "pair_count"))
    return top_targets.withColumnsRenamed({"source": "word", "target": "neighbor"})


def parent_child_g2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five children most strongly associated with each parent, ranked by G2."""
    calls = matrix.explode_children(inputs.entries(spark, data_dir))
    top_targets = top_targets_by_g2(bigram_counts(calls.toDF("source", "target")))
    return top_targets.withColumnsRenamed({"source": "parent", "target": "child"})


def whole_entry_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top neighbors, using the whole entry as the window."""
    entries = inputs.entries(spark, data_dir).selectExpr(
        "line_id AS basket", "children AS words"
    )
    top_neighbors_df = baskets.top_neighbors_from_arrays(entries)
    return top_neighbors_df.withColumnRenamed("basket_count", "line_count")


def basket_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often ordered together with each product."""
    items = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    return baskets.top_neighbors_from_rows(items.toDF("basket", "word")).selectExpr(
        "word AS part_key", "neighbor AS neighbor_key", "score AS order_count", "rank"
    )


def similar_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of parents whose sets of children have a Jaccard similarity of at least 0.5."""
    return jaccard.similar_parents(inputs.entries(spark, data_dir))


def frequent_child_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three to five consecutive calls that recur across entries."""
    return patterns.frequent_child_runs(inputs.entries(spark, data_dir))


def frequent_child_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four children that occur in the same entry."""
    return patterns.frequent_child_sets(inputs.entries(spark, data_dir))
