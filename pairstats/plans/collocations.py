"""Collocation queries over pair lines, from individual transformations to end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from pairstats.functions.scores import expected_count
from pairstats.functions.times import week_start
from pairstats.jobs.collocations import PairCountStore, run_collocations
from pairstats.operators import association, collocation
from pairstats.operators.calls import count_call_pairs
from pairstats.operators.events import event_bigrams
from pairstats.operators.ordering import top_per_group
from pairstats.plans import inputs
from pairstats.sources.tables import load_table
from pairstats.workspace import new_folder_path

_SCORED = ["source", "target", "score"]
_CELLS = ["source", "target", "k11", "k12", "k21", "k22"]


def collocations_g2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the pairs in the pair files by G2 and write the ranking as text."""
    input_paths = inputs.export_text_files(spark, data_dir, "pair_lines")
    output = output or new_folder_path(spark, "collocations_g2")
    return run_collocations(spark, input_paths, output, "g_2", on_malformed="drop")


def collocations_freq(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all pairs in the pair files by relative frequency and write the ranking as text."""
    input_paths = inputs.export_text_files(spark, data_dir, "pair_lines")
    output = output or new_folder_path(spark, "collocations_freq")
    return run_collocations(spark, input_paths, output, "freq", on_malformed="drop")


def collocations_g2_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank (parent, first child) pairs by G2, parsing the entry files as pair files."""
    input_paths = inputs.export_text_files(spark, data_dir, "entry_lines")
    output = output or new_folder_path(spark, "collocations_g2_entries")
    return run_collocations(
        spark, input_paths, output, "g_2", min_support=1, on_malformed="drop"
    )


def incremental_collocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each week's pair files into a persisted count table, then score the table."""
    count_store = PairCountStore(
        spark, output or new_folder_path(spark, "incremental_collocations")
    )
    count_store.merge_weeks(load_table(spark, data_dir, "pair_lines"))
    return count_store.collocations()


def valid_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the call log to rows with a valid source and target."""
    calls_df = load_table(spark, data_dir, "service_calls")
    return collocation.valid_bigrams(calls_df).select("call_id", "source", "target")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call count and relative frequency of each (source, target) service pair."""
    counts_df = count_call_pairs(load_table(spark, data_dir, "service_calls"))
    return collocation.relative_frequency(counts_df).withColumnRenamed(
        "score", "frequency"
    )


def bigram_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of observed pairs."""
    return collocation.bigram_total(_unit_counts(spark, data_dir))


def head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences as the first element of a pair."""
    return collocation.head_counts(_unit_counts(spark, data_dir))


def tail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences as the second element of a pair."""
    return collocation.tail_counts(_unit_counts(spark, data_dir))


def _unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a count of 1, avoiding a shuffle by pair when only one sum is needed."""
    return inputs.load_bigrams(spark, data_dir).withColumn("pair_count", lit(1))


def token_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's head and tail counts, along with the total pair count."""
    return collocation.token_marginals(inputs.load_bigrams(spark, data_dir))


def relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's count and relative frequency."""
    return collocation.relative_frequency(inputs.counts(spark, data_dir))


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pair's 2x2 contingency table, the input to association tests."""
    return collocation.contingency(inputs.counts(spark, data_dir)).select(*_CELLS)


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency tables of pairs that occur at least twice."""
    return collocation.min_support(contingency(spark, data_dir))


def g2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the G2 score of every pair without applying thresholds."""
    return collocation.g2_score(contingency(spark, data_dir)).select(*_SCORED)


def min_llr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with a G2 score of at least 1, regardless of support."""
    return collocation.min_llr(g2_score(spark, data_dir))


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the G2 collocations sorted by descending score."""
    return collocation.sort_by_score(
        collocation.collocations_g2(inputs.load_bigrams(spark, data_dir))
    )


def top_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's five most frequent successors and their conditional probabilities."""
    return collocation.top_followers(inputs.counts(spark, data_dir))


def collocations_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 collocations per feed, scoring each feed independently."""
    counts_df = collocation.bigram_counts(
        inputs.load_bigrams(spark, data_dir), ["feed"]
    )
    scored_df = collocation.score_counts(counts_df, by=["feed"]).select(
        *counts_df.columns, "score"
    )
    return top_per_group(
        scored_df, ["feed"], [desc("score"), "source", "target"], 20
    ).drop("rank")


def event_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event type transitions in user histories that occur more or less often than expected."""
    bigrams_df = collocation.valid_bigrams(
        event_bigrams(load_table(spark, data_dir, "events"))
    )
    scored_df = collocation.score_counts(collocation.bigram_counts(bigrams_df))
    expected_col = expected_count().alias("expected")
    return scored_df.select("source", "target", "pair_count", expected_col, "score")


def frequency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by count and compute the cumulative share of observations at each rank."""
    return association.frequency_coverage(inputs.counts(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the G2 ranking is retained at each support and score threshold."""
    return association.threshold_sweep(inputs.counts(spark, data_dir))


def association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute G2 signed by direction of association, and other standard collocation measures."""
    return association.association_measures(inputs.counts(spark, data_dir))


def avoided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent tokens that occur far less often than expected, or never."""
    return association.find_underrepresented_pairs(inputs.counts(spark, data_dir))


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collocations that are significant at a false discovery rate of 1%."""
    return association.significant_pairs(inputs.counts(spark, data_dir))


def trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose relative frequency increased significantly week over week."""
    weekly_df = inputs.load_bigrams(spark, data_dir).withColumn(
        "week_start", week_start("log_date")
    )
    return association.trending_pairs(
        collocation.bigram_counts(weekly_df, ["week_start"])
    )
