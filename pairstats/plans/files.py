"""Queries that read, write and transform the text file formats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairstats.jobs import loading
from pairstats.jobs.collocations import run_collocations
from pairstats.jobs.cooccurrence import run_cooccurrence
from pairstats.jobs.input_audit import audit_archive
from pairstats.jobs.refresh import refresh_collocations, refresh_cooccurrence
from pairstats.jobs.schedule import (
    with_cumulative_inputs,
    weekly_changes,
    weekly_results,
)
from pairstats.operators import saved_runs
from pairstats.operators.collocation import collocations_g2
from pairstats.operators.cooccurrence import cooccurrence
from pairstats.plans import inputs
from pairstats.sources import sinks, text
from pairstats.sources.tables import load_table
from pairstats.workspace import materialize, new_folder_path, allocate_scratch_folder


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the pair files as raw text."""
    return text.read_text_lines(
        spark, inputs.export_text_files(spark, data_dir, "pair_lines")
    ).select("line")


def read_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the pair lines into a table, quarantining malformed lines."""
    lines_df = load_table(spark, data_dir, "pair_lines")
    flagged_df = loading.load_pairs(
        lines_df, output or new_folder_path(spark, "read_pairs")
    )
    return flagged_df.select("line_id", "source", "target", "malformed")


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed pair lines by feed and reason."""
    return loading.malformed_line_report(load_table(spark, data_dir, "pair_lines"))


def multi_path_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair file's contribution to a run over all dates, and flag redelivered files."""
    archive_df = load_table(spark, data_dir, "pair_lines")
    return audit_archive(archive_df, allocate_scratch_folder(spark, "pair_files"))


def read_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the entry lines that have children into a table of parents and ordered children."""
    lines_df = inputs.entry_lines(spark, data_dir)
    entries_df = loading.load_entries(
        lines_df, output or new_folder_path(spark, "read_entries")
    )
    children_expr = "array_join(children, ' ') AS children"
    return entries_df.selectExpr(
        "line_id", "parent", "size(children) AS child_count", children_expr
    )


def read_scored_bigrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load saved collocation results into typed rows, quarantining malformed lines."""
    lines_df = load_table(spark, data_dir, "saved_bigram_lines")
    output = output or new_folder_path(spark, "read_scored_bigrams")
    flagged_df = loading.load_saved_results(lines_df, text.read_scored_bigrams, output)
    return flagged_df.select(
        "line_id", "scorer", "run_date", "source", "target", "score", "malformed"
    )


def read_scored_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load saved co-occurrence results into typed rows, quarantining malformed lines."""
    lines_df = load_table(spark, data_dir, "saved_neighbor_lines")
    output = output or new_folder_path(spark, "read_scored_pairs")
    flagged_df = loading.load_saved_results(lines_df, text.read_scored_pairs, output)
    return flagged_df.select(
        "line_id", "run_date", "word", "neighbor", "score", "malformed"
    )


def write_scored_bigrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the G2 collocations as text and return each written line with its parsed fields."""
    output = output or new_folder_path(spark, "write_scored_bigrams")
    sinks.write_scored_bigrams(
        collocations_g2(inputs.load_bigrams(spark, data_dir)), output
    )
    parsed_df = text.read_scored_bigrams(
        text.read_text_lines(spark, output), on_malformed="flag"
    )
    return parsed_df.select("line", "source", "target", "score", "malformed")


def write_scored_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each word's top neighbors as text and return the written lines."""
    output = output or new_folder_path(spark, "write_scored_pairs")
    sinks.write_scored_pairs(cooccurrence(inputs.entries(spark, data_dir)), output)
    return text.read_text_lines(spark, output).select("line")


def scheduled_reruns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both text jobs weekly into the same directories and return the output after each run."""
    output = output or new_folder_path(spark, "scheduled_reruns")
    rank_pairs = partial(run_collocations, scorer="freq", on_malformed="drop")
    pairs_df, entries_df = (
        load_table(spark, data_dir, name) for name in ("pair_lines", "entry_lines")
    )
    rankings_df = weekly_results(pairs_df, rank_pairs, f"{output}/freq")
    neighbors_df = weekly_results(entries_df, run_cooccurrence, f"{output}/cooccur")
    return rankings_df.selectExpr("'freq' AS job", "*").union(
        neighbors_df.selectExpr("'cooccur'", "*")
    )


def rerun_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each week's G2 ranking to the same directory and return the diff for each run."""
    rank_pairs = partial(run_collocations, scorer="g_2", on_malformed="drop")
    pairs_df = load_table(spark, data_dir, "pair_lines")
    return weekly_changes(
        pairs_df, rank_pairs, output or new_folder_path(spark, "rerun_changes")
    )


def refreshed_collocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cumulative G2 ranking saved by each incremental weekly run."""
    job = with_cumulative_inputs(
        partial(refresh_collocations, scorer="g_2", on_malformed="drop")
    )
    pairs_df = load_table(spark, data_dir, "pair_lines")
    return weekly_results(
        pairs_df, job, output or new_folder_path(spark, "refreshed_collocations")
    )


def refreshed_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cumulative top neighbors saved by each incremental weekly run."""
    job = with_cumulative_inputs(refresh_cooccurrence)
    entries_df = load_table(spark, data_dir, "entry_lines")
    return weekly_results(
        entries_df, job, output or new_folder_path(spark, "refreshed_cooccurrence")
    )


def saved_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counted pairs that do not round-trip through the text format."""
    return saved_runs.audit_saved_format(inputs.load_bigrams(spark, data_dir))


def saved_bigrams_rerank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a stricter threshold to the saved G2 runs and write each run's new ranking."""
    ranked_df = saved_runs.rerank_runs(
        _load_saved_bigrams(spark, data_dir).filter("scorer = 'g_2'")
    )
    output = output or new_folder_path(spark, "saved_bigrams_rerank")
    sinks.write_scored_bigrams(ranked_df, output, folders=["run_date"])
    return ranked_df


def saved_runs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added, dropped or rescored between each scorer's two latest runs."""
    return saved_runs.diff_latest_runs(_load_saved_bigrams(spark, data_dir))


def _load_saved_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = load_table(spark, data_dir, "saved_bigram_lines")
    return text.read_scored_bigrams(lines_df, on_malformed="drop")


def saved_neighbors_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved co-occurrence runs and write a single list of top neighbors per word."""
    lines_df = load_table(spark, data_dir, "saved_neighbor_lines")
    parsed_df = text.read_scored_pairs(lines_df, on_malformed="drop")
    neighbors_df = materialize(saved_runs.merge_neighbor_runs(parsed_df))
    sinks.write_scored_pairs(
        neighbors_df, output or new_folder_path(spark, "saved_neighbors_merge")
    )
    return neighbors_df


def calls_to_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the call log into entry files for the co-occurrence job."""
    calls_df = load_table(spark, data_dir, "service_calls")
    return loading.assemble_entries(
        calls_df, output or new_folder_path(spark, "calls_to_entries")
    )
