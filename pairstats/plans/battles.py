"""Queries that report on the battle table and update it from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.jobs.battle_exports import load_exports, merge_exports
from pairstats.jobs.table_report import (
    BATTLE_RECORD_SCHEMA,
    describe_battles,
    run_table_report,
)
from pairstats.operators import battles, tables
from pairstats.sources import tables as sources
from pairstats.workspace import new_folder_path

COUNTED_COLUMNS = (
    "attacker_king",
    "defender_king",
    "attacker_outcome",
    "battle_type",
    "location",
    "region",
    "year",
)


def table_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Describe each battle in a sentence, preview the table, and rank attackers and defenders."""
    options = {"path": f"{data_dir}/battles.parquet"}
    return run_table_report(
        spark, "parquet", options, output or new_folder_path(spark, "table_report")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the battle table using the schema reported by the data source."""
    return sources.table_scan(spark, "parquet", path=f"{data_dir}/battles.parquet")


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number, year and kings of each battle as typed records."""
    return tables.typed_projection(table_scan(spark, data_dir), BATTLE_RECORD_SCHEMA)


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each battle as a one-sentence description."""
    return describe_battles(table_scan(spark, data_dir)).select(
        "battle_number", "message"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 battles, ordered by battle number."""
    return tables.preview(table_scan(spark, data_dir), order_by=["battle_number"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count battles per king, outcome, type, location, region and year, ranked by frequency."""
    return tables.ranked_value_counts(table_scan(spark, data_dir), COUNTED_COLUMNS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null count, distinct count and most frequent value."""
    return tables.table_profile(table_scan(spark, data_dir))


def king_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attack, defence, win, loss and opponent counts per king."""
    return battles.summarize_kings(table_scan(spark, data_dir))


def battle_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube over attacking king, region, year and type for drill-down reports."""
    cube_df = battles.battle_cube(table_scan(spark, data_dir))
    return sources.write_table(cube_df, output or new_folder_path(spark, "battle_cube"))


def king_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attacker-defender pairs that occur more or less often than expected by chance."""
    return battles.king_rivalries(table_scan(spark, data_dir))


def commander_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each commander's co-commanders by how often they fought on the same side."""
    return battles.rank_co_commanders(table_scan(spark, data_dir))


def battle_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the CSV exports, write the valid records and quarantine the invalid ones."""
    output = output or new_folder_path(spark, "battle_csv_load")
    return load_exports(_load_export_lines(spark, data_dir), output)


def battle_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the CSV exports into the battle table, keeping the latest record for each battle."""
    output = output or new_folder_path(spark, "battle_upsert")
    return merge_exports(
        table_scan(spark, data_dir), _load_export_lines(spark, data_dir), output
    )


def battle_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full version history of each battle to support point-in-time reports."""
    records_df = battles.parse_exports(_load_export_lines(spark, data_dir))
    history_df = battles.build_battle_history(table_scan(spark, data_dir), records_df)
    stored_df = sources.write_table(
        history_df, output or new_folder_path(spark, "battle_history")
    )
    return stored_df.drop(*battles.BATTLE_SCHEMA.names[1:])


def _load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.load_table(spark, data_dir, "battle_csv_lines", spread_by="line_id")
