"""Load the tables of a data directory with the schemas that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.operators.collocation import bigram_counts
from pairstats.sources.sinks import unpack_lines
from pairstats.sources.tables import load_table
from pairstats.sources.text import read_entries, read_pairs
from pairstats.workspace import allocate_scratch_folder


def load_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``pair_lines`` into ``source, target``, keeping other columns and dropping malformed rows."""
    return read_pairs(load_table(spark, data_dir, "pair_lines"), on_malformed="drop")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in ``pair_lines``, returning ``source, target, pair_count``."""
    return bigram_counts(load_bigrams(spark, data_dir))


def entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "entry_lines", spread_by="line_id")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``entry_lines`` into ``parent, children``, keeping the other columns."""
    return read_entries(entry_lines(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread_by="doc_id")


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table of archived lines to a new folder of text files, and return its path."""
    return unpack_lines(
        load_table(spark, data_dir, table), allocate_scratch_folder(spark, table)
    )
