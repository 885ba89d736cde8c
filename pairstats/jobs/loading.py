"""Load raw lines and logs, and quarantine invalid records.

Each job writes subfolders of its ``output_path``. Rejected input goes to ``quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from pairstats.operators.calls import build_call_entries, is_valid_entry_call
from pairstats.operators.cooccurrence import with_children
from pairstats.sources.sinks import quarantine_malformed, write_lines
from pairstats.sources.tables import write_table
from pairstats.sources.text import (
    OnMalformed,
    require_well_formed,
    read_entries,
    read_pairs,
)
from pairstats.workspace import materialize, store


def load_pairs(
    lines: DataFrame,
    output_path: str,
    column_names: tuple[str, str] = ("source", "target"),
) -> DataFrame:
    """Write well-formed lines to the ``pairs`` table. Returns all lines with a ``malformed`` flag."""
    flagged = store(read_pairs(lines, column_names, on_malformed="flag"))
    write_table(
        flagged.filter("NOT malformed").drop("line", "malformed"),
        f"{output_path}/pairs",
    )
    quarantine_malformed(flagged, f"{output_path}/quarantine")
    return flagged


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Summarize the pair lines that would fail a strict run, for reporting to each feed's producer.

    Returns ``line_count``, ``file_count`` and ``first_line_id`` per ``feed`` and ``reason``.
    """
    line = col("line")
    reason = (
        when(line == "", "empty")
        .when(~line.rlike(r"[^\s\p{Z}]"), "blank")
        .when(line.rlike(r"[^\s\p{Z}][\s\p{Z}]++[^\s\p{Z}]"), "wrong_separator")
        .otherwise("one_field")
    )
    return (
        read_pairs(lines, on_malformed="flag")
        .filter("malformed")
        .groupBy("feed", reason.alias("reason"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def load_entries(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the entries that have children to the ``entries`` table, and return it."""
    return write_table(with_children(read_entries(lines)), f"{output_path}/entries")


def load_saved_results(
    lines: DataFrame,
    parser: Callable[[DataFrame, OnMalformed], DataFrame],
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write saved result lines to the ``results`` table. Returns all lines with a ``malformed`` flag.

    ``parser`` is ``read_scored_bigrams`` or ``read_scored_pairs``. If ``strict``, a malformed line
    fails the job.
    """
    flagged = store(parser(lines, "flag"))
    is_valid = (
        require_well_formed(flagged, ~col("malformed")) if strict else ~col("malformed")
    )
    write_table(
        flagged.filter(is_valid).drop("line", "malformed"), f"{output_path}/results"
    )
    quarantine_malformed(flagged, f"{output_path}/quarantine")
    return flagged


def assemble_entries(calls: DataFrame, output_path: str) -> DataFrame:
    """Write a call log as entry lines to ``entries/day=<date>``, and return the entries."""
    entries = materialize(build_call_entries(calls))
    dated_lines = entries.select(col("started_at").cast("date").alias("day"), "line")
    write_lines(
        dated_lines.hint("rebalance", "day"), f"{output_path}/entries", folders=["day"]
    )
    write_table(
        calls.filter(~is_valid_entry_call()).distinct(), f"{output_path}/quarantine"
    )
    return entries
