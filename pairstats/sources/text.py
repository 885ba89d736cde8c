"""Readers for the text formats: pair lines, entry lines and saved results.

Each parser takes a DataFrame with a ``line`` column, replaces it with the parsed columns and
passes all other columns through. ``on_malformed`` controls how unparseable lines are handled:

``"error"``
    Fail the job.
``"drop"``
    Skip the line.
``"flag"``
    Keep the row, with nulls in the parsed columns. All rows retain ``line`` and get a
    ``malformed`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    rtrim,
    when,
)

from pairstats.functions.evaluation import evaluate_once
from pairstats.functions.numbers import parse_decimal, parse_integer
from pairstats.functions.tokens import entry_children, entry_parent, field
from pairstats.sources.folders import split_paths
from pairstats.sources.outputs import resolve_paths

OnMalformed = Literal["error", "drop", "flag"]


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directory trees or globs into one ``file_name, line`` row per line.

    ``paths`` is a list or a comma-separated string. A path that matches nothing raises an error.
    A versioned output is pinned to its current result, so later runs do not affect the scan.
    """
    resolved_paths = [
        resolved
        for path in split_paths(paths)
        for resolved in resolve_paths(spark, path)
    ]
    return to_named_lines(spark.read.text(resolved_paths, recursiveFileLookup=True))


def to_named_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name, line`` from a batch or streaming Spark text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def read_pairs(
    lines: DataFrame,
    names: tuple[str, str] = ("source", "target"),
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Parse the first two space-separated fields of each line as one observed pair.

    Every space is a delimiter, so leading or repeated spaces produce empty tokens. Tabs are not
    delimiters. Trailing spaces are ignored, and a line with fewer than two fields is malformed.
    """
    columns = {
        name: field("line", " ", position) for position, name in enumerate(names, 1)
    }
    return _parse_lines(lines, columns, rtrim("line").contains(" "), on_malformed)


def read_entries(lines: DataFrame) -> DataFrame:
    """Parse ``parent child child ...`` lines into ``parent`` and the array ``children``.

    Tokens are split on runs of whitespace. Every line is a valid entry, even without children.
    """
    columns = {"parent": entry_parent("line"), "children": entry_children("line")}
    return lines.withColumns(columns).drop("line")


def read_scored_bigrams(
    lines: DataFrame, on_malformed: OnMalformed = "error"
) -> DataFrame:
    """Parse saved ``source,target,score`` lines, where the score is a finite decimal number.

    Quoting is not supported and extra fields are ignored, so a comma in a token shifts the fields.
    """
    return _parse_saved_lines(
        lines, ("source", "target"), parse_decimal(extract_saved_score()), on_malformed
    )


def read_scored_pairs(
    lines: DataFrame, on_malformed: OnMalformed = "error"
) -> DataFrame:
    """Parse saved ``word,neighbor,count`` lines, returning the 64-bit count as ``score``."""
    return _parse_saved_lines(
        lines, ("word", "neighbor"), parse_integer(extract_saved_score()), on_malformed
    )


def extract_saved_score(line_col: str = "line") -> Column:
    """Return the third comma-separated field of a saved line, or an empty string if it is missing."""
    return field(concat(line_col, lit(",,")), ",", 3)


def require_well_formed(lines: DataFrame, well_formed: Column) -> Column:
    """Return true where ``well_formed`` holds; otherwise fail the job, reporting the line and file."""
    lineage_cols = ["file_name"] if "file_name" in lines.columns else []
    message = concat_ws(
        " in ", format_string("Malformed line: '%s'", "line"), *lineage_cols
    )
    return when(well_formed, True).otherwise(raise_error(message))


def _parse_saved_lines(
    lines: DataFrame, names: tuple[str, str], score: Column, on_malformed: OnMalformed
) -> DataFrame:
    columns = {
        name: field("line", ",", position) for position, name in enumerate(names, 1)
    }
    columns["score"] = col("_score")
    scored_df = lines.withColumn("_score", evaluate_once(score))
    return _parse_lines(
        scored_df, columns, col("_score").isNotNull(), on_malformed
    ).drop("_score")


def _parse_lines(
    lines: DataFrame,
    columns: dict[str, Column],
    well_formed: Column,
    on_malformed: OnMalformed,
) -> DataFrame:
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be in {get_args(OnMalformed)}, not {on_malformed!r}"
        )
    if on_malformed == "flag":
        flagged_df = lines.withColumn("malformed", ~coalesce(well_formed, lit(False)))
        parsed_cols = [
            when(~col("malformed"), value).alias(name)
            for name, value in columns.items()
        ]
        return flagged_df.select(*lines.columns, *parsed_cols, "malformed")
    if on_malformed == "error":
        well_formed = require_well_formed(lines, well_formed)
    return lines.filter(well_formed).withColumns(columns).drop("line")
