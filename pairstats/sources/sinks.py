"""Writers for the text formats.

The writers for scored rows atomically replace the result in their output directory and delete
nothing: see :mod:`pairstats.sources.outputs`. With ``plain`` they write directly to a new or empty
directory, like the other writers.

Saved results have no header and no quoting, so tokens that contain a comma do not round-trip.
Use :func:`pairstats.sources.tables.write_table` for such results instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
)

from pairstats.session import shuffle_partitions
from pairstats.sources.folders import require_empty
from pairstats.sources.outputs import publish_output
from pairstats.sources.tables import write_table

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Part file numbers are padded to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def write_lines(lines: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write the ``line`` column as text, partitioned by the ``folders`` columns."""
    require_empty(lines.sparkSession, path)
    append_lines(lines, path, folders)


def append_lines(lines: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Like :func:`write_lines`, but append to a directory the caller has already written to."""
    # Disable file rolling: the per-task file counter has three digits, so name order would break.
    writer = lines.select(*folders, "line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy(*folders).mode("append").text(path)


def unpack_lines(archive: DataFrame, path: str) -> str:
    """Write a table of archived lines to text files that read back as exactly the same lines."""
    write_lines(_escape_leading_bom(archive.select("line")), path)
    return path


def _escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Double a byte order mark (BOM) at the start of a partition, since text readers strip one."""
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    flagged_df = lines.withColumn(
        "_first", monotonically_increasing_id() == first_row_id
    )
    needs_escape = col("_first") & col("line").startswith(_BYTE_ORDER_MARK)
    prefix = when(needs_escape, _BYTE_ORDER_MARK).otherwise("")
    return flagged_df.withColumn("line", concat(prefix, "line"))


def unpack_lines_partitioned(
    archive: DataFrame, path: str, folders: Sequence[str]
) -> None:
    """Like :func:`unpack_lines`, but partition the output by the ``folders`` columns."""
    # Any line could end up first in a file, so write each line with a leading BOM to its own file.
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    escaped_line = concat(when(has_bom, _BYTE_ORDER_MARK).otherwise(""), "line")
    lines = archive.withColumns(
        {"line": escaped_line, "piece": when(has_bom, col("line_id"))}
    )
    write_lines(lines.hint("rebalance", *folders), path, [*folders, "piece"])


def write_scored_bigrams(
    scored_df: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    details: Mapping[str, Any] | None = None,
    plain: bool = False,
) -> None:
    """Publish ``source,target,score`` lines to ``path``, with ``details`` as run metadata.

    Read in file name order, each directory is sorted by descending score, then source and target.
    ``scored_df`` may be derived from the result that it replaces.
    """
    lines = format_scored_bigrams(scored_df, folders)
    with publish_output(scored_df.sparkSession, path, details, plain) as output_dir:
        write_lines(lines, output_dir, folders)


def format_scored_bigrams(
    scored_df: DataFrame, folders: Sequence[str] = ()
) -> DataFrame:
    """Sort scored bigrams and add the ``line`` column for :func:`write_scored_bigrams`."""
    sort_keys = [*folders, desc("score"), "source", "target"]
    if shuffle_partitions(scored_df) > _MAX_ORDERED_FILES:
        sorted_df = scored_df.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = scored_df.orderBy(*sort_keys)
    return _escape_leading_bom(
        sorted_df.withColumn("line", saved_line("source", "target", "score"))
    )


def write_scored_pairs(
    scored_df: DataFrame,
    path: str,
    details: Mapping[str, Any] | None = None,
    plain: bool = False,
) -> None:
    """Publish ``word,neighbor,count`` lines to ``path``, with ``details`` as run metadata.

    Each word's lines are contiguous in one file, sorted by descending score. A single task writes
    them, so this is intended for top-N lists rather than a full matrix.
    """
    lines = format_scored_pairs(scored_df)
    with publish_output(scored_df.sparkSession, path, details, plain) as output_dir:
        write_lines(lines, output_dir)


def format_scored_pairs(scored_df: DataFrame) -> DataFrame:
    """Scored pairs with their ``line``, arranged as :func:`write_scored_pairs` writes them."""
    sorted_df = scored_df.repartition("word").sortWithinPartitions(
        "word", desc("score"), "neighbor"
    )
    return _escape_leading_bom(
        sorted_df.withColumn("line", saved_line("word", "neighbor", "score"))
    )


def saved_line(first: str, second: str, score: str) -> Column:
    """Concatenate three columns with commas. Fails on nulls, which the format cannot represent."""
    line = concat(first, lit(","), second, lit(","), col(score).cast("string"))
    return coalesce(
        line, raise_error(f"Cannot save a null {first}, {second} or {score}")
    )


def quarantine_malformed(flagged_df: DataFrame, path: str) -> None:
    """Write the lines that a parser flagged as malformed, along with their lineage columns."""
    lineage_cols = [
        name for name in ("line_id", "file_name") if name in flagged_df.columns
    ]
    write_table(flagged_df.filter("malformed").select(*lineage_cols, "line"), path)
