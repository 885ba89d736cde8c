"""Publish each word's top neighbors by co-occurrence count."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from pairstats.operators.cooccurrence import (
    MIN_COUNT,
    TOP,
    WINDOW,
    cooccurrence,
    rolling_cooccurrence,
)
from pairstats.sources.folders import escape_glob, require_empty, require_no_overlap
from pairstats.sources.outputs import VersionedOutput
from pairstats.sources.sinks import write_scored_pairs
from pairstats.sources.text import read_entries, read_text_lines
from pairstats.workspace import materialize

_DAILY_NEIGHBORS_SCHEMA = "word string, neighbor string, score bigint, rank int"


def run_cooccurrence(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    window: int = WINDOW,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    plain: bool = False,
) -> DataFrame:
    """Compute top neighbors from entry files, folders or globs and publish to ``output_path``.

    A pair's count must exceed ``min_count``. A ``window`` or ``top`` below 1 gives an empty result.
    A failed or interrupted run leaves the previous result in place and is safe to retry. With
    ``plain``, files are written directly to a new or empty folder. Returns the
    ``word, neighbor, score`` rows written.
    """
    require_no_overlap(spark, input_path, output_path)
    if plain:
        require_empty(spark, output_path)
    entries = read_entries(read_text_lines(spark, input_path))
    neighbors = materialize(cooccurrence(entries, window, min_count, top).drop("rank"))
    params = dict(window=window, min_count=min_count, top=top)
    details = dict(job="cooccurrence", input=input_path, **params)
    write_scored_pairs(neighbors, output_path, details, plain)
    return neighbors


def run_rolling_cooccurrence(
    lines: DataFrame,
    output_path: str,
    end_dates: Collection[date] | None = None,
    days: int = 7,
) -> DataFrame:
    """Publish the top neighbors over a rolling window of ``days``, partitioned by ``end_date``.

    ``lines`` has ``log_date, line``, and ``end_dates`` defaults to all its dates. Only the required
    date range is read. A run atomically replaces the partitions for its dates, including dates with
    no rows, and leaves the others untouched, so runs for different dates can execute concurrently.
    """
    if end_dates is None:
        end_dates = [
            row.log_date for row in lines.select("log_date").distinct().collect()
        ]
    if end_dates:
        start_date = min(end_dates) - timedelta(days=days - 1)
        lines = lines.filter(col("log_date").between(start_date, max(end_dates)))
    neighbors = rolling_cooccurrence(read_entries(lines), end_dates, days)
    details = dict(job="rolling_cooccurrence", days=days)
    with VersionedOutput(lines.sparkSession, output_path).new_run(
        details, _partition_names(end_dates)
    ) as folder:
        neighbors.hint("rebalance", "end_date").write.parquet(
            folder, "append", "end_date"
        )
    return neighbors


def read_published_neighbors(
    spark: SparkSession, output_path: str, end_dates: Collection[date] | None = None
) -> DataFrame:
    """Read the current output of :func:`run_rolling_cooccurrence` for the given or all dates."""
    folders = VersionedOutput(spark, output_path).current(
        None if end_dates is None else _partition_names(end_dates)
    )
    neighbors = spark.read.schema(_DAILY_NEIGHBORS_SCHEMA).parquet(
        *map(escape_glob, folders)
    )
    end_date = regexp_extract("_metadata.file_path", "end_date=([^/]+)/[^/]+$", 1)
    return neighbors.withColumn("end_date", end_date.cast("date"))


def _partition_names(end_dates: Collection[date]) -> set[str]:
    return {f"end_date={day}" for day in end_dates}
