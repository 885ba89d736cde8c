"""Run a text job weekly into one output folder, and compare the results of its runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairstats.functions.times import week_start
from pairstats.operators.saved_runs import diff_lines, aggregate_saved_lines
from pairstats.sources.folders import Folder, escape_glob
from pairstats.sources.outputs import VersionedOutput
from pairstats.sources.sinks import unpack_lines_partitioned
from pairstats.sources.text import read_text_lines
from pairstats.workspace import allocate_scratch_folder

#: An entry point that takes a session, a list of input paths and an output path.
TextJob = Callable[[SparkSession, list[str], str], object]


def run_weekly(archive: DataFrame, job: TextJob, output_path: str) -> Iterator[str]:
    """Run ``job`` once per week of archived ``line_id, log_date, line`` rows, oldest first.

    Yields each week's Monday as an ISO date string once its result is published to ``output_path``.
    The archive is scanned once, however many weeks it spans, and a run reads only its own partition.
    """
    spark = archive.sparkSession
    staging_path = allocate_scratch_folder(spark, "weeks")
    unpack_lines_partitioned(
        archive.withColumn("week", week_start("log_date")), staging_path, ["week"]
    )
    for name in Folder(spark, staging_path).names():
        if name.startswith("week="):
            job(spark, [f"{staging_path}/{name}"], output_path)
            yield name.removeprefix("week=")


def with_cumulative_inputs(job: TextJob) -> TextJob:
    """Wrap ``job`` so that each call also receives the input paths of all previous calls."""
    cumulative_paths: list[str] = []

    def run(spark: SparkSession, input_paths: list[str], output_path: str) -> object:
        cumulative_paths.extend(input_paths)
        return job(spark, list(cumulative_paths), output_path)

    return run


def weekly_results(archive: DataFrame, job: TextJob, output_path: str) -> DataFrame:
    """Snapshot the contents of ``output_path`` after each run of :func:`run_weekly`.

    Returns ``week_start, pair, line_count, score``. A stale line from an earlier run would appear
    as a pair in the wrong week, or as an inflated count.
    """
    spark = archive.sparkSession
    # A scan pins its file list when it is created, so all snapshots can be read together later.
    snapshots = [
        read_text_lines(spark, [output_path]).select(lit(monday).cast("date"), "line")
        for monday in run_weekly(archive, job, output_path)
    ]
    empty_df = archive.selectExpr("log_date AS week_start", "line").filter("false")
    return aggregate_saved_lines(
        reduce(DataFrame.union, snapshots, empty_df), ["week_start"]
    )


def diff_run(
    spark: SparkSession, output_path: str, run_number: int | None = None
) -> DataFrame:
    """Compare a run of a text job, by default the latest, with the result it replaced.

    Returns ``pair, old_score, new_score`` and a ``status`` of ``added``, ``dropped`` or
    ``changed``. Only the two saved results are read, so their inputs need not exist anymore.
    """
    output = VersionedOutput(spark, output_path)
    run_number = output.newest() if run_number is None else run_number
    if run_number > output.newest():
        raise ValueError(f"The output {output_path} has no run {run_number}")
    versions = (
        [*map(escape_glob, output.as_of(n))] for n in (run_number - 1, run_number)
    )
    return diff_lines(*(read_text_lines(spark, folders) for folders in versions))


def weekly_changes(archive: DataFrame, job: TextJob, output_path: str) -> DataFrame:
    """Return :func:`diff_run` for each run of :func:`run_weekly`, with ``week_start`` prepended."""
    spark = archive.sparkSession

    def diff_week(monday: str | None, run_number: int | None = None) -> DataFrame:
        week = lit(monday).cast("date").alias("week_start")
        return diff_run(spark, output_path, run_number).select(week, "*")

    empty_df = diff_week(None, 0)
    return reduce(
        DataFrame.union, map(diff_week, run_weekly(archive, job, output_path)), empty_df
    )
