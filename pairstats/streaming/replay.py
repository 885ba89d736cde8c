"""Backfill a streaming job from an archived table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from pairstats.functions.times import timestamp
from pairstats.sources.sinks import unpack_lines
from pairstats.streaming.base import StreamJob
from pairstats.workspace import new_folder_path


def split_into_batches(
    archive: DataFrame, time_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a table into at most ``num_batches`` similarly sized batches, ordered by ``time_col``.

    Rows with equal timestamps share a batch. Rows with a null timestamp go in the first batch.
    """
    arrival_time = col(time_col)
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = archive.agg(percentile_approx(arrival_time, fractions)).first()[0] or []
    remaining = archive
    for upper_bound in map(timestamp, sorted(set(quantiles))[:-1]):
        yield remaining.filter(arrival_time.isNull() | (arrival_time <= upper_bound))
        remaining = archive.filter(arrival_time > upper_bound)
    yield remaining


def deliver(job: StreamJob, df: DataFrame) -> None:
    """Write ``df`` to the job's landing folder in the job's input format."""
    path = f"{job.input_path}/delivery-{uuid.uuid4().hex}"
    if job.input_schema is None:
        unpack_lines(df, path)
    else:
        df.write.parquet(path)


def replay(
    job_type: type[StreamJob],
    archive: DataFrame,
    time_col: str,
    num_batches: int = 3,
    **job_options: object,
) -> StreamJob:
    """Replay an archive through a new streaming job in batches and return the finished job.

    The job stops after each batch and resumes from its checkpoint for the next. It uses new
    landing and output folders under the shared folder.
    """
    spark = archive.sparkSession
    folder = new_folder_path(spark, "replay")
    job = job_type(spark, f"{folder}/landing", f"{folder}/output", **job_options)
    for batch in split_into_batches(archive, time_col, num_batches):
        deliver(job, batch)
        job.catch_up()
    return job
