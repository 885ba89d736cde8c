"""Helpers for running vectorized code in Spark tasks on size-bounded slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import pairstats
from pairstats.llm.arrays import run_offsets

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
COMBINE_BYTES = 48 * 2**20

_RESULT_ROWS = 2**15


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, row_overhead: int = 0
) -> Iterator[slice]:
    """Split a column into slices of about ``slice_bytes``, adding ``row_overhead`` bytes per row.

    Texts are never split, so a slice can exceed the target by the size of one text.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead
    offsets = run_offsets(np.cumsum(sizes) // slice_bytes).tolist()
    return (slice(start, end) for start, end in pairwise(offsets))


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., Iterable],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` to size-bounded slices.

    ``compute`` takes Arrow arrays, with the text column first, and returns one value per row.
    """
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        release_memory()
        results = (
            compute(*(c[span] for c in columns))
            for span in iter_slices(columns[0], slice_bytes)
        )
        return pa.array([value for result in results for value in result], arrow_type)

    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    row_overhead: int = 0,
) -> DataFrame:
    """Apply ``compute`` to slices of each batch, sized by the bytes in the last column."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for span in iter_slices(batch.columns[-1], slice_bytes, row_overhead):
            yield from compute(batch[span])

    return map_batches(df, process_batch, schema)


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch and return its output as a DataFrame."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield from compute(batch)

    return map_partitions(df, apply, schema)


def map_partitions(df: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """Run ``compute`` with ``mapInArrow``, for functions that keep state across batches."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(compute, schema)


def combine_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    combine: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_slices`, but apply ``combine`` to about every ``COMBINE_BYTES`` of results.

    This map-side aggregation reduces the number of rows that Spark has to aggregate.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[span] for batch in batches for span in iter_slices(batch.columns[-1])
        )
        tables = (table for batch_slice in slices for table in compute(batch_slice))
        for first_table in tables:
            pending = [first_table]
            pending_bytes = first_table.nbytes
            while (
                pending_bytes < COMBINE_BYTES
                and (table := next(tables, None)) is not None
            ):
                pending.append(table)
                pending_bytes += table.nbytes
            yield from combine(pa.concat_tables(pending)).to_batches(_RESULT_ROWS)
            release_memory()

    return map_partitions(df, apply, schema)


def map_groups(
    df: DataFrame, group_cols: Sequence[str], compute: Callable, schema: str
) -> DataFrame:
    """Run ``compute`` on each group with ``applyInArrow``. The caller must bound the group size."""
    _prepare_workers(df.sparkSession)
    return df.groupBy(*group_cols).applyInArrow(compute, schema)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across stages, and the Arrow and NumPy allocators both retain freed memory.
    Without this, a worker would hold the sum of their peak usage indefinitely.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    _limit_arrow_batch_size(spark)
    _add_package_to_worker_path(spark)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``.

    A task holds several off-heap copies of a batch and gains nothing from batches larger than its
    slices. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Append this package's parent directory on the driver to the workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    import_root = str(Path(pairstats.__file__).resolve().parents[1])
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        import_root,
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
