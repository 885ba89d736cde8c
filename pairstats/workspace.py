"""Persist intermediate results in a shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from pairstats.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)
# Folders allocated outside any Scratch block, removed at process exit.
_process_folders: list[tuple[Folder, str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the process.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            configured_dir or _get_temporary_folder(context.master)
        )
    return configured_dir or context.getCheckpointDir()


def _get_temporary_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*])?", master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="pairstats-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder_path` with the same lifetime as a :func:`store` table."""
    return _allocate_owned_folder(spark, prefix, _active_scratch.get())


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    # Re-alias the columns so that joining the result back to its input is not ambiguous.
    return df.checkpoint().toDF(*df.columns)


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """:func:`materialize` ``df`` so that joins on its partition keys do not shuffle it again.

    A checkpoint preserves partitioning only from a non-adaptive plan, so first store any part of
    ``df`` that relies on adaptive query execution (AQE).
    """
    get_shared_folder(df.sparkSession)
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        # select("*") forces a new plan. Re-aliasing would hide the partition keys from the next pass.
        return df.select("*").checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``df`` and return it with the values of the aggregate ``metrics``."""
    # Avoid Observation: in Spark 4.1, it breaks serialization of the session's MLlib models.
    materialized = materialize(df)
    metric_rows = materialized.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return materialized, metric_rows[0].asDict()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` ``df`` and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized, metrics["rows"]


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    A checkpoint only inherits its plan's size estimate, whereas a table has accurate size
    statistics. Spark broadcasts a stored join side if it is below the broadcast threshold.
    Otherwise it shuffles both sides, which lets adaptive execution split skewed join keys.

    The table is removed when the innermost :class:`Scratch` block exits, or at process exit if
    there is none.
    """
    return _write_table(df, _active_scratch.get())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


class Scratch:
    """Context manager that, on exit, removes the tables written by :func:`store` inside it."""

    def __enter__(self) -> Scratch:
        self._outer = _active_scratch.get()
        self._folders: list[tuple[Folder, str]] = []
        _active_scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scratch.set(self._outer)
        for folder, name in self._folders:
            folder.remove(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """:func:`store` ``df`` in the enclosing scope so that it outlives this block."""
        return _write_table(df, self._outer)


def _allocate_owned_folder(
    spark: SparkSession, prefix: str, owner: Scratch | None
) -> str:
    path = new_folder_path(spark, prefix)
    parent, name = path.rsplit("/", 1)
    (_process_folders if owner is None else owner._folders).append(
        (Folder(spark, parent), name)
    )
    return path


@atexit.register
def _remove_process_folders() -> None:
    # The JVM is still reachable after the session stops, but not after a crash.
    with suppress(Py4JError, ConnectionError):
        for folder, name in _process_folders:
            folder.remove(name)


def _write_table(df: DataFrame, owner: Scratch | None) -> DataFrame:
    spark = df.sparkSession
    path = _allocate_owned_folder(spark, "table", owner)
    # This write's shuffle files are never reused, so remove them without waiting for GC.
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
