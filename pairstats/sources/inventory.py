"""List input files and read a subset of them.

An *inventory* has one ``file_name, file_size, modified`` row per file, with the modification time
in microseconds. A file is considered unchanged as long as all three values stay the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from pairstats.operators.skew import join_skew_aware
from pairstats.sources.folders import split_paths
from pairstats.sources.outputs import resolve_paths

_FILE_IDENTITY_COLUMNS = {
    "file_name": "_metadata.file_path",
    "file_size": "_metadata.file_size",
    "modified": "unix_micros(_metadata.file_modification_time)",
}
# File names are hashed into this many buckets, which bounds the filter pushed down to the scan.
_NAME_BUCKETS = 2**16


class InputFiles:
    """Text files under paths in any form :func:`pairstats.sources.text.read_text_lines` accepts."""

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self._spark = spark
        self._places = [
            resolved
            for path in split_paths(paths)
            for resolved in resolve_paths(spark, path)
        ]

    def inventory(self) -> DataFrame:
        """List the non-empty files that currently exist, without opening them."""
        return self._scan("binaryFile")

    def lines(self, inventory_df: DataFrame) -> DataFrame:
        """Read ``file_name, line`` from the unchanged files in the persisted ``inventory_df``.

        Spark prunes files at planning time if they are older than all requested files or are in
        another name hash bucket. A join then removes the lines of the few false positives.
        """
        bucket_expr = f"pmod(xxhash64(file_name), {_NAME_BUCKETS})"
        min_modified, buckets = inventory_df.agg(
            F.min("modified"), collect_set(expr(bucket_expr))
        ).first()
        file_filter = f"modified >= {min_modified} AND {bucket_expr} IN ({', '.join(map(str, buckets))})"
        lines = self._scan("text", "value AS line").filter(
            file_filter if buckets else "false"
        )
        return join_skew_aware(
            lines, inventory_df, [*_FILE_IDENTITY_COLUMNS], "file_size"
        ).select("file_name", "line")

    def _scan(self, format: str, *columns: str) -> DataFrame:
        files_df = self._spark.read.load(self._places, format, recursiveFileLookup=True)
        return files_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in _FILE_IDENTITY_COLUMNS.items()),
            *columns,
        )
