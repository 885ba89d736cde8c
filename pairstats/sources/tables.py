"""Table readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.sources.folders import Folder, require_empty
from pairstats.sources.outputs import resolve_paths

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum compressed input size that justifies a separate task.
_BYTES_PER_TASK = 192 * 1024
# Spark's file-based sources. For other sources, ``path`` is not necessarily a file system path.
_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text", "xml"}


def table_scan(spark: SparkSession, format: str, **options: str) -> DataFrame:
    """Load a table from any Spark data source, using the schema that the source reports.

    File sources take the ``path`` option, which may point to another job's output. For Cassandra,
    use the format ``org.apache.spark.sql.cassandra`` with the ``keyspace`` and ``table`` options;
    the connector must be on the classpath.
    """
    is_file_source = format.lower() in _FILE_FORMATS and "path" in options
    resolved_paths = (
        resolve_paths(spark, options.pop("path")) if is_file_source else None
    )
    return spark.read.format(format).options(**options).load(resolved_paths)


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``.

    For expensive per-row work, pass a unique column as ``spread_by``. If the table has so few row
    groups that most cores would be idle, it is repartitioned by that column. Larger tables are not
    shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if spread_by is None:
        return df
    num_files, size_bytes = Folder(spark, path).usage()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    num_row_groups = max(num_files, size_bytes // _ROW_GROUP_BYTES)
    return (
        df.repartition(num_tasks, spread_by) if num_tasks >= 2 * num_row_groups else df
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet table, which may be a versioned output's current result or one of its parts."""
    return spark.read.parquet(*resolve_paths(spark, path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new or empty directory ``path``, and return a scan of it."""
    require_empty(df.sparkSession, path)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
