"""Audit what each pair file contributes to a run, and detect duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    lit,
    nullif,
    regexp_extract,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from pairstats.sources.folders import Folder
from pairstats.sources.sinks import unpack_lines_partitioned
from pairstats.sources.text import read_pairs, read_text_lines


def summarize_files(
    spark: SparkSession, input_path: str | Sequence[str], file_key: Column | None = None
) -> DataFrame:
    """Return ``file, line_count, pair_count, content`` for the pair files in ``input_path``.

    ``content`` is an order-independent checksum that sums two 64-bit hashes over the lines.
    ``file`` is the path or, if given, ``file_key``: a grouping expression on ``file_name``.
    """
    lines = read_pairs(read_text_lines(spark, input_path), on_malformed="flag")
    hashes = (xxhash64(lit(seed), "line").cast("decimal(28, 0)") for seed in (0, 1))
    return lines.groupBy(
        (col("file_name") if file_key is None else file_key).alias("file")
    ).agg(
        count("*").alias("line_count"),
        count_if(~col("malformed")).alias("pair_count"),
        array(*map(F.sum, hashes)).alias("content"),
    )


def audit_archive(archive: DataFrame, path: str) -> DataFrame:
    """Unpack archived pair lines into ``path``, partitioned by day, and audit the files.

    Returns ``feed, log_date, file_name, line_count, pair_count, copy_of``. Among duplicate files of
    a feed and day, the earliest to land is the original, and the others reference it in ``copy_of``.
    """
    spark = archive.sparkSession
    key_cols = ["feed", "log_date", "file_name"]
    archive = archive.withColumn("file", sha2(to_json(struct(*key_cols)), 256))
    unpack_lines_partitioned(archive, path, ["log_date", "file"])
    day_paths = [
        f"{path}/{name}"
        for name in Folder(spark, path).names()
        if name.startswith("log_")
    ]
    file_key = regexp_extract("file_name", ".*/file=([0-9a-f]+)/", 1)
    summaries = summarize_files(spark, ",".join(day_paths) or path, file_key)

    files = archive.groupBy("file", *key_cols).agg(
        F.min("landed_at").alias("landed_at")
    )
    content_window = Window.partitionBy("feed", "log_date", "content").orderBy(
        "landed_at", "file_name"
    )
    original = first("file_name").over(content_window).alias("original")
    audited = files.join(summaries, "file").select(
        *key_cols, "line_count", "pair_count", original
    )
    return audited.withColumn("copy_of", nullif("original", "file_name")).drop(
        "original"
    )
