"""Load battle CSV exports and upsert them into the battle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pairstats.operators.battles import (
    BATTLE_KEY,
    BATTLE_SCHEMA,
    get_latest_records,
    parse_exports,
)
from pairstats.operators.tables import upsert
from pairstats.sources.batch_table import BatchTable
from pairstats.sources.tables import write_table
from pairstats.workspace import materialize


def _select_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("status != 'ok'").select(
        "line_id", "file_name", "line", "status"
    )


def load_exports(lines: DataFrame, output_path: str) -> DataFrame:
    """Write valid records to ``<output_path>/records`` and invalid ones to ``quarantine``.

    Returns ``line_id``, ``status`` and the battle columns for all records.
    """
    records = materialize(parse_exports(lines))
    write_table(_select_rejected_records(records), f"{output_path}/quarantine")
    write_table(
        records.filter("status = 'ok'").drop("line", "status"), f"{output_path}/records"
    )
    return records.select("line_id", "status", *BATTLE_SCHEMA.names)


def get_merged_battles_table(spark: SparkSession, output_path: str) -> BatchTable:
    """Return the table that :func:`merge_exports` publishes."""
    schema = StructType([*BATTLE_SCHEMA, StructField("origin", StringType())])
    return BatchTable(spark, f"{output_path}/battles", schema)


def get_rejected_exports_table(spark: SparkSession, output_path: str) -> BatchTable:
    """Return the table of invalid lines from the latest :func:`merge_exports` run."""
    schema = "line_id bigint, file_name string, line string, status string"
    return BatchTable(spark, f"{output_path}/quarantine", schema)


def merge_exports(battles: DataFrame, lines: DataFrame, output_path: str) -> DataFrame:
    """Upsert each battle's latest valid record into ``battles``; publish and return the result.

    The result is committed as the next version of :func:`get_merged_battles_table` only once it is
    fully written, so the previous version can be passed as ``battles``. Invalid lines go to
    :func:`get_rejected_exports_table`.
    """
    records = materialize(parse_exports(lines))
    quarantine = get_rejected_exports_table(battles.sparkSession, output_path)
    quarantine.replace(quarantine.next_batch_id, _select_rejected_records(records))
    table = get_merged_battles_table(battles.sparkSession, output_path)
    merged = upsert(
        battles.select(*BATTLE_SCHEMA.names), get_latest_records(records), [BATTLE_KEY]
    )
    table.replace(table.next_batch_id, merged)
    return table.read()
