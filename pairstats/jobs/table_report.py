"""Generate a report on a stored battle table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.operators.ordering import top_per_group
from pairstats.operators.tables import (
    PREVIEW_ROWS,
    multi_column_value_counts,
    format_rows,
    preview,
    typed_projection,
)
from pairstats.sources.folders import require_no_overlap
from pairstats.sources.outputs import publish_output
from pairstats.sources.tables import table_scan, write_table

BATTLE_RECORD_SCHEMA = (
    "battle_number bigint, year int, attacker_king string, defender_king string"
)
# Formatted with the battle number and the defending king.
MESSAGE_TEMPLATE = "Battle Number %s was defended by %s."


def describe_battles(battles: DataFrame) -> DataFrame:
    """Project battles to ``BATTLE_RECORD_SCHEMA`` and add a descriptive ``message`` column."""
    records = typed_projection(battles, BATTLE_RECORD_SCHEMA)
    return format_rows(records, MESSAGE_TEMPLATE, "battle_number", "defender_king")


def _rank_kings(battles: DataFrame) -> DataFrame:
    """Rank the most frequent attacking and defending kings in a single scan."""
    kings = battles.selectExpr(
        "attacker_king AS attackers", "defender_king AS defenders"
    )
    order = [desc("row_count"), "column_value"]
    ranked = top_per_group(
        multi_column_value_counts(kings, kings.columns),
        ["column_name"],
        order,
        PREVIEW_ROWS,
    )
    return ranked.select("column_name", "rank", "column_value", "row_count")


def _build_report(battles: DataFrame, preview_df: DataFrame) -> DataFrame:
    sections = [
        describe_battles(battles).selectExpr(
            "'sentence' AS section",
            "battle_number AS position",
            "message AS label",
            "bigint(NULL) AS battle_count",
        ),
        preview_df.selectExpr("'preview'", "battle_number", "name", "NULL"),
        _rank_kings(battles),
    ]
    return reduce(DataFrame.union, sections)


def run_table_report(
    spark: SparkSession,
    format: str,
    options: Mapping[str, str],
    output_path: str,
    plain: bool = False,
) -> DataFrame:
    """Publish and return a report on a battle table from any Spark data source.

    ``<output_path>/preview`` holds the first 20 battles with all their columns.
    ``<output_path>/report`` holds ``section, position, label, battle_count``: a ``sentence`` per
    battle, the names in the ``preview``, and the 20 most frequent ``attackers`` and ``defenders``.
    A rerun replaces both atomically; read them with :func:`pairstats.sources.tables.read_table`.
    With ``plain``, they are written directly to a new or empty folder.
    """
    if "path" in options:
        require_no_overlap(spark, [options["path"]], output_path)
    battles = table_scan(spark, format, **options)
    # Omit the options from the run metadata, since they may contain database credentials.
    with publish_output(
        spark, output_path, dict(job="table_report", format=format), plain
    ) as folder:
        preview_df = write_table(
            preview(battles, order_by=["battle_number"]), f"{folder}/preview"
        )
        return write_table(_build_report(battles, preview_df), f"{folder}/report")
