"""Schema, CSV export parsing, and king and commander reports for the battle table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pairstats.functions.scores import expected_count
from pairstats.functions.tokens import parse_name_list
from pairstats.operators import collocation
from pairstats.operators.baskets import top_neighbors_from_arrays
from pairstats.operators.ordering import exact_median, with_previous, with_rank
from pairstats.operators.skew import join_null_safe
from pairstats.operators.tables import latest_per_key, subtotals
from pairstats.sources.csv_records import read_csv_records
from pairstats.workspace import store

BATTLE_KEY = "battle_number"
BATTLE_SCHEMA = StructType(
    [
        StructField(BATTLE_KEY, LongType()),
        StructField("name", StringType()),
        StructField("year", IntegerType()),
        StructField("attacker_king", StringType()),
        StructField("defender_king", StringType()),
        *(StructField(f"attacker_{house}", StringType()) for house in range(1, 5)),
        *(StructField(f"defender_{house}", StringType()) for house in range(1, 5)),
        StructField("attacker_outcome", StringType()),
        StructField("battle_type", StringType()),
        StructField("major_death", IntegerType()),
        StructField("major_capture", IntegerType()),
        StructField("attacker_size", IntegerType()),
        StructField("defender_size", IntegerType()),
        StructField("attacker_commander", StringType()),
        StructField("defender_commander", StringType()),
        StructField("summer", IntegerType()),
        StructField("location", StringType()),
        StructField("region", StringType()),
        StructField("note", StringType()),
    ]
)
# Exports have the same fields, but with name and year first.
EXPORT_SCHEMA = StructType(
    [BATTLE_SCHEMA[name] for name in ("name", "year", BATTLE_KEY)]
    + BATTLE_SCHEMA.fields[3:]
)
# When deduplicating a battle's exported records, keep the one that sorts last by these columns.
EXPORT_VERSION_COLUMNS = ["exported_at", "line_id"]
CUBE_DIMENSIONS = ("attacker_king", "region", "year", "battle_type")


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse export lines into a ``status`` and the battle columns."""
    return read_csv_records(lines, EXPORT_SCHEMA, BATTLE_KEY)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each battle in the output of :func:`parse_exports`."""
    return latest_per_key(
        records.filter("status = 'ok'"), [BATTLE_KEY], EXPORT_VERSION_COLUMNS
    )


def build_battle_history(battles: DataFrame, records: DataFrame) -> DataFrame:
    """Build each battle's SCD Type 2 history from the stored table and :func:`parse_exports`.

    Valid records are deduplicated to the last line per battle and ``exported_at``, which starts a
    new ``version`` if any column changed. Each version has the battle columns, ``line_id`` and
    ``valid_from`` (both null for a stored row), ``valid_to`` and ``changed_columns``.
    """
    columns = BATTLE_SCHEMA.names
    key_cols = [BATTLE_KEY]
    state = struct(*columns).alias("state")
    exported = latest_per_key(
        records.filter("status = 'ok'"), [*key_cols, "exported_at"], ["line_id"]
    )
    timeline = exported.select(
        *key_cols, state, "line_id", col("exported_at").alias("valid_from")
    )
    timeline = timeline.unionByName(
        battles.select(*key_cols, state), allowMissingColumns=True
    )

    diff_exprs = (
        expr(f"IF(state.{name} <=> previous.{name}, NULL, '{name}')")
        for name in columns
    )
    changed_columns = when(isnotnull("previous"), concat_ws(",", *diff_exprs))
    lagged = with_previous(store(timeline), key_cols, ["valid_from"], "state")
    changed = lagged.filter("NOT state <=> previous").withColumn(
        "changed_columns", changed_columns
    )
    versions = store(changed.drop("previous"))
    end_dated = with_previous(versions, key_cols, [desc("valid_from")], "valid_from")
    return with_rank(end_dated, ["valid_from"], by=key_cols).selectExpr(
        "state.*",
        "int(rank) AS version",
        "line_id",
        "valid_from",
        "previous AS valid_to",
        "changed_columns",
    )


def summarize_kings(battles: DataFrame) -> DataFrame:
    """Aggregate attacks, defences, wins, losses, distinct opponents and active years per king."""
    roles = battles.selectExpr(
        "year",
        """stack(2,
            attacker_king, defender_king, true, attacker_outcome = 'won', attacker_outcome = 'lost',
            defender_king, attacker_king, false, attacker_outcome = 'lost', attacker_outcome = 'won'
        ) AS (king, opponent, attacked, won, lost)""",
    )
    return (
        roles.filter("king IS NOT NULL")
        .groupBy("king")
        .agg(
            expr("count_if(attacked) AS attacks"),
            expr("count_if(NOT attacked) AS defences"),
            expr("count_if(won) AS wins"),
            expr("count_if(lost) AS losses"),
            expr("count(DISTINCT nullif(opponent, king)) AS opponents"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
        )
    )


def battle_cube(battles: DataFrame) -> DataFrame:
    """Aggregate battles into a cube over attacking king, region, year and battle type.

    Each row has ``battle_count``, attacker ``wins``, distinct ``defenders``, and the sum
    (``troops``) and exact ``median_size`` of the attacker sizes, both null if no size is known.
    """
    group_cols = ["grouped_by", *CUBE_DIMENSIONS]
    battle_count = count("*").alias("battle_count")
    totals = subtotals(
        battles,
        CUBE_DIMENSIONS,
        battle_count,
        expr("count_if(attacker_outcome = 'won') AS wins"),
        expr("count(DISTINCT defender_king) AS defenders"),
        expr("sum(attacker_size) AS troops"),
    )
    battles_with_size = battles.filter("attacker_size IS NOT NULL")
    size_counts = subtotals(
        battles_with_size, CUBE_DIMENSIONS, battle_count, within=["attacker_size"]
    )
    medians = exact_median(size_counts, group_cols, "attacker_size", "battle_count")
    return join_null_safe(totals, medians, group_cols, "left").selectExpr(
        *group_cols,
        "battle_count",
        "wins",
        "defenders",
        "troops",
        "median AS median_size",
    )


def king_rivalries(battles: DataFrame) -> DataFrame:
    """Find attacker-defender pairs that fight more or less often than expected, scored by G2."""
    king_pairs = battles.selectExpr(
        "attacker_king AS source", "defender_king AS target"
    )
    counts = collocation.bigram_counts(collocation.valid_bigrams(king_pairs))
    scored = collocation.score_counts(counts)
    return scored.select(
        "source", "target", "pair_count", expected_count(), "score"
    ).toDF("attacker_king", "defender_king", "battle_count", "expected", "score")


def rank_co_commanders(battles: DataFrame) -> DataFrame:
    """Rank each commander's most frequent allies as ``commander, comrade, side_count, rank``."""
    commander_cols = ["attacker_commander", "defender_commander"]
    sides = battles.unpivot(BATTLE_KEY, commander_cols, "side", "names").select(
        struct(BATTLE_KEY, "side").alias("basket"),
        parse_name_list("names").alias("words"),
    )
    return top_neighbors_from_arrays(sides).selectExpr(
        "word AS commander", "neighbor AS comrade", "score AS side_count", "rank"
    )
