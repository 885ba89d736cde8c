"""Schema-agnostic operators for profiling and merging tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    format_string,
    grouping,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pairstats.operators.ordering import SortOrder, top_per_group, with_rank

PREVIEW_ROWS = 20


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def typed_projection(table: DataFrame, schema: StructType | str) -> DataFrame:
    """Select only the columns in ``schema``, cast to its types."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return table.select(
        *(_quoted_column(f.name).cast(f.dataType).alias(f.name) for f in fields)
    )


def format_rows(table: DataFrame, template: str, *columns: str) -> DataFrame:
    """Add ``message`` by filling a ``%s`` template from ``columns``. Nulls render as ``null``."""
    values = (_quoted_column(name).cast("string") for name in columns)
    return table.withColumn("message", format_string(template, *values))


def preview(
    table: DataFrame, n: int = PREVIEW_ROWS, order_by: SortOrder = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or in the table's existing order."""
    return (table.orderBy(*order_by) if order_by else table).limit(n)


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` for each value of a column, including null, most frequent first."""
    counts = table.groupBy(_quoted_column(column)).agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), _quoted_column(column))


def multi_column_value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one scan.

    Returns ``column_name, column_value, row_count``, with values cast to strings.
    """
    as_text = table.select(
        *(_quoted_column(name).cast("string").alias(name) for name in columns)
    )
    unpivoted = as_text.unpivot([], None, "column_name", "column_value")
    return unpivoted.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def ranked_value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, column_value, row_count, rank`` for every value of several columns."""
    order_by = [desc("row_count"), "column_value"]
    return with_rank(
        multi_column_value_counts(table, columns), order_by, by=["column_name"]
    )


def table_profile(table: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, most frequent value and max length."""
    # Add a placeholder row per column so that an empty table still reports all its columns.
    placeholders = table.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(table.columns)), lit(None), lit(0)
    )
    non_null_filter = "FILTER (WHERE column_value IS NOT NULL)"
    profile = (
        multi_column_value_counts(table, table.columns)
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count) FILTER (WHERE column_value IS NULL) AS null_count"),
            expr("count(column_value) AS distinct_count"),
            expr(f"min((-row_count AS rarity, column_value)) {non_null_filter} AS top"),
            expr("max(length(column_value)) AS max_length"),
        )
    )
    return profile.selectExpr(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "top.column_value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
        "max_length",
    )


def subtotals(
    table: DataFrame,
    dimensions: Sequence[str],
    *measures: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` for every subset of ``dimensions``, always grouping by ``within``.

    ``grouped_by`` lists the dimensions in a row's grouping set, which distinguishes a subtotal from
    a group whose value is null. An empty table produces no rows, not even a grand total.
    """
    sizes = range(len(dimensions) + 1)
    sets = [
        [*subset, *within]
        for size in sizes
        for subset in combinations(dimensions, size)
    ]
    active_dimensions = (when(grouping(name) == 0, name) for name in dimensions)
    grouped_by = concat_ws(",", *active_dimensions).alias("grouped_by")
    return table.groupingSets(sets, *dimensions, *within).agg(grouped_by, *measures)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest version. Nulls count as oldest."""
    return top_per_group(df, keys, [desc(name) for name in version_cols], 1).drop(
        "rank"
    )


def sum_deltas(changes: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` grouped by all other columns, dropping groups that net to zero."""
    keys = [name for name in changes.columns if name != value_col]
    return (
        changes.groupBy(*keys)
        .agg(F.sum(value_col).alias(value_col))
        .filter(col(value_col) != 0)
    )


def upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update or insert whole rows, including null values. Both inputs must have one row per key.

    The added ``origin`` column is ``kept``, ``updated`` or ``inserted``.
    """
    record = struct(*map(_quoted_column, table.columns))
    joined = table.select(*keys, record.alias("_old")).join(
        changes.select(*keys, record.alias("_new")), list(keys), "full"
    )
    merged = joined.selectExpr(
        "coalesce(_new, _old) AS record",
        """CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted' ELSE 'updated' END
            AS origin""",
    )
    return merged.select("record.*", "origin")
