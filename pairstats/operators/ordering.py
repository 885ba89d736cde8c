"""Ranking, lag and ordered concatenation for groups of any size.

A window function processes each group in a single task. These operators range-partition by the
sort order instead, which spreads a large group across many tasks, and then combine the results
using a small summary of each partition. Strings sort by code point, and nulls sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pairstats.operators.skew import join_null_safe
from pairstats.workspace import materialize

SortOrder = Sequence[Column | str]

_TOP_N_SALT_BUCKETS = 256
_BLOCK_ROWS = 128
_PAGE_BITS = 16


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark limits each group to ``n`` rows before the shuffle, but only when ``n`` is within its
    window group limit threshold. Above that, a first pass over salted groups applies the limit.
    """

    def limit_groups(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_groups(
            df, *by, pmod(xxhash64(*df.columns), lit(_TOP_N_SALT_BUCKETS))
        )
    return limit_groups(df, *by)


def with_rank(df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group, or over all rows if ``by`` is empty."""
    sort_cols = [*by, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    indexed = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = indexed.groupBy(*by, "_slice").agg(
        count("*").alias("_size"), F.max("_row").alias("_end")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partition_stats.select(
        *by, "_slice", (last_rank - col("_end")).alias("_offset")
    )
    if by:
        joined = join_null_safe(indexed, offsets, [*by, "_slice"])
    else:
        joined = indexed.join(broadcast(offsets), "_slice")  # One row per partition.
    return joined.select(*df.columns, expr("_row + _offset AS rank"))


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` within each group (null for the first row).

    The window is partitioned into small blocks of consecutive ranks. Each block starts with a copy
    of the preceding row, so the lag is correct across block boundaries.
    """
    current_block, next_block = (
        f"{rank} DIV {_BLOCK_ROWS}" for rank in ("rank", "(rank + 1)")
    )
    blocks = with_rank(df, [*by, *order_by]).select(
        "*",
        struct(*by).alias("_group"),
        expr(f"explode(sequence({current_block}, {next_block})) AS _block"),
    )
    prev_row = lag(struct("_group", column)).over(
        Window.partitionBy("_block").orderBy("rank")
    )
    lagged = blocks.withColumn("_before", prev_row).filter(f"_block = {current_block}")
    prev_value = when(expr("_before._group <=> _group"), col("_before")[column])
    return lagged.select(*df.columns, prev_value.alias("previous"))


def exact_median(
    counts: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's ``median`` from 32-bit integers (``value``) and counts (``weight``).

    Nulls are ignored, and an even number of values gives the mean of the middle two. Values are
    bucketed into pages by their high bits. The first pass finds the median's page and the second
    searches within it, so no window partition exceeds 65,536 rows, regardless of cardinality.
    """

    def filter_to_median(
        df: DataFrame, keys: Sequence[str], sort_col: str
    ) -> DataFrame:
        preceding = F.sum(weight).over(
            Window.partitionBy(*keys).orderBy(sort_col)
        ) - col(weight)
        cumulative = df.withColumn("_before", col("_before") + preceding)
        return cumulative.filter(
            f"_total BETWEEN 2 * _before AND 2 * (_before + `{weight}`)"
        )

    page_keys = [*by, "_page"]
    values = counts.dropna(subset=[value]).withColumn(
        "_page", shiftright(value, _PAGE_BITS)
    )
    pages = values.groupBy(*page_keys).agg(
        F.sum(weight).alias(weight), lit(0).alias("_before")
    )
    pages = pages.withColumn("_total", F.sum(weight).over(Window.partitionBy(*by)))
    joined = join_null_safe(
        values, filter_to_median(pages, by, "_page").drop(weight), page_keys
    )
    return (
        filter_to_median(joined, page_keys, value)
        .groupBy(*by)
        .agg(avg(value).alias("median"))
    )


def render_ordered_chunks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Render each group's ``column`` values in order, as one text chunk per range partition.

    Rows are deduplicated on the given columns. Returns the ``by`` columns, ``_slice`` (partition
    ID), ``first`` and ``last`` (bounds of the leading sort column), ``item_count`` and ``text``.
    """
    fields = list(dict.fromkeys([*order_by, column]))
    partitioned = df.repartitionByRange(*by, *fields).withColumn(
        "_slice", spark_partition_id()
    )
    items = sort_array(collect_set(struct(*fields))).alias("_items")
    return (
        partitioned.groupBy(*by, "_slice")
        .agg(items)
        .select(
            *by,
            "_slice",
            element_at("_items", 1)[fields[0]].alias("first"),
            element_at("_items", -1)[fields[0]].alias("last"),
            size("_items").alias("item_count"),
            array_join(col("_items")[column], " ").alias("text"),
        )
    )


def concat_chunks(chunks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate the output of :func:`render_ordered_chunks` into one row per group.

    Returns the ``by`` columns and ``first, last, item_count, text``. Only one rendered string per
    partition is collected, so a group is limited only by the size of its output row.
    """
    sorted_chunks = sort_array(collect_list(struct("_slice", "first", "text")))
    return chunks.groupBy(*by).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("item_count").alias("item_count"),
        array_join(sorted_chunks["text"], " ").alias("text"),
    )
