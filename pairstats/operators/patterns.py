"""Frequent n-gram and itemset mining over the children of entries."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from pairstats.operators.cooccurrence import with_children
from pairstats.operators.skew import join_skew_aware, join_tiled
from pairstats.session import shuffle_partitions
from pairstats.sizing import bounded_entries
from pairstats.workspace import materialize, materialize_with_metrics, store

# Maximum number of items that one row expands into pairs. Entries with more are considered long.
STRIPE_ITEMS = 64

_EXTENDED_PREFIX_EXPR = "concat(prefix, item, ' ') AS prefix"


def frequent_child_runs(
    entries: DataFrame, min_length: int = 3, max_length: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find the n-grams of consecutive children that occur in at least ``min_lines`` entries.

    Returns the n-gram as space-separated ``children``, with ``child_count``, ``line_count`` and
    ``parent_count`` (distinct parents). An n-gram repeated within an entry is counted once.
    """
    lengths_expr = f"explode(sequence({min_length}, {max_length})) AS child_count"
    ngrams_expr = """explode(array_distinct(transform(
        sequence(1, size(children) - child_count + 1),
        start -> array_join(slice(children, start, child_count), ' ')))) AS run"""
    with bounded_entries(
        entries, abs(max_length - min_length) + 1, "parent"
    ) as bounded_df:
        return store(
            bounded_df.selectExpr("parent", "children", lengths_expr)
            .filter("child_count <= size(children)")
            .selectExpr("parent", "child_count", ngrams_expr)
            .groupBy(col("run").alias("children"), "child_count")
            .agg(
                count("*").alias("line_count"),
                count_distinct("parent").alias("parent_count"),
            )
            .filter(col("line_count") >= min_lines)
        )


def frequent_child_sets(
    entries: DataFrame, largest: int = 4, min_lines: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Find the frequent itemsets of 2 to ``largest`` children, ignoring order.

    An itemset must occur in at least ``min_lines`` entries and ``min_share`` of the entries that
    have children. Returns its sorted, space-separated ``children``, with ``child_count``,
    ``line_count`` and ``support``.

    Itemsets grow by one child per level. For each frequent ``prefix`` it contains, an entry keeps
    only the later children that are frequent with that prefix, which avoids enumerating all its
    subsets. ``min_share`` bounds the number of frequent children regardless of input size.

    The longest entries are excluded from candidate generation, provided they are too few to make an
    itemset frequent on their own. They are only checked for candidates from the other entries.
    """
    if largest < 2:
        raise ValueError(f"largest must be at least 2, not {largest}")
    distinct_entries = (
        with_children(entries)
        .groupBy(sort_array(array_distinct("children")).alias("items"))
        .agg(count("*").alias("lines"))
        .selectExpr("*", "monotonically_increasing_id() AS basket", "'' AS prefix")
    )
    baskets, metrics = materialize_with_metrics(distinct_entries, lines=F.sum("lines"))
    total_lines = metrics["lines"] or 0
    min_count = max(min_lines, math.ceil(total_lines * Fraction(str(min_share))))

    length_cutoff = _long_entry_cutoff(baskets, min_count)
    is_long = F.size("items") >= length_cutoff if length_cutoff else lit(False)

    def count_itemsets(items: DataFrame) -> DataFrame:
        return items.groupBy("prefix", "item").agg(F.sum("lines").alias("lines"))

    def prune(items: DataFrame, frequent: DataFrame) -> DataFrame:
        matched = join_skew_aware(items, frequent, ["prefix", "item"], "line_count")
        return matched.select(items.columns)

    def select_frequent(counts: DataFrame) -> DataFrame:
        return store(
            counts.filter(col("lines") >= min_count).toDF(
                "prefix", "item", "line_count"
            )
        )

    frequent = select_frequent(count_itemsets(_explode_items(baskets)))
    short_df = _explode_items(baskets.filter(~is_long))
    long_df = _explode_items(baskets.filter(is_long))
    long_items = long_df.select("basket", "item")
    levels = []
    for size in range(2, largest + 1):
        short_df = _explode_items(_extend_prefixes(prune(short_df, frequent)))
        counts = count_itemsets(short_df)
        if length_cutoff:
            counts = store(counts)
            prefixes = store(
                prune(long_df, frequent).selectExpr(
                    "basket", "lines", _EXTENDED_PREFIX_EXPR
                )
            )
            candidates = join_tiled(prefixes, counts.drop("lines"), ["prefix"])
            long_df = store(candidates.join(long_items, ["basket", "item"], "semi"))
            counts = count_itemsets(counts.union(long_df.select(counts.columns)))
        frequent = select_frequent(counts)
        levels.append(frequent.withColumn("child_count", lit(size)))
    return reduce(DataFrame.union, levels).selectExpr(
        "concat(prefix, item) AS children",
        "child_count",
        "line_count",
        f"line_count / {total_lines} AS support",
    )


def _long_entry_cutoff(baskets: DataFrame, min_count: int) -> int | None:
    """Return the smallest long-entry length reached by fewer than ``min_count`` entries, if any."""
    long_df = baskets.selectExpr("size(items) AS length", "lines").filter(
        f"length > {STRIPE_ITEMS}"
    )
    histogram = long_df.groupBy("length").agg(F.sum("lines").alias("lines"))
    cumulative = histogram.selectExpr(
        "length", "sum(lines) OVER (ORDER BY length DESC) AS lines"
    )
    return cumulative.filter(col("lines") < min_count).agg(F.min("length")).first()[0]


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("basket", "lines", "prefix", "explode(items) AS item")


def _extend_prefixes(frequent_items: DataFrame) -> DataFrame:
    """Append each frequent item to its prefix, keeping the items after it as candidates."""
    grouped = frequent_items.groupBy("basket", "lines", "prefix").agg(
        sort_array(collect_list("item")).alias("items")
    )
    starts = expr(f"explode(sequence(1, size(items) - 1, {STRIPE_ITEMS}))")
    stripes = grouped.filter("size(items) > 1").withColumn("start", starts)
    return (
        materialize(
            stripes.repartition(
                shuffle_partitions(stripes), "basket", "prefix", "start"
            )
        )
        .selectExpr(
            "*", f"posexplode(slice(items, start, {STRIPE_ITEMS})) AS (place, item)"
        )
        .selectExpr(
            "basket",
            "lines",
            _EXTENDED_PREFIX_EXPR,
            "slice(items, start + place + 1, size(items)) AS items",
        )
    )
