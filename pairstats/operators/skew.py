"""Skew-aware joins for data in which one key has a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
an aggregated side does not. It also detects skew by input size, which misses many-to-many fan-out.
These joins cover both cases. A key is *hot* if it accounts for more than ``1 / MAX_HOT_KEYS`` of
the work, so there are always fewer than ``MAX_HOT_KEYS`` hot keys, and only those are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pairstats.session import shuffle_partitions
from pairstats.workspace import fits_broadcast, store

MAX_HOT_KEYS = 10_000
MAX_HEAVY_HITTER_ROWS = 250_000
TILE_ROWS = 1024
#: 32 MiB. Exceeding the filter's capacity only lets more false positives reach the exact join.
MAX_BLOOM_FILTER_WORDS = 2**22

_KEYS_PER_WORD = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def broadcast_hot_keys(
    df: DataFrame, weight: Column, total_weight: Column | None = None
) -> DataFrame:
    """Filter a table with one row per key to its hot keys, and mark the result for broadcast."""
    if total_weight is None:
        total_weight = df.agg(F.sum(weight)).scalar()
    return broadcast(df.filter(weight > total_weight / MAX_HOT_KEYS))


def is_heavy_hitter(table: DataFrame, weight: str) -> Column:
    """Return a predicate for a stored table's highest-weight rows, few enough to broadcast.

    At most ``MAX_HEAVY_HITTER_ROWS`` rows match, and each has a higher weight than every row that
    does not. Weights must be non-negative.
    """
    bucket = floor(64 * log1p(weight))
    cumulative_rows = 0
    for bucket_id, row_count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > MAX_HEAVY_HITTER_ROWS:
            return bucket > bucket_id
    return lit(True)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    weight: str,
    total_weight: Column | None = None,
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table that has one row per key.

    ``weight`` names a lookup column that increases with a key's row count in ``df``; pass its sum
    as ``total_weight`` if already known. Rows with hot keys are resolved by a broadcast join and
    then salted with a hash of all their columns, so they do not skew the shuffle join that handles
    the remaining keys.
    """
    aliases = {name: f"_hot_{name}" for name in lookup.columns if name not in on}
    hot_keys = broadcast_hot_keys(lookup, col(weight), total_weight).withColumnsRenamed(
        aliases
    )
    # A one-bit salt compresses to almost nothing and, unlike a constant, remains a join key.
    key_salt = xxhash64(*on).bitwiseAND(1)
    salt = when(col(aliases[weight]).isNull(), key_salt).otherwise(
        xxhash64(*df.columns)
    )
    salted = join_null_safe(df, hot_keys, on, "left").withColumn("_route", salt)
    joined = join_null_safe(
        salted, lookup.withColumn("_route", key_salt), [*on, "_route"], "left"
    )
    lookup_cols = [
        coalesce(hot_name, name).alias(name) for name, hot_name in aliases.items()
    ]
    return joined.select(*df.columns, *lookup_cols)


def join_skew_aware(
    df: DataFrame, table: DataFrame, on: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Inner join ``df`` to a stored table that has one row per key.

    A small table is broadcast, and a larger one is joined with :func:`join_lookup`. Without a
    ``weight`` column to identify hot keys, ``df`` is scanned again to count the rows per key.
    """
    on = list(on)
    if fits_broadcast(table):
        return df.join(broadcast(table), on)
    if weight is None:
        table = store(table.join(df.groupBy(*on).agg(count("*").alias("_demand")), on))
    else:
        table = table.withColumn("_demand", col(weight))
    return (
        join_lookup(df, table, on, "_demand")
        .filter("_demand IS NOT NULL")
        .drop("_demand")
    )


def join_prefiltered(
    df: DataFrame, table: DataFrame, on: Sequence[str], weight: str
) -> DataFrame:
    """Like :func:`join_skew_aware`, but drop most unmatched rows of ``df`` before any shuffle."""
    candidates = df if fits_broadcast(table) else screen(df, table, on)
    return join_skew_aware(candidates, table, on, weight)


def screen(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    max_words: int = MAX_BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter ``df`` with a Bloom filter of a stored table's keys, without shuffling ``df``.

    All matching rows are kept, along with a few false positives. Each key sets four bits in one
    64-bit word of the filter, and at most ``max_words`` words are broadcast. The key columns must
    have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    word_idx = pmod(key_hash, lit(min(max_words, 1 + table.count() // _KEYS_PER_WORD)))
    mask = lit(0).cast("bigint")
    for shift in (40, 46, 52, 58):
        bit_idx = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    bloom_filter = table.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def join_many(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to a stored table that has a few rows per key.

    A small table is broadcast, and a larger one is joined with :func:`join_tiled`.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(on))
    return join_tiled(df, table, on)


def join_tiled(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to split each hot key into tiles.

    A tile pairs about ``tile_rows`` rows from each side, and tiles are spread across all tasks.
    Both inputs are scanned twice, so they should be cheap to reread.
    """
    on = list(on)
    all_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    # Add one so that a key with many rows but no matches is also salted.
    tile_counts = all_keys.groupBy(*on).agg(
        expr(f"(count_if(_left) + 1) / {tile_rows} AS _across"),
        expr(f"(count_if(NOT _left) + 1) / {tile_rows} AS _down"),
    )
    hot_keys = broadcast_hot_keys(tile_counts, expr("_across * _down"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), expr(f"coalesce(ceil({salt_col}), 1)"))
        replicas = expr(f"explode(sequence(0, coalesce(ceil({replica_col}), 1) - 1))")
        with_counts = df.join(hot_keys, on, "left")
        return with_counts.select(
            *df.columns, salt.alias(salt_col), replicas.alias(replica_col)
        )

    # Fix the partition count, because coalescing partitions by input size would undo the tiling.
    join_keys = [*on, "_across", "_down"]
    num_partitions = shuffle_partitions(left)
    salted_left = add_salt(left, "_across", "_down").repartition(
        num_partitions, *join_keys
    )
    joined = salted_left.join(
        add_salt(right, "_down", "_across").repartition(num_partitions, *join_keys),
        join_keys,
    )
    return joined.drop("_across", "_down")
