"""Shared DataFrame helpers for the operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from pairstats.llm.bloom import BloomFilter
from pairstats.operators.ordering import top_per_group
from pairstats.operators.skew import join_lookup, join_null_safe
from pairstats.workspace import fits_broadcast, store


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    return regexp_replace(null_to_empty(text), r"\s+", " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def look_up(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], weight_col: str
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have at most one row per join key.

    The lookup table is materialized eagerly and broadcast if it is small enough. Otherwise both
    sides are shuffled and hot keys are salted; ``weight_col`` holds the row count of each key.
    """
    lookup = store(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), on, "left")
    return join_lookup(df, lookup, on, weight_col)


def first_row_per_group(df: DataFrame, group: Column, *order_cols: Column) -> DataFrame:
    """Return each group's first row by ``order_cols`` (nulls last), breaking ties by row hash."""
    sort_keys = {f"order_{i}": column for i, column in enumerate(order_cols)}
    aliased_keys = (column.alias(name) for name, column in sort_keys.items())
    wrapped = df.select(struct("*").alias("row"), group.alias("group"), *aliased_keys)
    order_by = [*map(asc_nulls_last, sort_keys), xxhash64(col("row").cast("string"))]
    return top_per_group(wrapped, ["group"], order_by, 1).select("row.*")


class KeySet:
    """A set of keys for semi and anti joins that avoid a full shuffle of a wide DataFrame.

    The keys are the rows of a narrow table, and matching is null-safe. A small set is broadcast.
    For a larger set, only a Bloom filter is broadcast, and only the rows that pass it are joined.
    """

    def __init__(self, keys: DataFrame):
        self._names = keys.columns
        self._keys = store(keys.select(struct("*").alias("_key")).distinct())
        self._filter = None if fits_broadcast(self._keys) else BloomFilter(self._keys)

    def split(self, df: DataFrame, **key_exprs: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into ``(matched, unmatched)`` rows by whether their key is in the set.

        Each key field comes from the column of the same name, unless ``key_exprs`` overrides it.
        """
        key = struct(
            *(key_exprs.get(name, col(name)).alias(name) for name in self._names)
        )
        condition = key == self._keys["_key"]
        if self._filter is None:
            return df.join(self._keys, condition, "semi"), df.join(
                self._keys, condition, "anti"
            )
        candidates, unmatched = self._filter.screen(df, key)
        false_positives = candidates.join(self._keys, condition, "anti")
        return candidates.join(self._keys, condition, "semi"), unmatched.union(
            false_positives
        )
