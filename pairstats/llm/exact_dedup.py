"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are equal if they are identical once each run of ASCII white space is a single space. Rows
are grouped by length, the groups that survive by a hash of the prefix, and only the texts of those
that still survive are fetched again and hashed in full. Every grouping is a partial aggregation,
and its result is joined back with hot keys scattered, so a group of copies can have any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    substring,
    xxhash64,
)

from pairstats.llm.frames import (
    KeySet,
    first_row_per_group,
    look_up,
    normalize_whitespace,
)
from pairstats.workspace import store

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts, the one with the smallest id is kept. ``text_sha256`` is the digest of the
    normalized text; for a row that an earlier step proved unique, it is computed only if selected.

    A null text is empty, and texts of any length are compared whole. A null id comes after all
    others. Repeated rows each get a row with the same verdict, and each counts in ``group_size``.
    Other columns are ignored, and no rows give no rows.
    """
    contested, unique = _find_candidate_ids(docs, prefix_chars).split(
        docs.select("doc_id", "text")
    )
    hashed = store(contested.select("doc_id", _text_digest()))
    groups = hashed.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = unique.select("doc_id", _text_digest(), "doc_id", lit(1))
    verdicts = look_up(hashed, groups, ["text_sha256"], "group_size").union(alone)
    kept = expr("doc_id <=> keep_id AS kept")
    return verdicts.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The rows that :func:`find_exact_copies` keeps, unchanged. Of repeated rows, one stays."""
    contested, unique = _find_candidate_ids(docs, prefix_chars).split(docs)
    return unique.union(first_row_per_group(contested, _text_digest(), col("doc_id")))


def _text_digest() -> Column:
    return sha2(normalize_whitespace("text"), 256).alias("text_sha256")


def _find_candidate_ids(docs: DataFrame, prefix_chars: int) -> KeySet:
    """The ids of the rows that share both their length and their prefix with another row."""
    normalized = docs.select("doc_id", normalize_whitespace("text").alias("text"))
    prefix = xxhash64(substring("text", 1, prefix_chars)).alias("prefix")
    survivors = store(
        normalized.select("doc_id", octet_length("text").alias("length"), prefix)
    )
    for keys in (["length"], ["length", "prefix"]):
        shared = survivors.groupBy(*keys).count().filter("count > 1")
        survivors = (
            look_up(survivors, shared, keys, "count").filter("count > 1").drop("count")
        )
    return KeySet(survivors.select("doc_id"))
