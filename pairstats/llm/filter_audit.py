"""Audit what a chain of filters removes, and how much of that depends on filter order.

Every document gets a bitmask of the filters it fails. Documents are then counted per bitmask, and
this small aggregate is enough to evaluate every filter order at once.

Only the duplicate filter has to compare documents. A left-semi self-join on hash, exact text and
smaller id finds the duplicates, which are then unioned with the other filters' results. Only texts
with a repeated hash are shuffled for this join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    getbit,
    greatest,
    instr,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from pairstats.functions.tokens import text_tokens
from pairstats.llm.bloom import BloomFilter
from pairstats.llm.frames import null_to_empty
from pairstats.operators.skew import MAX_HOT_KEYS
from pairstats.workspace import store

#: Takes a document's text and word array columns, and returns whether the document fails.
FailurePredicate = Callable[[Column, Column], Column]

#: The report has a row for every step of every order, and seven filters have 5,040 orders.
MAX_FILTERS = 7
DUPLICATE_FILTER = "E"

_MIN_ROWS_PER_SALT = 8


def is_short(text: Column, words: Column) -> Column:
    return size(words) < 100


def is_repetitive(text: Column, words: Column) -> Column:
    return _scale_count(100, size(array_distinct(words))) < _scale_count(
        80, size(words)
    )


def is_shouting(text: Column, words: Column) -> Column:
    return _scale_count(100, regexp_count(text, lit("[A-Z]"))) > _scale_count(
        10, length(text)
    )


def has_markup(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = {
    "A": is_short,
    "B": is_repetitive,
    "C": is_shouting,
    "D": has_markup,
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, FailurePredicate] = STANDARD_FILTERS,
    copy_filter: str = DUPLICATE_FILTER,
    part: str = "lang",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, for every filter order.

    Filters are named by single letters. ``copy_filter`` fails a document if one with a smaller id
    has the same text, regardless of that document's part or whether it is removed. Steps are
    numbered from 1. For each value of the ``part`` column, a row has these document counts:

    - ``kept``, ``removed``: remaining after this step, and removed by it;
    - ``redundant``: failing this filter, but removed by an earlier step;
    - ``unique_fails``: failing only this filter;
    - ``good_lost``, ``toxic_lost``: removed here, with ``quality`` or ``toxic`` 1 in ``labels``;
    - ``shapley``: removed by this filter, summed over all orders.

    A null text or part is treated as empty, and long texts are read and compared in full. Every row
    counts as a document: rows with the same id are not duplicates of each other, and a null id is
    neither smaller nor larger than any other. A document has a label if any ``labels`` row with its
    id does. A null filter result counts as a pass. Other columns are ignored. Empty ``docs`` gives
    empty output, and empty ``labels`` gives zero ``good_lost`` and ``toxic_lost``.
    """
    names = _filter_names(filters, copy_filter)
    failures = _compute_failure_masks(docs, list(filters.values()), part)
    return _simulate_filter_orders(_count_by_failure_mask(failures, labels), names)


def evaluate_filters(
    docs: DataFrame,
    filters: Mapping[str, FailurePredicate] = STANDARD_FILTERS,
    copy_filter: str = DUPLICATE_FILTER,
    part: str = "lang",
) -> DataFrame:
    """Return ``doc_id, part, documents, failed``, the results :func:`audit_filters` aggregates.

    ``failed`` has the letter of every filter that the document fails, and is empty if it is kept.
    Use it to apply the filters, or to drill down into an audit metric. Rows with the same id, part
    and text are merged into one and counted in ``documents``. All other edge cases are handled as
    in the audit.
    """
    names = _filter_names(filters, copy_filter)
    letters = (
        when(getbit("failed", lit(i)) == 1, name) for i, name in enumerate(names)
    )
    failures = _compute_failure_masks(docs, list(filters.values()), part)
    return failures.select(
        "doc_id", "part", "documents", concat_ws("", *letters).alias("failed")
    )


def _filter_names(
    filters: Mapping[str, FailurePredicate], copy_filter: str
) -> list[str]:
    names = [*filters, copy_filter]
    if (
        len(names) > MAX_FILTERS
        or len(set(names)) < len(names)
        or set(map(len, names)) != {1}
    ):
        raise ValueError(
            f"Name at most {MAX_FILTERS} filters by different letters, not {names}"
        )
    return names


def _scale_count(factor: int, count: Column) -> Column:
    return factor * count.cast("bigint")


def _compute_failure_masks(
    docs: DataFrame, filters: Sequence[FailurePredicate], part: str
) -> DataFrame:
    """Return ``doc_id, part, documents, failed``. The duplicate bit follows the ``filters`` bits."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        null_to_empty(col(part).cast("string")).alias("part"),
        null_to_empty("text").alias("text"),
    ).withColumn("hash", xxhash64("text"))
    conditions = (predicate(col("text"), col("words")) for predicate in filters)
    bits = (
        when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )
    key_cols = ["doc_id", "part", "hash"]
    tokenized = texts.withColumn("words", text_tokens("text"))
    masks = store(tokenized.select(*key_cols, sum(bits, lit(0)).alias("failed")))

    duplicates = _find_later_duplicates(texts, masks).select(
        *key_cols, lit(1 << len(filters)), lit(0)
    )
    all_masks = masks.withColumn("documents", lit(1)).union(duplicates)
    return all_masks.groupBy(*key_cols).agg(
        F.sum("documents").alias("documents"), bit_or("failed").alias("failed")
    )


def _find_later_duplicates(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` whose text also appears under a smaller id.

    Comparing with the minimum id is enough, so the right side of the join is aggregated to one row
    per text. Large duplicate groups are salted, and that row is replicated to every salt.
    """
    hash_counts = store(hashes.groupBy("hash").count().filter("count > 1"))
    candidates, _ = BloomFilter(hash_counts.select("hash")).screen(texts, col("hash"))

    # Fewer than MAX_HOT_KEYS groups can be large enough to need more than one salt.
    rows_per_salt = hash_counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS
    num_salts = ceil(col("count") / greatest(rows_per_salt, lit(_MIN_ROWS_PER_SALT)))
    hot_keys = broadcast(
        hash_counts.select("hash", num_salts.alias("salts")).filter("salts > 1")
    )
    candidates = store(candidates.join(hot_keys, "hash", "left").fillna({"salts": 1}))

    min_ids = (
        candidates.groupBy("hash", "text", "salts")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", expr("explode(sequence(0, salts - 1))"))
    )
    salted = candidates.withColumn("salt", expr("pmod(xxhash64(doc_id), salts)"))
    is_duplicate = expr(
        """later.hash = first.hash AND later.salt = first.salt AND later.text = first.text
        AND first.doc_id < later.doc_id"""
    )
    return salted.alias("later").join(
        min_ids.alias("first").hint("merge"), is_duplicate, "left_semi"
    )


def _count_by_failure_mask(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``failed`` bitmask."""
    doc_labels = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    )
    # Pre-aggregate so that duplicate or null ids cannot skew the join with the labels.
    per_id = failures.groupBy("doc_id", "part", "failed").agg(
        F.sum("documents").alias("documents")
    )
    return (
        per_id.join(doc_labels, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("documents"),
            _total("documents", "is_good").alias("good"),
            _total("documents", "is_toxic").alias("toxic"),
        )
    )


def _simulate_filter_orders(mask_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build the :func:`audit_filters` report, whose size is independent of the corpus size."""
    orders = split(lit(" ".join(map("".join, permutations(names)))), " ")
    positions = [instr("filter_order", name) for name in names]

    def build_mask(is_set: Callable[[Column], Column]) -> Column:
        return sum(
            is_set(pos).cast("int") * (1 << i) for i, pos in enumerate(positions)
        )

    step = col("step")
    steps = (
        mask_counts.withColumn("filter_order", explode(orders))
        .withColumn("step", explode(sequence(lit(1), lit(len(names)))))
        .withColumn("own", build_mask(lambda pos: pos == step))
        .withColumn("fails", expr("failed & own != 0"))
        .withColumn(
            "gone", build_mask(lambda pos: pos < step).bitwiseAND(col("failed")) != 0
        )
    )
    # If a document fails k filters, each of them is the first to remove it in 1/k of all orders.
    shapley_sql = f"documents * ({factorial(len(names))} DIV bit_count(failed))"
    return steps.groupBy("part", "filter_order", "step").agg(
        _total("documents", "NOT (fails OR gone)").alias("kept"),
        _total("documents", "fails AND NOT gone").alias("removed"),
        _total("documents", "fails AND gone").alias("redundant"),
        _total("documents", "failed = own").alias("unique_fails"),
        _total("good", "fails AND NOT gone").alias("good_lost"),
        _total("toxic", "fails AND NOT gone").alias("toxic_lost"),
        _total(shapley_sql, "fails").alias("shapley"),
    )


def _total(value: str, condition: str) -> Column:
    return expr(f"sum(IF({condition}, {value}, 0))")
