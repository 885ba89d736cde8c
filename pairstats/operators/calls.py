"""Convert a log of service-to-service calls into pairs and entries.

The log has at-least-once delivery: rows with the same ``call_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from pairstats.functions.evaluation import explode_once
from pairstats.functions.tokens import is_token
from pairstats.operators.collocation import bigram_counts, valid_bigrams
from pairstats.operators.ordering import (
    concat_chunks,
    render_ordered_chunks,
    with_previous,
)

CALL_SCHEMA = (
    "call_id bigint, request_id bigint, source string, target string, "
    "called_at timestamp_ntz, received_at timestamp_ntz"
)
# A sequence is all the calls made by one caller within one request.
SEQUENCE_KEYS = ["request_id", "source"]
CALL_ORDER = ["called_at", "call_id"]


def count_call_pairs(calls: DataFrame) -> DataFrame:
    """Deduplicate valid calls and count them into ``source, target, pair_count``."""
    return bigram_counts(
        valid_bigrams(calls).select("call_id", "source", "target").distinct()
    )


def dependency_catalog(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Reconcile the ``parent, child`` dependencies in dated entries with those in the call log.

    Returns each dependency's ``entry_count`` and ``call_count``, a ``status`` of ``both``,
    ``entries_only`` or ``calls_only``, and its ``first_date``, ``last_date`` and ``active_days``.
    Entries without a parent and calls with a blank source or target are excluded. Calls without
    a timestamp are still counted.
    """
    entry_edges = entries.filter("parent != ''").select(
        "parent",
        explode_once("children").alias("child"),
        "log_date",
        lit(True).alias("listed"),
    )
    valid_calls = calls.filter("trim(source) != '' AND trim(target) != ''")
    call_edges = valid_calls.selectExpr(
        "call_id", "source", "target", "date(called_at)", "false"
    ).distinct()
    catalog = (
        entry_edges.union(call_edges.drop("call_id"))
        .groupBy("parent", "child")
        .agg(
            expr("count_if(listed) AS entry_count"),
            expr("count_if(NOT listed) AS call_count"),
            expr("min(log_date) AS first_date"),
            expr("max(log_date) AS last_date"),
            expr("count(DISTINCT log_date) AS active_days"),
        )
    )
    status_sql = """CASE WHEN call_count = 0 THEN 'entries_only' WHEN entry_count = 0 THEN 'calls_only'
        ELSE 'both' END AS status"""
    return catalog.selectExpr(*catalog.columns[:4], status_sql, *catalog.columns[4:])


def is_valid_entry_call() -> Column:
    """Check that a call has a request ID, a timestamp and names that are tokens. Never null."""
    has_sequence_fields = expr("request_id IS NOT NULL AND called_at IS NOT NULL")
    return has_sequence_fields & is_token("source") & is_token("target")


def build_call_entries(calls: DataFrame) -> DataFrame:
    """Render each sequence as an entry: ``request_id, parent, started_at, child_count, line``."""
    valid_calls = (
        calls.filter(is_valid_entry_call())
        .select(*SEQUENCE_KEYS, *CALL_ORDER, "target")
        .distinct()
    )
    chunks = render_ordered_chunks(valid_calls, SEQUENCE_KEYS, CALL_ORDER, "target")
    return concat_chunks(chunks, SEQUENCE_KEYS).selectExpr(
        "request_id",
        "source AS parent",
        "first AS started_at",
        "item_count AS child_count",
        "concat(source, ' ', text) AS line",
    )


def pair_consecutive_targets(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair the targets of consecutive calls in each sequence as ``word, neighbor``.

    The calls must already be deduplicated. A null target keeps its position but is never paired.
    """
    lagged = with_previous(calls, [*by, *SEQUENCE_KEYS], CALL_ORDER, "target")
    pairs = lagged.selectExpr(*by, "previous AS word", "target AS neighbor")
    return pairs.dropna(subset=["word", "neighbor"])
