"""Convert user event histories into pairs and entries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, when

from pairstats.functions.times import epoch_micros, to_micros
from pairstats.operators.ordering import (
    concat_chunks,
    render_ordered_chunks,
    with_previous,
)
from pairstats.operators.skew import join_skew_aware
from pairstats.workspace import store

EVENT_SCHEMA = "user_id bigint, ts timestamp_ntz, event_id bigint, event_type string"
EVENT_ORDER = ["ts", "event_id", "event_type"]
SESSION_GAP = timedelta(hours=6)


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Select the :data:`EVENT_SCHEMA` columns and drop events missing a user, timestamp or type."""
    return events.select("user_id", *EVENT_ORDER).dropna(
        subset=["user_id", "ts", "event_type"]
    )


def event_bigrams(events: DataFrame) -> DataFrame:
    """Deduplicate events and pair each user's consecutive event types as ``source, target``."""
    deduplicated = filter_complete_events(events).distinct()
    lagged = with_previous(deduplicated, ["user_id"], EVENT_ORDER, "event_type")
    return lagged.selectExpr("previous AS source", "event_type AS target").dropna()


def with_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize complete events by adding ``session_end``, in epoch microseconds.

    Inactivity longer than ``gap`` ends a user's session. Events are grouped into time buckets of
    that length, so a bucket never spans two sessions and the window functions process one row
    per bucket, however many events the user has.
    """
    bucketed = events.withColumn("_at", epoch_micros("ts"))
    bucketed = bucketed.withColumn(
        "_period", expr(f"_at - pmod(_at, {to_micros(gap)})")
    )
    bucket_stats = bucketed.groupBy("user_id", "_period").agg(
        F.min("_at").alias("_first"),
        F.max("_at").alias("_last"),
        count("*").alias("_events"),
    )
    desc_window = Window.partitionBy("user_id").orderBy(desc("_period"))
    session_continues = lag("_first").over(desc_window) - col("_last") <= to_micros(gap)
    boundaries = bucket_stats.withColumn(
        "_end", when(session_continues, None).otherwise(col("_last"))
    )
    session_end = F.min("_end").over(desc_window).alias("session_end")
    sessions = store(boundaries.select("user_id", "_period", "_events", session_end))
    sessionized = join_skew_aware(bucketed, sessions, ["user_id", "_period"], "_events")
    return sessionized.select(*events.columns, "session_end")


def build_session_entries(sessionized: DataFrame) -> DataFrame:
    """Build one entry per session from the output of :func:`with_sessions`.

    Returns ``user_id, started_at, ended_at, child_count, children``, where ``children`` holds the
    types of the distinct events, in order and separated by spaces.
    """
    session_keys = ["user_id", "session_end"]
    chunks = render_ordered_chunks(sessionized, session_keys, EVENT_ORDER, "event_type")
    return concat_chunks(chunks, session_keys).selectExpr(
        "user_id",
        "first AS started_at",
        "last AS ended_at",
        "item_count AS child_count",
        "text AS children",
    )
