"""Sessionize a live event log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pairstats.operators.events import (
    EVENT_SCHEMA,
    SESSION_GAP,
    filter_complete_events,
    build_session_entries,
    with_sessions,
)
from pairstats.operators.skew import join_skew_aware
from pairstats.operators.tables import sum_deltas
from pairstats.sources.batch_table import PART, ChangeLog
from pairstats.streaming.base import StreamJob
from pairstats.workspace import materialize, store


class SessionStream(StreamJob):
    """Maintains each user's sessions, regardless of the order in which events arrive.

    Events and sessions are partitioned by day. Each micro-batch retracts and recomputes a user's
    sessions, starting from the earliest one its events can affect. Late events therefore extend or
    merge old sessions, while on-time events require reading only recent partitions.
    """

    input_schema = EVENT_SCHEMA
    gap = SESSION_GAP

    @cached_property
    def events(self) -> ChangeLog:
        return ChangeLog(self.table("events", f"{EVENT_SCHEMA}, {PART} int"))

    @cached_property
    def sessions(self) -> ChangeLog:
        time_fields = "started_at timestamp_ntz, ended_at timestamp_ntz"
        schema = f"user_id bigint, {time_fields}, child_count bigint, children string"
        table = self.table("sessions", f"{schema}, change bigint, {PART} int")
        return ChangeLog(table, lambda df: sum_deltas(df, "change"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _add_day_partition(filter_complete_events(stream_df), "ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        cutoffs_df = incoming_df.groupBy("user_id").agg(
            (F.min("ts") - lit(self.gap)).alias("since")
        )
        affected_sessions_df = materialize(
            _filter_since(self.sessions.read(before=batch_id), "ended_at", cutoffs_df)
        )
        start_times_df = affected_sessions_df.groupBy("user_id").agg(
            F.min("started_at").alias("since")
        )
        history_df = _filter_since(
            self.events.read(before=batch_id), "ts", start_times_df
        )

        sessionized_df = materialize(
            with_sessions(history_df.unionByName(incoming_df), self.gap)
        )
        updated_sessions_df = _add_day_partition(
            build_session_entries(sessionized_df), "ended_at"
        )
        retractions_df = affected_sessions_df.withColumn("change", -col("change"))
        deltas_df = retractions_df.unionByName(
            updated_sessions_df.withColumn("change", lit(1))
        )
        self.events.add(batch_id, incoming_df)
        self.sessions.add(batch_id, sum_deltas(deltas_df, "change"))

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions that later events may extend."""
        return self.sessions.read().drop("change", PART)


def _add_day_partition(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn(PART, expr(f"unix_date(date({timestamp_col}))"))


def _filter_since(
    df: DataFrame, timestamp_col: str, cutoffs_df: DataFrame
) -> DataFrame:
    """Keep rows of users in ``cutoffs_df`` where ``timestamp_col`` is at or after their ``since``."""
    cutoffs_df = store(cutoffs_df)
    min_day = _add_day_partition(cutoffs_df, "since").agg(F.min(PART)).first()[0]
    pruned_df = df.filter(col(PART) >= lit(min_day))
    return (
        join_skew_aware(pruned_df, cutoffs_df, ["user_id"])
        .filter(f"{timestamp_col} >= since")
        .drop("since")
    )
