"""Streaming jobs that backfill from an archived table and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.sources.tables import load_table
from pairstats.streaming.battles import KingRankingStream
from pairstats.streaming.calls import (
    CallNeighborStream,
    HourlyFrequencyStream,
    NewPairStream,
)
from pairstats.streaming.events import SessionStream
from pairstats.streaming.lines import CollocationStream, CooccurrenceStream
from pairstats.streaming.replay import replay


def stream_collocations_g2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the G2 ranking as pair files arrive."""
    lines = load_table(spark, data_dir, "pair_lines")
    return replay(CollocationStream, lines, "landed_at").result()


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each word's top neighbors as entry files arrive."""
    lines = load_table(spark, data_dir, "entry_lines")
    return replay(CooccurrenceStream, lines, "landed_at").result()


def stream_hourly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call pairs per hour, deduplicating redelivered calls and excluding late ones."""
    calls = load_table(spark, data_dir, "service_calls")
    return replay(HourlyFrequencyStream, calls, "received_at").result()


def stream_call_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of consecutively called services, handling calls that arrive out of order."""
    calls = load_table(spark, data_dir, "service_calls")
    return replay(CallNeighborStream, calls, "received_at").result()


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each dependency between two services the first time it appears in the call log."""
    calls = load_table(spark, data_dir, "service_calls")
    return replay(NewPairStream, calls, "received_at").result()


def stream_event_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event log into one entry per session, holding the user and event types."""
    return replay(SessionStream, load_table(spark, data_dir, "events"), "ts").result()


def stream_king_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update attacker and defender counts as battles are upserted from CSV exports."""
    lines = load_table(spark, data_dir, "battle_csv_lines")
    battles = load_table(spark, data_dir, "battles")
    return replay(KingRankingStream, lines, "landed_at", battles=battles).result()
