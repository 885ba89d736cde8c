"""Streaming jobs over the live call log, whose files arrive in ``received_at`` order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, expr, lit, struct

from pairstats.functions.times import hour_start
from pairstats.operators.calls import (
    CALL_ORDER,
    CALL_SCHEMA,
    SEQUENCE_KEYS,
    pair_consecutive_targets,
)
from pairstats.operators.collocation import (
    bigram_counts,
    relative_frequency,
    valid_bigrams,
)
from pairstats.operators.cooccurrence import canonicalize_pairs, min_count, symmetrize
from pairstats.operators.tables import sum_deltas
from pairstats.sources.batch_table import PART, BatchTable, ChangeLog
from pairstats.streaming.base import StreamJob
from pairstats.workspace import materialize, materialize_with_metrics

# Calls are grouped into request ID ranges of this size, assigned round-robin to the partitions.
REQUESTS_PER_PARTITION = 2**20
_NUM_REQUEST_PARTITIONS = 4096


class HourlyFrequencyStream(StreamJob):
    """Counts valid call pairs per clock hour of ``called_at``.

    Calls with a null ``called_at``, or received over an hour late, go to the ``set_aside`` table.
    Duplicates of a call have the same ``received_at``, so seen IDs are partitioned by that date and
    each micro-batch deduplicates against only the dates it contains. Files may arrive in any order.
    """

    input_schema = CALL_SCHEMA

    @cached_property
    def counts(self) -> ChangeLog:
        schema = (
            "hour_start timestamp_ntz, source string, target string, pair_count bigint"
        )
        return ChangeLog(
            self.table("counts", schema), lambda df: sum_deltas(df, "pair_count")
        )

    @cached_property
    def set_aside(self) -> BatchTable:
        return self.table("set_aside", CALL_SCHEMA)

    @cached_property
    def seen(self) -> ChangeLog:
        return ChangeLog(self.table("seen", f"call_id bigint, {PART} int"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_bigrams(stream_df).withColumn(
            PART, expr("unix_date(date(received_at))")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = materialize_with_metrics(
            batch_df.distinct(), days=collect_set(PART)
        )
        seen_df = self.seen.read(before=batch_id).filter(
            col(PART).isin(metrics["days"])
        )
        new_calls_df = materialize(incoming_df.join(seen_df, "call_id", "anti"))
        self.seen.add(batch_id, new_calls_df)
        is_on_time = expr("coalesce(received_at <= called_at + INTERVAL 1 HOUR, false)")
        self.set_aside.append(batch_id, new_calls_df.filter(~is_on_time))
        on_time_df = new_calls_df.filter(is_on_time).withColumn(
            "hour_start", hour_start("called_at")
        )
        self.counts.add(batch_id, bigram_counts(on_time_df, ["hour_start"]))

    def result(self) -> DataFrame:
        frequencies_df = relative_frequency(self.counts.read(), ["hour_start"])
        return frequencies_df.withColumnRenamed("score", "frequency")


class CallNeighborStream(StreamJob):
    """Counts pairs of services that are called consecutively within a sequence.

    Calls can arrive arbitrarily late, so all of them are retained, partitioned by request ID. Each
    micro-batch reads only the affected partitions, retracts the previous pairs of its sequences and
    adds the updated ones. Other sequences are not recomputed.
    """

    input_schema = CALL_SCHEMA

    @cached_property
    def calls(self) -> ChangeLog:
        schema = (
            "request_id bigint, source string, called_at timestamp_ntz, call_id bigint"
        )
        return ChangeLog(self.table("calls", f"{schema}, target string, {PART} bigint"))

    @cached_property
    def counts(self) -> ChangeLog:
        table = self.table("counts", "word string, neighbor string, score bigint")
        return ChangeLog(table, lambda df: sum_deltas(df, "score"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=[*SEQUENCE_KEYS, "called_at"])
        partition_expr = f"pmod(request_id DIV {REQUESTS_PER_PARTITION}, {_NUM_REQUEST_PARTITIONS}) AS {PART}"
        return valid_df.selectExpr(
            *SEQUENCE_KEYS, *CALL_ORDER, "target", partition_expr
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sequences_df, metrics = materialize_with_metrics(
            batch_df.select(*SEQUENCE_KEYS, PART).distinct(), parts=collect_set(PART)
        )
        history_df = self.calls.read(before=batch_id).filter(
            col(PART).isin(metrics["parts"])
        )
        existing_calls_df = materialize(
            history_df.join(sequences_df, SEQUENCE_KEYS, "semi")
        )
        new_calls_df = materialize(
            batch_df.distinct().join(existing_calls_df, "call_id", "anti")
        )
        self.calls.add(batch_id, new_calls_df)

        before_df = existing_calls_df.withColumn("score", lit(-1))
        after_df = existing_calls_df.unionByName(new_calls_df).withColumn(
            "score", lit(1)
        )
        pairs_df = pair_consecutive_targets(before_df.union(after_df), by=["score"])
        self.counts.add(batch_id, sum_deltas(canonicalize_pairs(pairs_df), "score"))

    def result(self) -> DataFrame:
        return min_count(symmetrize(self.counts.read()))


class NewPairStream(StreamJob):
    """Emits each valid service pair once, along with the first call in which it appeared.

    Spark's state store retains every pair indefinitely, so a micro-batch looks up only its own keys.
    """

    input_schema = CALL_SCHEMA

    @cached_property
    def announcements(self) -> BatchTable:
        schema = (
            "source string, target string, call_id bigint, received_at timestamp_ntz"
        )
        return self.table("announcements", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
        timestamped_df = valid_bigrams(stream_df).withColumn(
            "batch_time", current_timestamp()
        )
        pairs_df = timestamped_df.groupBy("source", "target").agg(
            F.min(struct("received_at", "call_id")).alias("first"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return pairs_df.filter("is_new").select("source", "target", "first.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even if the table already has this batch: evaluating it commits the state store.
        self.announcements.append(batch_id, materialize(batch_df))

    def result(self) -> DataFrame:
        return self.announcements.read()
