"""Streaming jobs that incrementally update collocations and top neighbors from text files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, rank

from pairstats.operators.collocation import score_counts
from pairstats.operators.cooccurrence import (
    cooccurrence_matrix,
    min_count,
    top_neighbors,
)
from pairstats.operators.tables import sum_deltas
from pairstats.sources.batch_table import BatchTable, ChangeLog
from pairstats.sources.text import read_entries, read_pairs
from pairstats.streaming.base import StreamJob
from pairstats.workspace import materialize

_COUNTS_SCHEMA = "source string, target string, pair_count bigint"


class CollocationStream(StreamJob):
    """Publishes the G2 ranking of all ingested pair files after each micro-batch.

    Any new line changes the total count and therefore every score. The job stores the counts of
    all pairs in a table, merges each batch into it, and recomputes all scores.
    """

    @cached_property
    def counts(self) -> BatchTable:
        return self.table("counts", _COUNTS_SCHEMA)

    @cached_property
    def ranking(self) -> BatchTable:
        return self.table("ranking", f"{_COUNTS_SCHEMA}, score double")

    @cached_property
    def quarantine(self) -> BatchTable:
        return self.table("quarantine", "file_name string, line string")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = read_pairs(batch, on_malformed="flag")
        self.quarantine.append(batch_id, parsed.filter("malformed"))
        deltas = parsed.filter("NOT malformed").selectExpr(
            "source", "target", "1L AS pair_count"
        )
        merged = sum_deltas(
            self.counts.read(before=batch_id).union(deltas), "pair_count"
        )
        self.counts.replace(batch_id, merged)
        self.ranking.replace(batch_id, score_counts(self.counts.read()))

    def result(self) -> DataFrame:
        return self.ranking.read()


class CooccurrenceStream(StreamJob):
    """Maintains each word's top neighbors across all ingested entry files.

    Spark's state store holds every pair count and emits the pairs updated by each batch. Counts
    only increase, so a word's new top neighbors are a subset of its previous list and its updated
    pairs. Each batch upserts lists only for updated words, replacing the previous list in full.
    """

    @cached_property
    def lists(self) -> ChangeLog:
        schema = "word string, neighbor string, score bigint, rank int, batch_id bigint"
        return ChangeLog(self.table("lists", schema), _get_latest_neighbor_lists)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return min_count(cooccurrence_matrix(read_entries(stream_df)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updated_pairs = materialize(batch)
        updated_words = updated_pairs.select("word").distinct()
        old_lists = self.lists.read(before=batch_id).join(updated_words, "word", "semi")
        candidates = old_lists.select(updated_pairs.columns).union(updated_pairs)
        scores = candidates.groupBy("word", "neighbor").agg(
            F.max("score").alias("score")
        )
        new_lists = top_neighbors(scores).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self.lists.add(batch_id, new_lists)

    def result(self) -> DataFrame:
        return self.lists.read().drop("batch_id")


def _get_latest_neighbor_lists(versions: DataFrame) -> DataFrame:
    version_rank = rank().over(Window.partitionBy("word").orderBy(desc("batch_id")))
    return versions.withColumn("age", version_rank).filter("age = 1").drop("age")
