"""Rank the bigrams in text files, in a full run or incrementally by batch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairstats.functions.times import timestamp, week_start
from pairstats.operators import collocation
from pairstats.operators.collocation import MIN_LLR, MIN_SUPPORT
from pairstats.operators.skew import join_skew_aware
from pairstats.sources.batch_table import BatchTable
from pairstats.sources.folders import require_empty, require_no_overlap
from pairstats.sources.sinks import write_scored_bigrams
from pairstats.sources.tables import write_table
from pairstats.sources.text import OnMalformed, read_pairs, read_text_lines
from pairstats.workspace import materialize, store

SCORERS = ("g_2", "freq")


def require_scorer(scorer: str) -> None:
    """Raise ``ValueError`` if ``scorer`` is not in ``SCORERS``."""
    if scorer not in SCORERS:
        raise ValueError(f"scorer must be one of {SCORERS}, not {scorer!r}")


def run_collocations(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    scorer: str,
    min_support: int = MIN_SUPPORT,
    min_llr: float = MIN_LLR,
    on_malformed: OnMalformed = "error",
    plain: bool = False,
) -> DataFrame:
    """Rank the pair lines in files, folders or globs, and publish the result to ``output_path``.

    ``scorer`` is ``"g_2"``, or ``"freq"``, which ignores both thresholds. A failed or interrupted
    run leaves the previous result in place and is safe to retry. With ``plain``, files are written
    directly to a new or empty folder. Returns the ``source, target, score`` rows written.
    """
    require_scorer(scorer)
    require_no_overlap(spark, input_path, output_path)
    if plain:
        require_empty(spark, output_path)
    bigrams = read_pairs(read_text_lines(spark, input_path), on_malformed=on_malformed)
    details = dict(
        job="collocations", input=input_path, scorer=scorer, on_malformed=on_malformed
    )
    if scorer == "freq":
        ranking = materialize(collocation.collocations_freq(bigrams))
    else:
        ranking = materialize(
            collocation.collocations_g2(bigrams, min_support, min_llr)
        )
        details.update(min_support=min_support, min_llr=min_llr)
    write_scored_bigrams(ranking, output_path, details=details, plain=plain)
    return ranking


class PairCountStore:
    """Cumulative counts and date ranges per pair, persisted to avoid rereading processed files."""

    _SCHEMA = "source string, target string, pair_count bigint, first_date date, last_date date"
    _FILE_COLUMNS = ("landed_at", "log_date", "feed", "file_name")

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = BatchTable(spark, path, self._SCHEMA)

    @property
    def batches(self) -> list[str]:
        """The names of the batches that have been merged."""
        return [commit.label for commit in self._table.commits]

    def merge(self, batch_name: str, lines: DataFrame) -> None:
        """Merge the ``log_date, line`` rows of a named batch, unless it has already been merged.

        Malformed lines are skipped. An interrupted merge leaves the store unchanged.
        """
        if batch_name in self.batches:
            return
        new_pairs = read_pairs(lines, on_malformed="drop").selectExpr(
            "source",
            "target",
            "1L AS pair_count",
            "log_date AS first_date",
            "log_date AS last_date",
        )
        merged = (
            self._table.read()
            .unionByName(new_pairs)
            .groupBy("source", "target")
            .agg(
                F.sum("pair_count").alias("pair_count"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )
        self._table.replace(self._table.next_batch_id, merged, label=batch_name)

    def merge_weeks(self, lines: DataFrame) -> None:
        """Merge unprocessed files, in one batch per week of ``landed_at``.

        A file is identified by ``landed_at``, ``log_date`` and, if present, ``feed`` and
        ``file_name``. Each batch writes a file manifest, so a week can be resubmitted as more of
        its files arrive.
        """
        file_key = [name for name in self._FILE_COLUMNS if name in lines.columns]
        files = lines.groupBy(*file_key).count()
        manifest_paths = [
            self._record(name) for name in self.batches if name.startswith("files-")
        ]
        if manifest_paths:
            merged_files = lines.sparkSession.read.schema(files.schema).parquet(
                *manifest_paths
            )
            files = files.join(merged_files, file_key, "anti")
        files = store(files)
        for (monday,) in sorted(
            files.select(week_start("landed_at")).distinct().collect()
        ):
            start = timestamp(monday)
            end = timestamp(monday + timedelta(days=7))
            in_week = (col("landed_at") >= start) & (col("landed_at") < end)
            # The manifest takes effect only once the batch with the same name is committed.
            batch_name = f"files-week-{monday}-{uuid.uuid4().hex}"
            manifest = write_table(files.filter(in_week), self._record(batch_name))
            self.merge(
                batch_name,
                join_skew_aware(lines.filter(in_week), manifest, file_key, "count"),
            )

    def _record(self, batch_name: str) -> str:
        return f"{self._path}/merged/{batch_name}"

    def collocations(
        self, min_support: int = MIN_SUPPORT, min_llr: float = MIN_LLR
    ) -> DataFrame:
        """Return the stored pairs that pass both thresholds, with their G2 ``score``."""
        counts = self._table.read()
        scored = collocation.score_counts(counts, min_support, min_llr)
        return scored.select(*counts.columns, "score")
