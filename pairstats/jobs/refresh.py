"""Refresh a text job incrementally, reading only new input files.

Alongside its output lines, each run publishes the counts of all pairs and an inventory of the files
they came from. One commit marker covers all three, so counts and inventory stay consistent across
interruptions, restores and concurrent runs. The next run adds the new files to those counts.

The result matches a full run. A file's counts cannot be subtracted once it is gone, so everything
is recomputed if a processed file was modified or removed, or if the last run used different
counting settings, saved no counts or is corrupt. Changing thresholds or the scorer needs no recount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pairstats.jobs.collocations import require_scorer
from pairstats.operators import collocation, cooccurrence
from pairstats.operators.collocation import MIN_LLR, MIN_SUPPORT
from pairstats.operators.cooccurrence import MIN_COUNT, TOP, WINDOW
from pairstats.operators.tables import sum_deltas
from pairstats.sources.folders import escape_glob, require_no_overlap
from pairstats.sources.inventory import InputFiles
from pairstats.sources.outputs import VersionedOutput
from pairstats.sources.sinks import (
    append_lines,
    format_scored_pairs,
    format_scored_bigrams,
)
from pairstats.sources.text import OnMalformed, read_entries, read_pairs
from pairstats.workspace import Scratch, materialize, store

# The leading underscore hides this directory from readers of the output lines.
_STATE_DIR = "_counted"


class CountState(NamedTuple):
    """A file inventory and the counts computed from exactly those files."""

    files: DataFrame
    counts: DataFrame


def refresh_collocations(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    scorer: str,
    min_support: int = MIN_SUPPORT,
    min_llr: float = MIN_LLR,
    on_malformed: OnMalformed = "error",
) -> DataFrame:
    """Incremental version of :func:`pairstats.jobs.collocations.run_collocations`."""
    require_scorer(scorer)

    def count_pairs(lines: DataFrame) -> DataFrame:
        bigrams = read_pairs(lines, on_malformed=on_malformed)
        return collocation.bigram_counts(collocation.valid_bigrams(bigrams))

    counting = dict(job="collocations", on_malformed=on_malformed)
    scoring = dict(scorer=scorer, min_support=min_support, min_llr=min_llr)
    with _incremental_run(
        spark, input_path, output_path, count_pairs, counting, scoring
    ) as (counts, folder):
        if scorer == "freq":
            scored = collocation.relative_frequency(counts)
        else:
            scored = collocation.score_counts(counts, min_support, min_llr)
        ranking = materialize(scored.select("source", "target", "score"))
        append_lines(format_scored_bigrams(ranking), folder)
    return ranking


def refresh_cooccurrence(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    window: int = WINDOW,
    min_count: int = MIN_COUNT,
    top: int = TOP,
) -> DataFrame:
    """Incremental version of :func:`pairstats.jobs.cooccurrence.run_cooccurrence`."""

    def count_pairs(lines: DataFrame) -> DataFrame:
        return cooccurrence.upper_triangular_matrix(read_entries(lines), window)

    counting = dict(job="cooccurrence", window=window)
    scoring = dict(min_count=min_count, top=top)
    with _incremental_run(
        spark, input_path, output_path, count_pairs, counting, scoring
    ) as (upper_triangle, folder):
        frequent_pairs = cooccurrence.min_count(
            cooccurrence.symmetrize(upper_triangle), min_count
        )
        neighbors = materialize(
            cooccurrence.top_neighbors(frequent_pairs, top).drop("rank")
        )
        append_lines(format_scored_pairs(neighbors), folder)
    return neighbors


@contextmanager
def _incremental_run(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    count: Callable[[DataFrame], DataFrame],
    counting: Mapping[str, Any],
    scoring: Mapping[str, Any],
) -> Iterator[tuple[DataFrame, str]]:
    """Wrap :meth:`VersionedOutput.new_run`, yielding the full input's counts and the run folder.

    ``count`` aggregates lines into key columns and a last column that is additive across files.
    ``counting`` holds every setting it depends on, whereas ``scoring`` is only recorded as metadata.
    """
    require_no_overlap(spark, input_path, output_path)
    source = InputFiles(spark, input_path)
    output = VersionedOutput(spark, output_path)
    counting = {**counting, "incremental": True}
    with Scratch():
        files = store(source.inventory())
        previous_state = _load_reusable_state(spark, output, counting, files)
        new_files = (
            files
            if previous_state is None
            else store(files.subtract(previous_state.files))
        )
        metrics = new_files.selectExpr(
            "count(*) AS files_read", "nvl(sum(file_size), 0) AS bytes_read"
        )
        details = {
            **counting,
            **scoring,
            "input": input_path,
            **metrics.first().asDict(),
        }

        if previous_state is None:
            counts = count(source.lines(new_files))
        elif details["files_read"]:
            combined = previous_state.counts.unionByName(count(source.lines(new_files)))
            counts = sum_deltas(combined, combined.columns[-1])
        else:
            counts = previous_state.counts
        with output.new_run(details) as folder:
            for name, table in CountState(files, counts)._asdict().items():
                table.write.parquet(f"{folder}/{_STATE_DIR}/{name}")
            _require_unchanged(files, source)
            yield _read_count_state(spark, folder).counts, folder


def _load_reusable_state(
    spark: SparkSession,
    output: VersionedOutput,
    counting: Mapping[str, Any],
    files: DataFrame,
) -> CountState | None:
    """Return the last run's state if its settings match and all its files are in ``files``."""
    last_run = next(output.runs(), None)
    if last_run is None or not counting.items() <= last_run.details.items():
        return None
    try:
        state = _read_count_state(spark, output.folder_of(last_run))
    except OSError:
        return None
    return state if state.files.subtract(files).isEmpty() else None


def _read_count_state(spark: SparkSession, folder: str) -> CountState:
    state_path = escape_glob(f"{folder}/{_STATE_DIR}")
    return CountState(
        *(spark.read.parquet(f"{state_path}/{name}") for name in CountState._fields)
    )


def _require_unchanged(files: DataFrame, source: InputFiles) -> None:
    """Raise if a file changed mid-run, invalidating the counts. New files wait for the next run."""
    if changed_file := files.subtract(source.inventory()).first():
        raise OSError(
            f"{changed_file.file_name} changed while it was being counted. Run the job again."
        )
