"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pairstats.cli import main
from pairstats.operators.calls import CALL_SCHEMA
from pairstats.operators.events import EVENT_SCHEMA
from pairstats.plans import streams_sql as sql
from pairstats.sources import batch_table
from pairstats.sources.folders import Folder
from pairstats.sources.tables import load_table
from pairstats.streaming.battles import KingRankingStream
from pairstats.streaming.calls import (
    CallNeighborStream,
    HourlyFrequencyStream,
    NewPairStream,
)
from pairstats.streaming.events import SessionStream
from pairstats.streaming.lines import CollocationStream, CooccurrenceStream
from pairstats.streaming.replay import deliver, split_into_batches
from tests.support.frames import assert_same_rows, rows, run_sql

NOON = datetime(2025, 3, 3, 12)
# Per job: (input table, arrival time column, last table committed, SQL for the expected result).
STREAM_CASES = {
    CollocationStream: (
        "pair_lines",
        "landed_at",
        "ranking",
        sql.STREAM_COLLOCATIONS_G2,
    ),
    CooccurrenceStream: ("entry_lines", "landed_at", "lists", sql.STREAM_COOCCURRENCE),
    HourlyFrequencyStream: (
        "service_calls",
        "received_at",
        "counts",
        sql.STREAM_HOURLY_FREQUENCY,
    ),
    CallNeighborStream: (
        "service_calls",
        "received_at",
        "counts",
        sql.STREAM_CALL_NEIGHBORS,
    ),
    NewPairStream: (
        "service_calls",
        "received_at",
        "announcements",
        sql.STREAM_NEW_PAIRS,
    ),
    SessionStream: ("events", "ts", "sessions", sql.STREAM_EVENT_ENTRIES),
    KingRankingStream: (
        "battle_csv_lines",
        "landed_at",
        "counts",
        sql.STREAM_KING_RANKINGS,
    ),
}


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs whose only state comes from the test's folders."""
    return lambda job_cls, **options: job_cls(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", **options
    )


@pytest.fixture
def feed(spark, new_job):
    """Return a helper that writes input rows, runs a new job on them and returns the job."""

    def run(job_cls, records, schema):
        job = new_job(job_cls)
        deliver(job, spark.createDataFrame(records, schema))
        job.catch_up()
        return job

    return run


@pytest.mark.parametrize("kind", STREAM_CASES)
def test_job_recovers_from_crash_before_or_after_final_commit(
    spark, odd_dir, new_job, monkeypatch, kind
):
    table, arrival_col, last_table, statement = STREAM_CASES[kind]
    battles = load_table(spark, odd_dir, "battles")
    options = {"battles": battles} if kind is KingRankingStream else {}
    monkeypatch.setattr(batch_table, "FOLDERS_BEFORE_FOLDING", 1)
    original_touch = Folder.touch

    def crash_before_commit(folder, name):
        if folder.uri().endswith(f"/{last_table}/_commits"):
            raise OSError("stopped")
        original_touch(folder, name)

    def crash_after_commit(folder, name):
        original_touch(folder, name)
        crash_before_commit(folder, name)

    batches = split_into_batches(load_table(spark, odd_dir, table), arrival_col, 2)
    for batch, crash in zip(
        batches, (crash_after_commit, crash_before_commit), strict=True
    ):
        job = new_job(kind, **options)
        deliver(job, batch)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", crash)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job.catch_up()

    new_job(kind, **options).catch_up()
    _, expected = run_sql(odd_dir, statement)
    assert_same_rows(rows(new_job(kind, **options).result()), expected)


def test_publishes_ranking_per_batch_and_quarantines_malformed_lines(new_job, tmp_path):
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for name in ("one.txt", "two.txt"):
        (landing_dir / name).write_text("a b\na b\nc d\nalone\n")
    main(
        [
            "stream",
            "collocations",
            "--files-per-batch=1",
            str(landing_dir),
            f"{tmp_path}/out",
        ]
    )
    job = new_job(CollocationStream)
    assert rows(job.ranking.read(before=1)) == [("a", "b", 2, 3.81908501)]
    assert sorted(rows(job.result())) == [
        ("a", "b", 4, 7.63817002),
        ("c", "d", 2, 7.63817002),
    ]
    quarantined = sorted(
        (name[-7:], line) for name, line in rows(job.quarantine.read())
    )
    assert quarantined == [("one.txt", "alone"), ("two.txt", "alone")]


def test_file_is_processed_regardless_of_modification_time(new_job, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "fresh.txt").write_text("p a b\n")
    new_job(CooccurrenceStream).catch_up()
    old_file = tmp_path / "in" / "old.txt"
    old_file.write_text("p a b\n")
    os.utime(old_file, (10**9, 10**9))
    job = new_job(CooccurrenceStream)
    job.catch_up()
    assert sorted(rows(job.result())) == [("a", "b", 2, 1), ("b", "a", 2, 1)]


def test_neighbor_can_enter_top_k_in_later_batch(feed):
    def get_hub_neighbors(job):
        ranked = job.result().filter("word = 'hub'").sort("rank")
        return "".join(row.neighbor for row in ranked.collect())

    first_batch = [(f"p hub {neighbor}",) for neighbor in "aaabbbcccdddeeezz"]
    assert (
        get_hub_neighbors(feed(CooccurrenceStream, first_batch, "line string"))
        == "abcde"
    )
    assert (
        get_hub_neighbors(feed(CooccurrenceStream, [("p z hub z",)], "line string"))
        == "zabcd"
    )


def test_hourly_counts_deduplicate_across_batches(feed):
    on_time = (1, 1, "a", "b", hours_after_noon(0), hours_after_noon(1))
    too_late = (2, 1, "a", "b", hours_after_noon(0), hours_after_noon(1.01))
    feed(HourlyFrequencyStream, [on_time, too_late], CALL_SCHEMA)
    early = (3, 1, "a", "c", hours_after_noon(0.9), hours_after_noon(0))
    no_event_time = (4, 1, "a", "b", None, hours_after_noon(2))
    job = feed(
        HourlyFrequencyStream, [on_time, too_late, early, no_event_time], CALL_SCHEMA
    )
    assert sorted(rows(job.result())) == [
        (NOON, "a", "b", 1, 0.5),
        (NOON, "a", "c", 1, 0.5),
    ]
    assert sorted(rows(job.set_aside.read())) == [too_late, no_event_time]


def test_late_call_retracts_previously_adjacent_pair(feed):
    def make_calls(target, hour, received_hour):
        return [
            (
                10 * hour + n,
                n,
                "p",
                target,
                hours_after_noon(hour),
                hours_after_noon(received_hour),
            )
            for n in (1, 2)
        ]

    first_batch = make_calls("a", 1, 1) + make_calls("c", 3, 3)
    job = feed(CallNeighborStream, first_batch, CALL_SCHEMA)
    assert sorted(rows(job.result())) == [("a", "c", 2), ("c", "a", 2)]
    job = feed(CallNeighborStream, first_batch + make_calls("b", 2, 900), CALL_SCHEMA)
    assert sorted(rows(job.result())) == [
        (*pair, 2) for pair in ("ab", "ba", "bc", "cb")
    ]


def test_sessions_merge_across_batches_without_duplicates(feed):
    feed(
        SessionStream,
        [
            (1, hours_after_noon(0), 1, "a"),
            (2, hours_after_noon(0), 2, "x"),
            (1, hours_after_noon(6), 5, "c"),
        ],
        EVENT_SCHEMA,
    )
    late_event = (2, hours_after_noon(1), 9, "y")
    second_batch = [
        (1, hours_after_noon(6), 5, "c"),
        (1, hours_after_noon(6), 4, "b"),
        (1, hours_after_noon(20), 6, "d"),
        late_event,
    ]
    job = feed(SessionStream, second_batch, EVENT_SCHEMA)
    user1_session = (1, hours_after_noon(0), hours_after_noon(6), 3, "a b c")
    user2_session = (2, hours_after_noon(0), hours_after_noon(1), 2, "x y")
    assert_same_rows(
        rows(job.result()),
        [
            user1_session,
            user2_session,
            (1, hours_after_noon(20), hours_after_noon(20), 1, "d"),
        ],
    )
    job = feed(
        SessionStream,
        [(1, hours_after_noon(10), 7, "e"), (1, hours_after_noon(14), 8, "f")],
        EVENT_SCHEMA,
    )
    assert_same_rows(
        rows(job.result()),
        [
            (1, hours_after_noon(0), hours_after_noon(20), 6, "a b c e f d"),
            user2_session,
        ],
    )


def test_call_is_counted_exactly_once_when_files_arrive_out_of_order(feed):
    old_call = (1, 1, "a", "b", hours_after_noon(0), hours_after_noon(0))
    new_call = (2, 1, "a", "b", hours_after_noon(216), hours_after_noon(216))
    for batch in ([new_call], [old_call], [old_call]):
        job = feed(HourlyFrequencyStream, batch, CALL_SCHEMA)
    assert sorted(rows(job.result(), "hour_start", "pair_count")) == [
        (hours_after_noon(0), 1),
        (hours_after_noon(216), 1),
    ]


def test_new_pairs_are_detected_without_reading_output_table(feed, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(batch_table.BatchTable, "read")
        feed(NewPairStream, [(5, 1, "a", "b", None, hours_after_noon(5))], CALL_SCHEMA)
        second_batch = [
            (number, 1, "a", target, None, hours_after_noon(number))
            for number, target in enumerate("bcc")
        ]
        job = feed(NewPairStream, second_batch, CALL_SCHEMA)
    assert sorted(rows(job.result())) == [
        ("a", "b", 5, hours_after_noon(5)),
        ("a", "c", 1, hours_after_noon(1)),
    ]
