"""Tests for the job entry points: outputs, idempotent reruns and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error

from pairstats.cli import main
from pairstats.jobs import loading
from pairstats.jobs.battle_exports import (
    load_exports,
    merge_exports,
    get_merged_battles_table,
    get_rejected_exports_table,
)
from pairstats.jobs.collocations import PairCountStore, run_collocations
from pairstats.jobs.cooccurrence import (
    read_published_neighbors,
    run_cooccurrence,
    run_rolling_cooccurrence,
)
from pairstats.jobs.input_audit import audit_archive
from pairstats.plans import files
from pairstats.sources.outputs import VersionedOutput
from pairstats.sources.sinks import write_lines
from pairstats.sources.tables import load_table, read_table, write_table
from pairstats.sources.text import read_scored_pairs
from tests.support.frames import assert_same_rows, make_lines_df, rows, read_saved_lines

DATED_LINE_SCHEMA = "log_date date, line string"


def run(*args):
    main([str(arg) for arg in args])


def with_failing_column(df, column):
    """Return ``df`` with ``column`` replaced by an expression that raises when evaluated."""
    return df.withColumn(
        column, coalesce(raise_error("stopped").cast("string"), column)
    )


@pytest.fixture
def pairs(tmp_path):
    path = tmp_path / "pairs.txt"
    path.write_text("red fox\nred fox and more\nblue jay\nred hen")
    return path


def test_collocations_command_writes_scored_pairs(spark, pairs, tmp_path):
    run("collocations", "--algo", "g_2", "-s", 1, "-ml", 1.5, pairs, tmp_path / "g_2")
    assert read_saved_lines(tmp_path / "g_2") == [
        "blue,jay,4.49868116",
        "red,fox,1.72609243",
    ]
    run("collocations", "--algo", "freq", "-s", 99, "-ml", 99, pairs, tmp_path / "freq")
    assert read_saved_lines(tmp_path / "freq") == [
        "red,fox,0.5",
        "blue,jay,0.25",
        "red,hen,0.25",
    ]


def test_non_empty_plain_output_is_rejected_and_left_unchanged(spark, pairs, tmp_path):
    output = tmp_path / "out"
    output.mkdir()
    (output / "part-00000").write_text("old,result,1.0\n")
    writers = [
        lambda: run("collocations", "--algo", "freq", "--plain", pairs, output),
        lambda: run("cooccurrence", "--plain", pairs, output),
        lambda: write_lines(make_lines_df(spark, "new"), str(output)),
        lambda: write_table(spark.range(1), str(output)),
        lambda: write_table(spark.range(1), str(output / "part-00000")),
    ]
    for write in writers:
        with pytest.raises(FileExistsError, match="not empty"):
            write()
    assert [path.read_text() for path in output.iterdir()] == ["old,result,1.0\n"]


def test_malformed_line_fails_job_before_writing_output(spark, pairs, tmp_path):
    output = tmp_path / "out"
    pairs.write_text("a b\nalone\n")
    with pytest.raises(Exception, match="Malformed line: 'alone'"):
        run("collocations", "--algo", "freq", pairs, output)
    assert not output.exists()
    run("collocations", "--algo", "freq", "--skip-malformed", pairs, output)
    assert read_saved_lines(output) == ["a,b,1.0"]


@pytest.mark.parametrize("scorer", [None, "", "G2"])
def test_rejects_unknown_scorer(spark, pairs, tmp_path, scorer):
    with pytest.raises(ValueError, match="scorer"):
        run_collocations(spark, str(pairs), str(tmp_path / "out"), scorer)


def test_rejects_output_path_overlapping_input(spark, pairs, tmp_path):
    overlapping_paths = [
        (pairs, tmp_path),
        (tmp_path / "*", tmp_path),
        (tmp_path, tmp_path / "out"),
    ]
    for source, target in overlapping_paths:
        with pytest.raises(ValueError, match="overlaps"):
            run_cooccurrence(spark, str(source), str(target))
    assert pairs.exists()


@pytest.mark.parametrize(
    "source", ["03-*", "03-0[12]/*.txt", "{x/y,03-01}", "x,{logs}/03-01"]
)
def test_rejects_output_path_overlapping_input_glob_or_list(spark, tmp_path, source):
    (tmp_path / "03-01").mkdir()
    (tmp_path / "03-01" / "pairs.txt").write_text("a b\n")
    paths = f"{tmp_path}/{source}".replace("{logs}", str(tmp_path))
    with pytest.raises(ValueError, match="overlaps"):
        run("collocations", "--algo", "freq", paths, tmp_path / "03-01")
    assert (tmp_path / "03-01" / "pairs.txt").exists()


def test_reads_multiple_input_paths_and_requires_each_to_match(spark, pairs, tmp_path):
    (tmp_path / "more.txt").write_text("red fox\n")
    run(
        "collocations",
        "--algo",
        "freq",
        f"{pairs},{tmp_path}/{{more,x}}.*",
        tmp_path / "out",
    )
    assert read_saved_lines(tmp_path / "out")[0] == "red,fox,0.6"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_cooccurrence(
            spark, [str(pairs), f"{tmp_path}/missing*"], str(tmp_path / "other")
        )


def test_audit_detects_duplicate_files(spark, tmp_path):
    contents = {
        "late": "a b|x|a b",
        "a, first": "x|a b|a b",
        "fewer": "a b|x|x",
        "z": "a b|a b|x",
    }
    archive = [
        (
            "feed",
            date(2025, 3, 3),
            name,
            datetime(2025, 3, 5 if name == "late" else 4),
            line,
        )
        for name, text in contents.items()
        for line in [*text.split("|"), "\ufeff", ""]
    ]
    schema = "feed string, log_date date, file_name string, landed_at timestamp_ntz, line string"
    lines = spark.createDataFrame(archive, schema).withColumn(
        "line_id", F.hash("file_name")
    )
    assert sorted(
        rows(audit_archive(lines, str(tmp_path)).drop("feed", "log_date"))
    ) == [
        ("a, first", 5, 2, None),
        ("fewer", 5, 1, None),
        ("late", 5, 2, "a, first"),
        ("z", 5, 2, "a, first"),
    ]


def test_remerging_week_adds_late_arrivals_without_double_counting(spark, tmp_path):
    day = date(2025, 3, 1)
    arrivals = [(3, "a b"), (3, "c d"), (5, "a b"), (4, "a b")]
    lines = [
        (day, line, datetime(2025, 3, arrival_day)) for arrival_day, line in arrivals
    ]
    for count in (2, 3, 4, 4):
        batch_df = spark.createDataFrame(
            lines[:count], f"{DATED_LINE_SCHEMA}, landed_at timestamp_ntz"
        )
        PairCountStore(spark, str(tmp_path)).merge_weeks(batch_df)
    ranking = PairCountStore(spark, str(tmp_path)).collocations()
    assert rows(ranking) == [("a", "b", 3, day, day, 4.49868116)]


def test_cooccurrence_command_writes_neighbor_counts(spark, tmp_path):
    entries_path = tmp_path / "entries.txt"
    output = tmp_path / "out"
    entries_path.write_text("p tea cup pot\nq tea lid pot\nchildless\n")
    run("cooccurrence", "-n", 2, "-min", 1, "-top", 5, entries_path, output)
    assert sorted(read_saved_lines(output)) == ["pot,tea,2", "tea,pot,2"]
    run("cooccurrence", "-n", 0, "-min", 0, "--plain", entries_path, tmp_path / "none")
    assert (tmp_path / "none" / "_SUCCESS").exists() and read_saved_lines(
        tmp_path / "none"
    ) == []


def test_table_report_accepts_format_and_reader_options(spark, tmp_path):
    csv_path = tmp_path / "battles.csv"
    csv_path.write_text(
        "name,year,battle_number,attacker_king,defender_king,note\n"
        '"Ford, upper",410,10,Ash,,"the ""long"" day"\nHill,411,9,Birch,Ash,\n'
    )
    options = [f"path={csv_path}", "header=true", "inferSchema=true", 'escape="']
    run(
        "table-report",
        "--format",
        "csv",
        *(f"--option={o}" for o in options),
        tmp_path / "out",
    )
    assert sorted(rows(read_table(spark, str(tmp_path / "out" / "report")))) == [
        ("attackers", 1, "Ash", 1),
        ("attackers", 2, "Birch", 1),
        ("defenders", 1, None, 1),
        ("defenders", 2, "Ash", 1),
        ("preview", 9, "Hill", None),
        ("preview", 10, "Ford, upper", None),
        ("sentence", 9, "Battle Number 9 was defended by Ash.", None),
        ("sentence", 10, "Battle Number 10 was defended by null.", None),
    ]
    preview = read_table(spark, str(tmp_path / "out" / "preview"))
    assert rows(preview, "note") == [(None,), ('the "long" day',)]


def test_cli_lists_and_runs_queries_by_name(spark, odd_dir, tmp_path, capsys):
    run("list")
    assert "pair_counts" in capsys.readouterr().out
    run("query", "--plain", "pair_counts", odd_dir, tmp_path)
    published = rows(spark.read.parquet(str(tmp_path / "published")))
    assert_same_rows(rows(spark.read.parquet(str(tmp_path / "result"))), published)


def test_incremental_query_resumes_from_previous_run(spark, odd_dir, tmp_path):
    store_path, results = tmp_path / "store", []
    for output in (tmp_path / "first", tmp_path / "second"):
        run(
            "query",
            "--publish-to",
            store_path,
            "incremental_collocations",
            odd_dir,
            output,
        )
        ranking = sorted(rows(read_table(spark, str(output / "result"))))
        results.append((PairCountStore(spark, str(store_path)).batches, ranking))
    assert all(results[0]) and results[0] == results[1]


def test_load_pairs_stores_or_quarantines_every_line(spark, odd_dir, tmp_path):
    lines = load_table(spark, odd_dir, "pair_lines")
    flagged_df = loading.load_pairs(lines, str(tmp_path), ("word", "neighbor"))
    pair_columns = ["line_id", "word", "neighbor"]
    source_columns = ["line_id", "file_name", "line"]
    stored_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert_same_rows(
        rows(stored_df, *pair_columns),
        rows(flagged_df.filter("NOT malformed"), *pair_columns),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        rows(quarantine_df),
        rows(lines.join(stored_df, "line_id", "anti"), *source_columns),
    )


def test_strict_loading_fails_on_malformed_line(spark, odd_dir, tmp_path):
    lines = load_table(spark, odd_dir, "saved_neighbor_lines")
    with pytest.raises(Exception, match="Malformed line"):
        loading.load_saved_results(lines, read_scored_pairs, str(tmp_path), strict=True)


def test_rerank_writes_one_sorted_partition_per_run_date(
    spark, small_dir, tmp_path, as_if_large
):
    ranked = (
        files.saved_bigrams_rerank(spark, small_dir, str(tmp_path))
        .orderBy("rank")
        .collect()
    )
    partition_dirs = list(tmp_path.glob("_runs/*/run_date=*"))
    assert len(partition_dirs) == len({row.run_date for row in ranked}) > 1
    for day in {row.run_date for row in ranked}:
        written = [
            line.split(",")[:2]
            for line in read_saved_lines(tmp_path / f"run_date={day}")
        ]
        assert written == [
            [row.source, row.target] for row in ranked if row.run_date == day
        ]


def test_calls_to_entries_writes_or_quarantines_every_call(spark, small_dir, tmp_path):
    entries = files.calls_to_entries(spark, small_dir, str(tmp_path)).collect()
    for day in {entry.started_at.date() for entry in entries}:
        lines = [entry.line for entry in entries if entry.started_at.date() == day]
        assert sorted(read_saved_lines(tmp_path / "entries" / f"day={day}")) == sorted(
            lines
        )
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    call_count = load_table(spark, small_dir, "service_calls").distinct().count()
    assert (
        0
        < quarantined_count
        == call_count - sum(entry.child_count for entry in entries)
    )


def test_rolling_rerun_overwrites_only_requested_partitions(spark, tmp_path):
    days = [date(2025, 3, day) for day in (1, 7, 8, 20)]

    def read_published():
        return read_published_neighbors(spark, str(tmp_path))

    def publish(texts, end_dates=None):
        lines = spark.createDataFrame(list(zip(days, texts)), DATED_LINE_SCHEMA)
        run_rolling_cooccurrence(lines, str(tmp_path), end_dates)
        return sorted(rows(read_published(), F.day("end_date"), "word", "score"))

    assert publish(["p a a"] * 4) == [
        (1, "a", 2),
        (7, "a", 4),
        (8, "a", 4),
        (20, "a", 2),
    ]
    corrected = publish(["p b b", "p b b", "p", "p"], days[2:])
    assert corrected == [(1, "a", 2), (7, "a", 4), (8, "b", 2)]

    with pytest.raises(SystemExit), VersionedOutput(
        spark, str(tmp_path)
    ).new_run() as run_dir:
        read_published().write.partitionBy("end_date").mode("append").parquet(run_dir)
        raise SystemExit("stopped before the run is published")
    assert read_published().count() == len(corrected)
    assert rows(read_published_neighbors(spark, str(tmp_path), days[2:]), "word") == [
        ("b",)
    ]
    assert read_published_neighbors(spark, str(tmp_path), [date(2025, 1, 1)]).isEmpty()
    direct_read_df = spark.read.schema("word string").parquet(
        str(tmp_path), recursiveFileLookup=True
    )
    assert direct_read_df.isEmpty()


def test_batch_is_merged_exactly_once_after_failure(spark, tmp_path):
    early_date = date(2025, 3, 1)
    late_date = date(2025, 3, 9)
    first_batch = spark.createDataFrame(
        [(late_date, "a b"), (late_date, "c d"), (late_date, "")], DATED_LINE_SCHEMA
    )
    second_batch = spark.createDataFrame([(early_date, "a b")], DATED_LINE_SCHEMA)
    store = PairCountStore(spark, str(tmp_path))
    store.merge("feed/week 1", first_batch)
    with pytest.raises(Exception, match="stopped"):
        store.merge("feed/week 2", with_failing_column(second_batch, "line"))

    resumed_store = PairCountStore(spark, str(tmp_path))
    assert resumed_store.batches == ["feed/week 1"]
    resumed_store.merge("feed/week 1", with_failing_column(first_batch, "line"))
    resumed_store.merge("feed/week 2", second_batch)
    resumed_store.merge("feed/week 2", second_batch)
    assert rows(resumed_store.collocations()) == [
        ("a", "b", 2, early_date, late_date, 3.81908501)
    ]


def test_export_records_are_stored_or_quarantined(spark, odd_dir, tmp_path):
    records = load_exports(
        load_table(spark, odd_dir, "battle_csv_lines"), str(tmp_path)
    )
    valid_df = records.filter("status = 'ok'").drop("status")
    stored_df = spark.read.parquet(str(tmp_path / "records"))
    assert_same_rows(rows(stored_df, *valid_df.columns), rows(valid_df))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.columns == ["line_id", "file_name", "line", "status"]
    assert quarantine_df.count() == records.count() - valid_df.count()


def test_merge_exports_is_idempotent_and_atomic(spark, odd_dir, tmp_path):
    battles, lines = (
        load_table(spark, odd_dir, name) for name in ("battles", "battle_csv_lines")
    )
    merged_df = merge_exports(battles, lines, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        merge_exports(with_failing_column(battles, "name"), lines, str(tmp_path))
    assert_same_rows(
        rows(get_merged_battles_table(spark, str(tmp_path)).read()), rows(merged_df)
    )
    remerged_df = merge_exports(merged_df, lines, str(tmp_path))
    assert_same_rows(rows(remerged_df.drop("origin")), rows(merged_df.drop("origin")))
    rejected_df = get_rejected_exports_table(spark, str(tmp_path)).read()
    assert 0 < rejected_df.count() == rejected_df.select("line_id").distinct().count()
