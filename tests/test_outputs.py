"""Versioned outputs: reruns, crashes, concurrent runs, and what readers see in each case."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pairstats.cli import main
from pairstats.jobs.schedule import weekly_changes, weekly_results
from pairstats.plans.catalog import named_queries
from pairstats.sources import sinks
from pairstats.sources.folders import Folder
from pairstats.sources.outputs import VersionedOutput
from pairstats.sources.tables import load_table, read_table
from pairstats.sources.text import read_scored_bigrams, read_text_lines
from tests.support.frames import (
    assert_same_rows,
    list_part_files,
    rows,
    read_saved_lines,
)

BIGRAM_SCHEMA = "source string, target string, score double"
PAIR_SCHEMA = "word string, neighbor string, score bigint"
# Maps each command to (input, expected output) pairs for an initial run and a rerun.
COMMANDS = {
    "collocations --algo g_2 -s 1 -ml 1.5": [
        (
            "red fox\nred fox\nblue jay\nred hen",
            ["blue,jay,4.49868116", "red,fox,1.72609243"],
        ),
        ("a b\nc d", ["a,b,2.77258872", "c,d,2.77258872"]),
    ],
    "collocations --algo freq": [
        ("red fox\nblue jay", ["blue,jay,0.5", "red,fox,0.5"]),
        ("c d\na b\nc d\nc d", ["c,d,0.75", "a,b,0.25"]),
    ],
    "cooccurrence": [
        ("p tea tea tea", ["tea,tea,4"]),
        ("p cup cup\np pot lid", ["cup,cup,2"]),
    ],
}


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination, where no cleanup runs."""


def run(command, *paths):
    main([*command.split(), *map(str, paths)])


def read_sorted_lines(spark, path):
    return sorted(line for (line,) in rows(read_text_lines(spark, str(path)), "line"))


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def publish_run(output, parts=None, **files):
    """Publish a run of small text files, each in its own subfolder if ``parts`` is given."""
    with output.new_run(parts=parts) as folder:
        for name, text in files.items():
            path = Path(folder, name if parts else "", f"part-{name}")
            path.parent.mkdir(exist_ok=True)
            path.write_text(text)
    return folder


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("command", COMMANDS)
def test_rerun_replaces_result_without_deleting_files(spark, tmp_path, command):
    source = tmp_path / "input.txt"
    out = tmp_path / "out"
    out.mkdir()
    (out / "part-00000").write_text("of,another tool,9\n")
    for text, expected in [*COMMANDS[command], ("", [])]:
        before = read_folder_contents(out)
        source.write_text(text)
        run(command, source, out)
        assert read_saved_lines(out) == expected
        assert read_sorted_lines(spark, out) == sorted(expected)
        assert before.items() <= read_folder_contents(out).items()


@pytest.mark.parametrize("command", COMMANDS)
def test_rerun_succeeds_after_crash_at_any_step(spark, tmp_path, monkeypatch, command):
    (old_text, old_expected), (new_text, new_expected) = COMMANDS[command]
    source = tmp_path / "input.txt"
    out = tmp_path / "out"
    source.write_text(old_text)
    run(command, source, out)

    def crash(*_):
        raise SimulatedCrash

    def crash_mid_write(lines, folder, *_):
        Path(folder, "_temporary").mkdir()
        Path(folder, "part-00000").write_text("half,a,li")
        raise SimulatedCrash

    source.write_text("stopped run run\nother run")
    crash_points = [
        (sinks, "write_lines", crash_mid_write),
        (Folder, "write_text", crash),
    ]
    for crash_point in [*crash_points, (Folder, "touch", crash)]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point)
            run(command, source, out)
        assert read_sorted_lines(spark, out) == sorted(old_expected)

    source.write_text(new_text)
    run(command, source, out)
    assert read_saved_lines(out) == new_expected
    assert len(VersionedOutput(spark, str(out)).unfinished()) == 3


def test_failed_write_cleans_up_only_its_own_files(spark, tmp_path, as_if_large):
    valid_rows = [(f"w{n}", "x", n) for n in range(50)]
    sinks.write_scored_pairs(
        spark.createDataFrame(valid_rows[:1], PAIR_SCHEMA), str(tmp_path)
    )
    before = read_folder_contents(tmp_path)
    with pytest.raises(OSError, match="full"), VersionedOutput(
        spark, str(tmp_path)
    ).new_run() as folder:
        Path(folder, "part-0").write_text("half,a,li")
        raise OSError("The disk is full")
    assert read_folder_contents(tmp_path) == before
    invalid_df = spark.createDataFrame([*valid_rows, ("z", None, 1)], PAIR_SCHEMA)
    with pytest.raises(Exception, match="Cannot save a null"):
        sinks.write_scored_pairs(invalid_df, str(tmp_path))
    assert read_sorted_lines(spark, tmp_path) == ["w0,x,0"]


def test_rewrite_with_fewer_partitions_stays_sorted_and_has_no_stale_files(
    spark, tmp_path, as_if_large, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    for count, num_partitions in ((400, 8), (2500, 2)):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        scored = [(f"s{n % 7}", f"t{count + n}", float(n % 13)) for n in range(count)]
        sinks.write_scored_bigrams(
            spark.createDataFrame(scored, BIGRAM_SCHEMA), str(tmp_path)
        )
        sorted_rows = sorted(scored, key=lambda row: (-row[2], row))
        assert read_saved_lines(tmp_path) == [
            ",".join(map(str, row)) for row in sorted_rows
        ]
        assert len(list_part_files(tmp_path)) == num_partitions


def test_output_can_be_overwritten_while_being_read(spark, tmp_path):
    scored_df = spark.createDataFrame(
        [("a", "b", 1.0), ("c", "d", 20.0)], BIGRAM_SCHEMA
    )
    sinks.write_scored_bigrams(scored_df, str(tmp_path))
    snapshot_df = read_scored_bigrams(read_text_lines(spark, str(tmp_path)))
    sinks.write_scored_bigrams(snapshot_df.filter("score > 10"), str(tmp_path))
    assert (snapshot_df.count(), read_sorted_lines(spark, tmp_path)) == (
        2,
        ["c,d,20.0"],
    )


def test_token_with_leading_byte_order_mark_round_trips(spark, tmp_path):
    scored = [("\ufeffa", "b", 3), ("\ufeffa", "c", 2)]
    df = spark.createDataFrame(scored, PAIR_SCHEMA)
    sinks.write_scored_pairs(df, str(tmp_path))
    assert read_sorted_lines(spark, tmp_path) == ["\ufeffa,b,3", "\ufeffa,c,2"]
    sinks.write_scored_bigrams(df.toDF("source", "target", "score"), str(tmp_path))
    assert read_sorted_lines(spark, tmp_path) == ["\ufeffa,b,3", "\ufeffa,c,2"]


def test_plain_spark_reader_never_combines_runs(spark, output, tmp_path):
    publish_run(output, a="first")
    publish_run(output, a="second")
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).isEmpty()
    assert rows(spark.read.text(output.current())) == [("second",)]


def test_outputs_resolve_by_glob_and_subpath(spark, tmp_path):
    for name in ("week 1", "week[2]"):
        publish_run(VersionedOutput(spark, str(tmp_path / name)), a="old")
        publish_run(
            VersionedOutput(spark, str(tmp_path / name)), a=f"{name} a", b=f"{name} b"
        )
    (tmp_path / "week3.txt").write_text("plain")
    all_lines = ["plain", "week 1 a", "week 1 b", "week[2] a", "week[2] b"]
    assert read_sorted_lines(spark, tmp_path / "week*") == all_lines
    assert read_sorted_lines(spark, tmp_path / "*" / "part-b") == [
        "week 1 b",
        "week[2] b",
    ]
    assert read_sorted_lines(spark, f"file://{tmp_path}/week 1/part-{{a,z}}") == [
        "week 1 a"
    ]
    assert read_sorted_lines(spark, f"{tmp_path}/week 1/") == ["week 1 a", "week 1 b"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_sorted_lines(spark, tmp_path / "week 1" / "part-z")


def test_subpath_never_resolves_to_superseded_files(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    for name in ("part-a", "part-b", "notes"):
        (tmp_path / name).write_text(f"loose {name}")
    assert read_sorted_lines(spark, tmp_path / "part-*") == [
        "loose part-a",
        "loose part-b",
    ]
    publish_run(output, a="new")
    assert (
        read_sorted_lines(spark, tmp_path / "part-*")
        == read_sorted_lines(spark, tmp_path / "part-a")
        == ["new"]
    )
    assert read_sorted_lines(spark, tmp_path / "*") == ["new"]
    assert read_sorted_lines(spark, tmp_path / "notes") == ["loose notes"]
    publish_run(output)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_sorted_lines(spark, tmp_path / "part-*")


def test_glob_matches_both_versioned_outputs_and_plain_folders(spark, tmp_path):
    publish_run(VersionedOutput(spark, str(tmp_path / "monday")), a="published")
    publish_run(VersionedOutput(spark, str(tmp_path / "tuesday")), b="only b")
    (tmp_path / "friday").mkdir()
    (tmp_path / "friday" / "part-a").write_text("plain")
    assert read_sorted_lines(spark, tmp_path / "*" / "part-*") == [
        "only b",
        "plain",
        "published",
    ]
    assert read_sorted_lines(spark, tmp_path / "*" / "part-a") == ["plain", "published"]


def test_report_reads_table_published_by_another_job(spark, odd_dir, tmp_path):
    for size in (5, 2):
        with VersionedOutput(spark, str(tmp_path / "kept")).new_run() as folder:
            load_table(spark, odd_dir, "battles").limit(size).write.parquet(
                f"{folder}/result"
            )
    run("table-report --option", f"path={tmp_path}/kept/result", tmp_path / "out")
    assert read_table(spark, f"{tmp_path}/out/preview").count() == 2


def test_malformed_line_error_includes_file_path(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.txt").write_text("a b")
    (tmp_path / "in" / "bad.txt").write_text("a b\nalone")
    with pytest.raises(Exception, match=r"Malformed line: 'alone' in \S+/in/bad.txt"):
        run("collocations --algo freq", tmp_path / "in", tmp_path / "out")


def test_last_concurrent_run_to_commit_becomes_current(spark, output, tmp_path):
    with output.new_run() as slow_run_dir:
        Path(slow_run_dir, "part-a").write_text("slow")
        publish_run(output, a="quick")
        assert (read_sorted_lines(spark, tmp_path / "out"), output.unfinished()) == (
            ["quick"],
            [slow_run_dir],
        )
    assert (read_sorted_lines(spark, tmp_path / "out"), output.unfinished()) == (
        ["slow"],
        [],
    )


def test_concurrent_runs_for_different_partitions_all_commit(spark, output, tmp_path):
    names = [f"day{n:02d}" for n in range(12)]
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(lambda name: publish_run(output, [name], **{name: name}), names))
    assert read_sorted_lines(spark, tmp_path / "out") == names


def test_partial_run_overwrites_only_named_partitions(spark, output, tmp_path):
    first = publish_run(output, ["a", "b", "c"], a="a1", b="b1", c="c1")
    second = publish_run(output, ["b", "c"], b="b2")
    assert read_sorted_lines(spark, tmp_path / "out") == ["a1", "b2"]
    assert (
        read_sorted_lines(spark, tmp_path / "out" / "b")
        == read_sorted_lines(spark, tmp_path / "out" / "[bc]")
        == ["b2"]
    )
    assert output.outdated(versions_kept=1) == []
    publish_run(output, ["a"], a="a3")
    assert (output.outdated(versions_kept=1), output.outdated()) == ([first], [])
    publish_run(output, whole="all new")
    assert read_sorted_lines(spark, tmp_path / "out") == ["all new"]
    assert second in output.outdated(versions_kept=1)
    with pytest.raises(ValueError, match="as a whole"):
        publish_run(output, ["a"], a="a4")


def test_restores_earlier_run_unless_corrupted(spark, output, tmp_path):
    folders = [publish_run(output, a=text) for text in ("one", "two", "three")]
    output.restore(2)
    assert (read_sorted_lines(spark, tmp_path / "out"), output.outdated()) == (
        ["two"],
        folders[:1],
    )
    shutil.rmtree(folders[0])
    with pytest.raises(OSError, match="changed or deleted"):
        output.restore(1)
    with pytest.raises(ValueError, match="no run 9"):
        output.restore(9)
    Path(folders[1], "part-a").write_text("tw")
    with pytest.raises(OSError, match="wrote 3 bytes"):
        read_sorted_lines(spark, tmp_path / "out")
    publish_run(output, a="mended")
    assert read_sorted_lines(spark, tmp_path / "out") == ["mended"]


def test_finds_latest_run_without_listing_full_history(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr("pairstats.sources.outputs._PAGE_MARKERS", 4)
    folders = [publish_run(output, a=str(number)) for number in range(1, 12)]
    assert [run.number for run in output.runs()] == list(range(11, 0, -1))
    listed, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed.extend(original_names(self)) or original_names(self),
    )
    assert output.current() == folders[-1:]
    assert len(listed) == 3 + 4


def test_copied_output_returns_same_result(spark, output, tmp_path):
    publish_run(output, a="old")
    publish_run(output, a="new")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    assert read_sorted_lines(spark, tmp_path / "copy") == ["new"]


def test_output_maintenance_commands(spark, tmp_path, capsys):
    def capture_stdout(command, *paths):
        run(command, *paths)
        return capsys.readouterr().out.splitlines()

    source = tmp_path / "input.txt"
    out = tmp_path / "out"
    source.write_text("a b\na b\nc d")
    with pytest.raises(FileNotFoundError, match="No run"):
        run("current", out)
    run("collocations --algo freq", source, out)
    first_run_paths = capture_stdout("current", out)
    run("collocations --algo g_2 -s 7", source, out)
    newest, oldest = map(json.loads, capture_stdout("history", out))
    assert (newest["number"], newest["details"]["min_support"]) == (2, 7)
    assert (oldest["details"]["scorer"], oldest["details"]["input"]) == (
        "freq",
        str(source),
    )
    assert "|dropped|    2|" in capture_stdout("changes", out)
    assert "| added|    2|" in capture_stdout("changes --run 1", out)
    assert capture_stdout("outdated --keep 1", out) == first_run_paths
    assert (
        capture_stdout("outdated", out)
        == capture_stdout("outdated --unfinished", out)
        == []
    )
    run("restore", out, 1)
    assert capture_stdout("current", out) == first_run_paths


def test_report_and_preview_are_replaced_atomically(spark, odd_dir, tmp_path):
    def run_report(battles, name):
        battles.write.parquet(str(tmp_path / name))
        run("table-report --option", f"path={tmp_path / name}", tmp_path / "out")

    def get_row_counts():
        preview, report = (
            read_table(spark, f"{tmp_path}/out/{p}") for p in ("preview", "report")
        )
        return preview.count(), report.filter("section = 'sentence'").count()

    battles = load_table(spark, odd_dir, "battles")
    run_report(battles.limit(7), "seven")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_report(
            battles.withColumn("battle_number", lit("fails after the preview")), "bad"
        )
    assert get_row_counts() == (7, 7)
    run_report(battles.limit(3), "three")
    assert get_row_counts() == (3, 3)


@pytest.mark.parametrize(
    "name",
    [
        "collocations_g2",
        "collocations_g2_entries",
        "collocations_freq",
        "cooccurrence",
        "write_scored_bigrams",
        "write_scored_pairs",
        "saved_bigrams_rerank",
        "saved_neighbors_merge",
    ],
)
def test_query_replaces_existing_output(spark, odd_dir, tmp_path, name):
    publish_run(VersionedOutput(spark, str(tmp_path)), a="an,earlier result,1")
    result = named_queries()[name](spark, odd_dir, str(tmp_path))
    saved_lines = read_sorted_lines(spark, tmp_path)
    assert (
        len(saved_lines) == result.count() > 0
        and "an,earlier result,1" not in saved_lines
    )


def test_query_command_can_be_rerun(spark, odd_dir, small_dir, tmp_path):
    for data_dir in (small_dir, odd_dir):
        run("query write_scored_pairs", data_dir, tmp_path)
    lines = [(line,) for line in read_sorted_lines(spark, tmp_path / "published")]
    assert_same_rows(rows(read_table(spark, str(tmp_path / "result"))), lines)
    assert any(line.startswith("hub,") for (line,) in lines)


def test_schedule_runs_no_jobs_on_empty_input(spark, odd_dir, tmp_path):
    empty_df = load_table(spark, odd_dir, "pair_lines").filter("line_id < 0")
    assert weekly_results(empty_df, pytest.fail, str(tmp_path)).isEmpty()
    assert weekly_changes(empty_df, pytest.fail, str(tmp_path)).isEmpty()
