"""Tests for the shared checkpoint directory and incrementally updated batch tables."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name

from pairstats import workspace
from pairstats.operators.tables import sum_deltas
from pairstats.sources import batch_table
from pairstats.sources.batch_table import BatchTable, ChangeLog
from tests.support.frames import rows


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(master, {}))
    session = make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        workspace.get_shared_folder(session)
        == session.sparkContext.folder
        == "hdfs:///shared"
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.store(spark.range(9)).inputFiles()
    )
    assert workspace.materialize_with_count(spark.range(9))[1] == 9
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.append(0, spark.range(1))
    table.append(0, spark.range(50))
    spark.range(70, 80).write.parquet(str(tmp_path / "batch-0000000001"))

    resumed = BatchTable(spark, str(tmp_path), "id bigint")
    assert rows(resumed.read()) == [(0,)]
    resumed.append(1, spark.range(1, 2))
    resumed.replace(2, spark.range(2, 3))
    resumed.append(3, spark.range(3, 4))
    assert sorted(rows(resumed.read(before=2))) == [(0,), (1,)]
    assert sorted(rows(resumed.read())) == [(2,), (3,)]


def test_uncommitted_batches_are_listed_as_outdated_but_not_deleted(spark, tmp_path):
    uncommitted = ["batch-0000000000", "batch-0000000000.1"]
    for name in uncommitted:
        spark.range(70, 80).write.parquet(str(tmp_path / name))
    BatchTable(spark, str(tmp_path), "id bigint").replace(
        0, spark.range(1), label="a-1.b"
    )

    reopened = BatchTable(spark, str(tmp_path), "id bigint")
    assert (rows(reopened.read()), reopened.commits[0].label) == ([(0,)], "a-1.b")
    assert reopened.outdated() == uncommitted
    assert (
        spark.read.parquet(*(str(tmp_path / name) for name in uncommitted)).count()
        == 20
    )


def test_writer_prunes_only_its_own_outdated_batches(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").replace(0, spark.range(1))
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.replace(batch_id, spark.range(1))
    assert sorted(int(path.name[6:]) for path in tmp_path.glob("batch-*")) == [0, 3, 4]


def test_change_log_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLDERS_BEFORE_FOLDING", 2)
    table = BatchTable(spark, str(tmp_path), "key string, n bigint")
    change_log = ChangeLog(table, lambda changes: sum_deltas(changes, "n"))
    for batch_id, delta in enumerate([2, -1, -1, 0]):
        change_log.add(
            batch_id,
            spark.createDataFrame([("a", 1), ("b", delta)], "key string, n bigint"),
        )
    assert table.folder_count() == 2
    assert rows(change_log.read()) == [("a", 4)]


def test_compaction_bounds_file_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLDERS_BEFORE_FOLDING", 5)
    table = BatchTable(spark, str(tmp_path), "id bigint, part bigint")
    history = ChangeLog(table)
    for batch_id in range(40):
        history.add(
            batch_id,
            spark.range(batch_id, batch_id + 1).selectExpr("id", "id DIV 8 part"),
        )
        assert table.folder_count() <= 5
    assert sorted(rows(history.read(), "id")) == [(number,) for number in range(40)]
    assert len(set(rows(history.read().filter("part = 1"), input_file_name()))) <= 2
    assert sum(commit.batch_id + 1 - commit.since for commit in table.commits) < 4 * 40


def test_version_retention_is_configurable(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", versions_kept=3)
    for batch_id in range(4):
        table.replace(batch_id, spark.range(batch_id))
    assert table.outdated() == ["batch-0000000000"]
    assert rows(table.read(before=2)) == [(0,)]


def test_scratch_context_deletes_only_its_own_tables(spark):
    outer_df = workspace.store(spark.range(1))
    with workspace.Scratch() as scratch:
        inner_df = workspace.store(spark.range(2))
        files = [Path(urlparse(name).path) for name in inner_df.inputFiles()]
        retained_df = scratch.keep(inner_df)
    assert files and not any(path.exists() for path in files)
    assert (outer_df.count(), retained_df.count()) == (1, 2)


def test_tables_outside_scratch_context_are_deleted_on_process_exit(tmp_path):
    (tmp_path / "table-of-another-process").mkdir()
    program = f"""
from pairstats.session import local_session
from pairstats.workspace import Scratch, store

spark = local_session(1, {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
with Scratch() as scratch:
    kept = scratch.keep(spark.range(2))
assert store(kept).count() == 2
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", program], cwd=Path(__file__).parents[1], check=True
    )
    assert [path.name for path in tmp_path.glob("table-*")] == [
        "table-of-another-process"
    ]
