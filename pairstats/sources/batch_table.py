"""Parquet tables with atomic, idempotent batch commits."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pairstats.sources.folders import Folder

FOLDERS_BEFORE_FOLDING = 16
VERSIONS_KEPT = 2
#: Tables with a column of this name are partitioned by it, which enables partition pruning.
PART = "part"


class Commit(NamedTuple):
    batch_id: int
    mode: str
    label: str = ""
    #: Number of earlier write attempts for this batch that were interrupted.
    attempt: int = 0

    @property
    def number(self) -> str:
        return f"{self.batch_id:010d}" + (f".{self.attempt}" if self.attempt else "")

    @property
    def folder(self) -> str:
        return f"batch-{self.number}"

    @property
    def since(self) -> int:
        """The ID of the first batch that this commit covers."""
        if self.mode == "fold":
            return int(self.label)
        return 0 if self.mode == "replace" else self.batch_id

    @property
    def marker(self) -> str:
        return f"{self.number}-{self.mode}-{quote(self.label, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> Commit:
        number, mode, label = marker.split("-", 2)
        batch_id, _, attempt = number.partition(".")
        return cls(int(batch_id), mode, unquote(label), int(attempt or 0))


class BatchTable:
    """A single-writer table that applies each batch ID exactly once.

    Each batch is written to its own folder and is committed when its empty marker file appears in
    ``_commits``. An interrupted write therefore exposes no partial data, and rewriting a committed
    batch is a no-op. An instance sees its own commits and those made before it was created. It
    deletes the folders that it wrote once none of the last ``versions_kept`` versions references
    them. Folders from earlier instances or interrupted writes are not deleted, only listed by
    :meth:`outdated`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        versions_kept: int = VERSIONS_KEPT,
    ):
        if versions_kept < 2:
            raise ValueError(
                "A batch is resumed from the state before it, so keep at least two"
            )
        self._versions_kept = versions_kept
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._markers = Folder(spark, f"{path}/_commits")
        self._written: set[str] = set()
        self.commits = [Commit.from_marker(name) for name in self._markers.names()]

    @property
    def next_batch_id(self) -> int:
        return self.commits[-1].batch_id + 1 if self.commits else 0

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        Only folders with a batch ID of at least ``since`` are read.
        """
        commits = [
            commit for commit in self.visible(before) if commit.batch_id >= since
        ]
        folders = [f"{self._path}/{commit.folder}" for commit in commits]
        reader = self._spark.read.schema(self._schema)
        if folders and PART in self._schema.names:
            return reduce(DataFrame.unionByName, map(reader.parquet, folders))
        if folders:
            return reader.parquet(*folders)
        columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._spark.range(1).select(*columns).filter("false")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._commit(Commit(batch_id, "append"), rows)

    def replace(self, batch_id: int, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``, recording ``label`` with the commit."""
        self._commit(Commit(batch_id, "replace", label), rows)

    def replace_since(self, since: int, batch_id: int, rows: DataFrame) -> None:
        """Replace all batches from ``since`` onward with ``rows``."""
        self._commit(Commit(batch_id, "fold", str(since)), rows)

    def folder_count(self) -> int:
        """Return the number of batch folders in the latest snapshot."""
        return len(self.visible())

    def visible(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the latest snapshot, or in the one preceding batch ``before``."""
        visible_commits: list[Commit] = []
        for commit in reversed(self.commits):
            if before is None or commit.batch_id < before:
                visible_commits.append(commit)
                before = commit.since
        return visible_commits[::-1]

    def outdated(self) -> list[str]:
        """Return the names of batch folders that no retained version needs and that are safe to delete."""
        retained = self.commits[-self._versions_kept :]
        referenced = {
            commit
            for version in retained
            for commit in self.visible(version.batch_id + 1)
        }
        attempts = (
            c._replace(attempt=n) for c in self.commits for n in range(c.attempt + 1)
        )
        return [commit.folder for commit in attempts if commit not in referenced]

    def _commit(self, commit: Commit, rows: DataFrame) -> None:
        if commit.batch_id < self.next_batch_id:
            return
        table_dir = Folder(self._spark, self._path)
        while table_dir.holds(commit.folder):
            commit = commit._replace(attempt=commit.attempt + 1)
        rows = rows.select(*self._schema.names)
        writer = rows.write
        if PART in rows.columns:
            writer = rows.hint("rebalance", PART).write.partitionBy(PART)
        writer.parquet(f"{self._path}/{commit.folder}")
        self._markers.touch(commit.marker)
        self.commits.append(commit)
        self._written.add(commit.folder)
        if commit.mode != "append":
            for name in self._written.intersection(self.outdated()):
                table_dir.remove(name)
                self._written.remove(name)


class ChangeLog:
    """A merge-on-read table to which each batch writes only its changes.

    ``merge_fn`` reduces changes to current rows, for example by summing them or keeping the latest,
    and must accept its own output as input. It is applied on read. Once enough folders accumulate,
    the recent ones are compacted into one. An older folder is included only when they span at least
    as many batches as it does, which limits write amplification.
    """

    def __init__(
        self,
        table: BatchTable,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = table
        self._fold = merge_fn

    def add(self, batch_id: int, changes: DataFrame) -> None:
        commits = self._table.visible(before=batch_id)
        if len(commits) < FOLDERS_BEFORE_FOLDING:
            self._table.append(batch_id, changes)
            return
        since = commits.pop().since
        while commits and since - commits[-1].since <= batch_id + 1 - since:
            since = commits.pop().since
        recent_df = self._table.read(batch_id, since)
        compacted_df = self._fold(recent_df.union(changes.select(recent_df.columns)))
        self._table.replace_since(since, batch_id, compacted_df)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged rows of the latest snapshot, or of the one preceding batch ``before``."""
        return self._fold(self._table.read(before))
