"""Versioned output directories, where each run atomically replaces the result and deletes nothing.

::

    ranking/
        _runs/<id>/part-00000 ...           data files written by a run
        _runs/<id>.json                     run manifest: job, settings, parts and their sizes
        _published/000000/000000007-<id>    empty commit marker; the highest is the current version

A run is committed when its marker appears. Creating an empty file under a new name is atomic on
every file system, including object stores, so no renames, overwrites or locks are needed. Readers
therefore see either the complete old result or the complete new one, and in-flight scans stay
valid. Concurrent runs are each published in full, and the last to finish wins.

Spark and Hadoop ignore names that start with an underscore, so a reader unaware of this layout sees
no data instead of the union of all runs. Use :func:`resolve_paths` to get the paths to read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import datetime, timezone
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from pairstats.sources.folders import Folder, escape_glob, require_empty

#: Name of the single part of a run that replaces the entire result.
ROOT_PART = ""

_RUNS_DIR = "_runs"
_MARKERS_DIR = "_published"
# Markers are grouped into pages so that finding the latest does not require listing them all.
_PAGE_MARKERS = 1000


class Run(NamedTuple):
    """A published run. Numbers start at 1 and are unique unless runs commit concurrently."""

    number: int
    id: str
    finished_at: str
    #: Size in bytes of each part that the run replaces.
    parts: dict[str, int]
    #: Job-defined metadata, such as its input and settings.
    details: dict[str, Any]


class VersionedOutput:
    """A directory that stores the current and previous versions of a job's result.

    Other files in the directory, such as part files from another tool, are left untouched. They
    are no longer read once the first run is published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    @contextmanager
    def new_run(
        self,
        details: Mapping[str, Any] | None = None,
        parts: Collection[str] | None = None,
    ) -> Iterator[str]:
        """Yield a new run directory to write to, and publish it when the ``with`` block exits.

        The directory replaces the entire result, even if it is left empty. With ``parts``, only
        the named subdirectories are replaced, in one atomic commit. If the block raises, the run
        directory is deleted. If the process is killed, it remains as :meth:`unfinished`.
        """
        if parts is not None and _resolve_current_runs(
            islice(self.runs(), 1), [ROOT_PART]
        ):
            raise ValueError(
                f"The result in {self._path} can only be replaced as a whole"
            )
        run_id = f"{_utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
        runs_dir = self._folder(_RUNS_DIR)
        self._folder(_RUNS_DIR, run_id).make()
        try:
            yield self._location(_RUNS_DIR, run_id)
            part_names = [ROOT_PART] if parts is None else parts
            sizes = {
                name: self._folder(_RUNS_DIR, run_id, name).make().usage()[1]
                for name in part_names
            }
            manifest = {
                "finished_at": _utc_now().isoformat(),
                "parts": sizes,
                "details": details or {},
            }
            runs_dir.write_text(f"{run_id}.json", json.dumps(manifest, default=str))
        except Exception:
            runs_dir.remove(run_id)
            raise
        self._mark(run_id)

    def restore(self, run_number: int) -> None:
        """Republish the output of the given run as the current version, without copying files."""
        run = next((run for run in self.runs() if run.number == run_number), None)
        if run is None:
            raise ValueError(f"The output {self._path} has no run {run_number}")
        for part in run.parts:
            self.folder_of(run, part)
        self._mark(run.id)

    def runs(self) -> Iterator[Run]:
        """Yield the published runs, newest first, reading their manifests lazily."""
        for run_number, run_id in self._markers():
            manifest = json.loads(self._folder(_RUNS_DIR).read_text(f"{run_id}.json"))
            yield Run(run_number, run_id, **manifest)

    def newest(self) -> int:
        """Return the number of the latest published run, or 0 if there is none."""
        return next((run_number for run_number, _ in self._markers()), 0)

    def current(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the directories of the current result, or only ``parts`` of a multi-part result.

        Raises if a directory's size has changed since its run, rather than returning partial data.
        """
        runs_by_part = _resolve_current_runs(self.runs(), parts)
        return [self.folder_of(run, part) for part, run in sorted(runs_by_part.items())]

    def as_of(self, run_number: int) -> list[str]:
        """Return the directories of the result as of the given run. Empty for numbers below 1."""
        runs_by_part = _resolve_current_runs(
            run for run in self.runs() if run.number <= run_number
        )
        return [self.folder_of(run, part) for part, run in sorted(runs_by_part.items())]

    def folder_of(self, run: Run, part: str = ROOT_PART) -> str:
        """Return the path of a run's part. Raises if it is missing or its size has changed."""
        folder = self._folder(_RUNS_DIR, run.id, part)
        if not folder.exists() or folder.usage()[1] != run.parts[part]:
            raise OSError(
                f"Run {run.number} wrote {run.parts[part]} bytes to {folder.uri()}, which has been"
                " changed or deleted since. Run the job again, or restore another run."
            )
        return self._location(_RUNS_DIR, run.id, part)

    def inside(self, glob: str) -> list[str]:
        """Return globs for the files or directories in the current result that match ``glob``."""
        runs_by_part = _resolve_current_runs(self.runs())
        if ROOT_PART in runs_by_part:
            return [f"{escape_glob(self.folder_of(runs_by_part[ROOT_PART]))}/{glob}"]
        pattern = self._spark._jvm.org.apache.hadoop.fs.GlobPattern(glob)
        parts = filter(pattern.matches, sorted(runs_by_part))
        return [escape_glob(self.folder_of(runs_by_part[part], part)) for part in parts]

    def outdated(self, versions_kept: int = 2) -> list[str]:
        """Return the run directories not referenced by the last ``versions_kept`` versions.

        They are safe to delete. Manifests and markers are tiny and should be retained.
        """
        if versions_kept < 1:
            raise ValueError("The current result must be kept")
        runs = list(self.runs())
        snapshots = (
            _resolve_current_runs(runs[offset:])
            for offset in range(min(versions_kept, len(runs)))
        )
        referenced_ids = {run.id for snapshot in snapshots for run in snapshot.values()}
        expired_ids = {run.id for run in runs} - referenced_ids
        return [
            self._location(_RUNS_DIR, run_id)
            for run_id in self._run_ids()
            if run_id in expired_ids
        ]

    def unfinished(self) -> list[str]:
        """Return the directories of killed or in-progress runs, which readers ignore."""
        committed_ids = {run_id for _, run_id in self._markers()}
        return [
            self._location(_RUNS_DIR, run_id)
            for run_id in self._run_ids()
            if run_id not in committed_ids
        ]

    def _run_ids(self) -> list[str]:
        return [
            name
            for name in self._folder(_RUNS_DIR).names()
            if not name.endswith(".json")
        ]

    def _markers(self) -> Iterator[tuple[int, str]]:
        for page in reversed(self._folder(_MARKERS_DIR).names()):
            for marker in reversed(self._folder(_MARKERS_DIR, page).names()):
                run_number, _, run_id = marker.partition("-")
                if run_number.isdigit():
                    yield int(run_number), run_id

    def _mark(self, run_id: str) -> None:
        run_number = self.newest() + 1
        self._folder(_MARKERS_DIR, f"{run_number // _PAGE_MARKERS:06d}").touch(
            f"{run_number:09d}-{run_id}"
        )

    def _location(self, *segments: str) -> str:
        return "/".join([self._path, *filter(None, segments)])

    def _folder(self, *segments: str) -> Folder:
        return Folder(self._spark, self._location(*segments))


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _resolve_current_runs(
    runs: Iterable[Run], requested_parts: Collection[str] | None = None
) -> dict[str, Run]:
    """Map each part to the first of ``runs`` that contains it, stopping once all are resolved."""
    runs_by_part: dict[str, Run] = {}
    for index, run in enumerate(runs):
        if ROOT_PART in run.parts and index > 0:
            break
        for part in (
            run.parts if requested_parts is None else run.parts.keys() & requested_parts
        ):
            runs_by_part.setdefault(part, run)
        if ROOT_PART in run.parts or (
            requested_parts is not None and runs_by_part.keys() == set(requested_parts)
        ):
            break
    return runs_by_part


def publish_output(
    spark: SparkSession,
    path: str,
    details: Mapping[str, Any] | None = None,
    plain: bool = False,
) -> AbstractContextManager[str]:
    """Return a context manager that yields the directory to write the output to.

    Uses :meth:`VersionedOutput.new_run` by default. With ``plain``, yields ``path`` itself, which
    must be new or empty. That suits tools that expect part files directly under ``path``, but
    supports only a single run.
    """
    if not plain:
        return VersionedOutput(spark, path).new_run(details)
    require_empty(spark, path)
    return nullcontext(path)


def resolve_paths(spark: SparkSession, path: str) -> list[str]:
    """Resolve a file, directory or glob to the paths to pass to Spark's readers.

    A :class:`VersionedOutput` resolves to its current result, and ``<output>/<name>`` to the entry
    with that name in the result. An unversioned file directly under an output never matches a glob,
    and resolves by name only if the result has no such entry. Any other path is returned as is, and
    is not searched for nested outputs.
    """
    if outputs := _published(spark, path):
        unversioned_paths = [
            match for match in Folder(spark, path).matches() if match not in outputs
        ]
        current_paths = [
            folder for output in outputs.values() for folder in output.current()
        ]
        return [escape_glob(folder) for folder in unversioned_paths + current_paths]

    parent, _, name = path.rstrip("/").rpartition("/")
    within_braces = name.count("{") != name.count("}")
    if not parent or within_braces or not (outputs := _published(spark, parent)):
        return [path]
    globs = [glob for output in outputs.values() for glob in output.inside(name)]
    nested_paths = [
        resolved for glob in globs for resolved in resolve_paths(spark, glob)
    ]
    external_paths = (
        p for p in Folder(spark, path).matches() if p.rpartition("/")[0] not in outputs
    )
    matched_paths = [
        *map(escape_glob, external_paths),
        *(p for p in nested_paths if Folder(spark, p).has_match()),
    ]
    if matched_paths or name == escape_glob(name):
        return matched_paths or [path]
    raise FileNotFoundError(
        f"[PATH_NOT_FOUND] The current result has nothing that matches {path}"
    )


def _published(spark: SparkSession, glob: str) -> dict[str, VersionedOutput]:
    marker_dirs = Folder(spark, f"{glob}/{_MARKERS_DIR}").matches()
    paths = [marker_dir.removesuffix(f"/{_MARKERS_DIR}") for marker_dir in marker_dirs]
    return {
        path: output
        for path in paths
        if (output := VersionedOutput(spark, path)).newest()
    }
