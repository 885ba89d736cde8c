"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the session can access.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make(self) -> Folder:
        """Create the directory and any missing parents."""
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self.uri()}")
        return self

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching paths."""
        statuses = self._file_system.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def has_match(self) -> bool:
        """Return whether the path, expanded as a glob, has any :meth:`matches`."""
        return bool(self._file_system.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        return sorted(status.getPath().getName() for status in statuses)

    def holds(self, name: str) -> bool:
        """Return whether the directory has an immediate child with this name."""
        return self._file_system.exists(self._to_path(self._path, name))

    def uri(self) -> str:
        """Return the fully qualified, normalized URI."""
        return self._file_system.makeQualified(self._path).toString()

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in the directory if it does not exist."""
        self._file_system.createNewFile(self._to_path(self._path, name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in the directory. The file must not already exist."""
        with closing(
            self._file_system.create(self._to_path(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        with closing(self._file_system.open(self._to_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file that the caller created in this directory. The target must not exist."""
        src, dst = (self._to_path(self._path, child) for child in (name, new_name))
        if self._file_system.exists(dst) or not self._file_system.rename(src, dst):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri()}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory that the caller created in this directory."""
        self._file_system.delete(self._to_path(self._path, name), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def split_paths(paths: str | Sequence[str]) -> list[str]:
    """Return the paths or globs as a list, splitting a string on commas outside braces."""
    if not isinstance(paths, str):
        return list(paths)
    path_list, brace_depth = [""], 0
    for char in paths:
        brace_depth += (char == "{") - (char == "}")
        if char == "," and brace_depth == 0:
            path_list.append("")
        else:
            path_list[-1] += char
    return path_list


def require_empty(spark: SparkSession, output_path: str) -> None:
    """Raise if the output directory is not empty, since existing data must not be deleted."""
    if Folder(spark, output_path).names():
        raise FileExistsError(
            f"The output {output_path} is not empty. Clear it, or name another."
        )


def require_no_overlap(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str
) -> None:
    """Raise if the output directory contains an input or would be read as input by the next run."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs

    def split_segments(path: str) -> list[str]:
        return [segment for segment in Folder(spark, path).uri().split("/") if segment]

    def matches_segment(glob: str, segment: str) -> bool:
        return glob == segment or hadoop_fs.GlobPattern(glob).matches(segment)

    for path in split_paths(input_paths):
        for glob in hadoop_fs.GlobExpander.expand(path):
            # The paths overlap if the shorter one matches a prefix of the longer, segment by segment.
            if all(
                map(matches_segment, split_segments(glob), split_segments(output_path))
            ):
                raise ValueError(f"The output {output_path} overlaps the input {path}")
