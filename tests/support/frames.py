"""Helpers for building small DataFrames and inspecting results and query plans."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from pairstats.sources.outputs import resolve_paths


def make_lines_df(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def make_entries_df(spark, entries):
    """Build an entries DataFrame from ``(parent, children)`` tuples."""
    records = [(line_id, *entry) for line_id, entry in enumerate(entries)]
    return spark.createDataFrame(
        records, "line_id bigint, parent string, children array<string>"
    )


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def rows(df, *columns):
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing floats to differ by one rounding step."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_close = both_floats and math.isclose(
                left, right, rel_tol=1e-10, abs_tol=1.1e-8
            )
            assert is_close or left == right, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def list_part_files(output_dir):
    """List the part files of a directory, or of its current result, sorted by name."""
    (resolved_path,) = resolve_paths(SparkSession.getActiveSession(), str(output_dir))
    return sorted(Path(resolved_path.removeprefix("file:")).glob("part-*"))


def read_saved_lines(output_dir):
    """Read the lines of every file returned by :func:`list_part_files`."""
    texts = (path.read_text(encoding="utf-8") for path in list_part_files(output_dir))
    return [line for text in texts for line in text.split("\n")[:-1]]


def get_executed_operators(df):
    """Execute ``df`` and return its physical operator names, skipping reused subplans."""

    def walk_plan(node):
        name = node.nodeName()
        yield name
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif not name.startswith("Reused"):
            for subplans in (node.children(), node.subqueries()):
                for index in range(subplans.size()):
                    yield from walk_plan(subplans.apply(index))

    df.collect()
    return [name.strip() for name in walk_plan(df._jdf.queryExecution().executedPlan())]


def largest_task_share(df):
    """Return the fraction of rows in the final stage's largest partition, as a measure of skew."""
    partition_ids = [
        row[-1] for row in df.withColumn("_task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)
