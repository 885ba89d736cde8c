"""Check each query against its DuckDB SQL and pure Python reference implementations."""

import importlib
import importlib.util

import pytest

from pairstats.plans.catalog import named_queries
from tests.support import definitions
from tests.support.frames import assert_same_rows, rows, run_sql

QUERIES = named_queries()


def get_sql_statement(name):
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def assert_agreement(spark, name, data_dir):
    columns, expected = run_sql(data_dir, get_sql_statement(name))
    assert expected, "the tables should give the query something to return"
    result = QUERIES[name](spark, data_dir)
    assert result.columns == columns
    actual = rows(result)
    assert_same_rows(actual, expected)
    if hasattr(definitions, name):
        assert_same_rows(actual, getattr(definitions, name)(data_dir))


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_queries_match_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_agreement(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["collocations_g2", "collocations_freq", "cooccurrence", "table_report"]
)
def test_main_jobs_match_sql_on_larger_tables(spark, medium_dir, name, as_if_large):
    assert_agreement(spark, name, medium_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if hasattr(definitions, name) and not get_sql_statement(name)
    ],
)
def test_queries_without_sql_match_python_reference(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(getattr(definitions, name)(data_dir))
    assert expected
    assert_same_rows(rows(QUERIES[name](spark, data_dir)), expected)


def test_sessionization_matches_sql_without_aqe(spark, odd_dir, settings):
    settings({"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"})
    assert_agreement(spark, "stream_event_entries", odd_dir)
