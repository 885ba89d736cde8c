"""Tests that the table operators work on arbitrary schemas, not just the battles table."""

from datetime import datetime

from pairstats.functions import times
from pairstats.operators import tables
from tests.support.frames import assert_same_rows, rows


def test_profile_handles_special_column_names_and_mixed_types(spark):
    values = [(9, "", None), (10, "\U0001f600\U0001f600", None), (None, "", None)]
    df = spark.createDataFrame(values, "`a.b` int, `c d` string, unused date")
    assert sorted(rows(tables.table_profile(df))) == [
        ("a.b", 3, 1, 2, "10", 1, 2),
        ("c d", 3, 0, 2, "", 2, 2),
        ("unused", 3, 3, 0, None, 0, None),
    ]
    assert sorted(rows(tables.table_profile(df.limit(0)))) == [
        (name, 0, 0, 0, None, 0, None) for name in df.columns
    ]


def test_preview_preserves_value_counts_order(spark):
    df = spark.createDataFrame(
        [(king,) for king in ["b", "a", None, "c", "c"]], "king string"
    )
    assert rows(tables.preview(tables.value_counts(df, "king"), 3)) == [
        ("c", 2),
        (None, 1),
        ("a", 1),
    ]


def test_projection_casts_types_and_format_rows_renders_null(spark):
    df = spark.createDataFrame(
        [("007", None, "unread")], "id string, king string, note string"
    )
    typed_df = tables.typed_projection(df, "id int, king string")
    assert rows(tables.format_rows(typed_df, "%s by %s", "id", "king")) == [
        (7, None, "7 by null")
    ]


def test_upsert_replaces_whole_rows(spark):
    schema = "id int, value string"
    target_df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    updates_df = spark.createDataFrame([(2, None), (3, "c"), (4, None)], schema)
    assert_same_rows(
        rows(tables.upsert(target_df, updates_df, ["id"])),
        [
            (1, "a", "kept"),
            (2, None, "updated"),
            (3, "c", "updated"),
            (4, None, "inserted"),
        ],
    )


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 1, 5)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    df = spark.createDataFrame([(dst_gap_ts,), (pre_epoch_ts,)], "moment timestamp_ntz")
    time_cols = [
        fn("moment") for fn in (times.epoch_micros, times.hour_start, times.week_start)
    ]
    for ts, micros, hour, monday in rows(df, "moment", *time_cols):
        assert micros == times.to_micros(ts - datetime(1970, 1, 1))
        assert hour == ts.replace(minute=0, second=0, microsecond=0)
        assert (ts.date() - monday).days == ts.weekday()
