"""Tests for parsing and writing text formats. The malformed lines are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from pairstats.sources import sinks, text
from pairstats.sources.csv_records import read_csv_records
from tests.support import brute
from tests.support.frames import (
    assert_same_rows,
    make_lines_df,
    list_part_files,
    rows,
    read_saved_lines,
)


def test_read_pairs_uses_first_two_fields(spark):
    cases = {
        "a b": ("a", "b"),
        "a b ": ("a", "b"),
        "a b c": ("a", "b"),
        "a  b": ("a", ""),
        " a b": ("", "a"),
        "  a": ("", ""),
        **dict.fromkeys(["a", "a ", "a\tb", "a\u00a0b", "", "  ", None], (None, None)),
    }
    parsed_df = text.read_pairs(
        make_lines_df(spark, *cases), ("word", "neighbor"), "flag"
    )
    expected = [(*pair, pair[0] is None) for pair in cases.values()]
    assert rows(parsed_df, "word", "neighbor", "malformed") == expected


def test_read_entries_splits_on_ascii_whitespace(spark):
    cases = {
        "p a b ": ("p", ["a", "b"]),
        "p\ta\x0b\x0c b": ("p", ["a", "b"]),
        " p a": ("", ["p", "a"]),
        "p a\u3000b": ("p", ["a\u3000b"]),
        "p ": ("p", []),
        "  ": ("", []),
        "": ("", []),
    }
    parsed_df = text.read_entries(make_lines_df(spark, *cases))
    assert rows(parsed_df, "parent", "children") == list(cases.values())


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab \t\x0b\u00a0\u0085\U0001f600", max_size=7), min_size=60, max_size=90
    )
)
def test_parsers_match_reference_implementation(spark, lines):
    lines_df = make_lines_df(spark, *lines)
    pairs = [
        tuple(parts[:2]) for line in lines if len(parts := brute.fields(line, " ")) > 1
    ]
    assert (
        rows(text.read_pairs(lines_df, on_malformed="drop"), "source", "target")
        == pairs
    )
    entries = [brute.fields(line, "[\t-\r ]+") or [""] for line in lines]
    assert rows(text.read_entries(lines_df), "parent", "children") == [
        (f[0], f[1:]) for f in entries
    ]


def test_saved_scores_are_parsed_strictly(spark):
    cases = {
        "a,b,2": (2.0, 2),
        "a,b,-02,x": (-2.0, -2),
        ",b,+3": (3.0, 3),
        "1,000,5,2": (5.0, 5),
        "a,b,9223372036854775807": (2.0**63, 2**63 - 1),
        "a,b,9223372036854775808": (2.0**63, None),
        "a,b,1.0E-4": (0.0001, None),
        "a,b, 2 ": (2.0, None),
        **dict.fromkeys(["a,b", "a,,b,2", "a,b,\t2"], (None, None)),
        **dict.fromkeys(["a,b,NaN", "a,b,1e999", "a,b,2d"], (None, None)),
    }
    lines_df = make_lines_df(spark, *cases)
    float_scores = rows(text.read_scored_bigrams(lines_df, "flag"), "score")
    int_scores = rows(text.read_scored_pairs(lines_df, "flag"), "score")
    assert [a + b for a, b in zip(float_scores, int_scores)] == list(cases.values())


@pytest.mark.parametrize(
    "read", [text.read_pairs, text.read_scored_bigrams, text.read_scored_pairs]
)
def test_malformed_line_fails_job_by_default(spark, read):
    lines_df = make_lines_df(spark, "a b,c,1", "broken")
    with pytest.raises(PySparkException, match="Malformed line: 'broken'"):
        read(lines_df).count()
    assert read(lines_df, on_malformed="drop").count() == 1
    with pytest.raises(ValueError, match="on_malformed"):
        read(lines_df, on_malformed="repair")


def test_read_text_lines_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "one.txt").write_bytes(b"a b\r\n\nc d")
    (tmp_path / "nested" / "two.log").write_text("e f\n")

    def read_sorted_lines(path):
        return sorted(
            line for (line,) in rows(text.read_text_lines(spark, str(path)), "line")
        )

    assert read_sorted_lines(tmp_path / "one.txt") == ["", "a b", "c d"]
    assert read_sorted_lines(tmp_path) == ["", "a b", "c d", "e f"]
    assert read_sorted_lines(tmp_path / "*" / "*.log") == ["e f"]


def test_unpacked_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        "\ufeffa b",
        "\ufeffa b",
        "",
        " ",
        "\ufeff",
        "a\x00b",
        "x\u2028y",
        "\ufeffz",
    ]
    output_dir = sinks.unpack_lines(
        make_lines_df(spark, *lines), str(tmp_path / "lines")
    )
    assert sorted(rows(text.read_text_lines(spark, output_dir), "line")) == sorted(
        (line,) for line in lines
    )


def test_scored_bigrams_are_sorted_across_part_files_and_round_trip(
    spark, tmp_path, as_if_large
):
    scored_rows = [(f's"{n % 7}', f"t{n}", (n % 13) / 7e5) for n in range(300)]
    scored_df = spark.createDataFrame(
        scored_rows, "source string, target string, score double"
    )
    sinks.write_scored_bigrams(scored_df, str(tmp_path))
    assert len(list_part_files(tmp_path)) > 1
    written_rows = [line.split(",") for line in read_saved_lines(tmp_path)]
    expected = sorted(scored_rows, key=lambda row: (-row[2], row[0], row[1]))
    assert [
        (source, target, float(score)) for source, target, score in written_rows
    ] == expected
    reloaded_df = text.read_scored_bigrams(text.read_text_lines(spark, str(tmp_path)))
    assert sorted(rows(reloaded_df, *scored_df.columns)) == sorted(scored_rows)


def test_scored_pairs_are_grouped_by_word_and_sorted_by_score_desc(
    spark, tmp_path, as_if_large
):
    scored_rows = [(f"w{n % 9}", f"n{n}", n % 4 + 2**40) for n in range(90)]
    scored_df = spark.createDataFrame(
        scored_rows, "word string, neighbor string, score bigint"
    )
    sinks.write_scored_pairs(scored_df, str(tmp_path))
    written_rows = [line.split(",") for line in read_saved_lines(tmp_path)]
    words = list(dict.fromkeys(word for word, _, _ in written_rows))
    assert written_rows == sorted(
        written_rows, key=lambda row: (words.index(row[0]), -int(row[2]), row[1])
    )
    reloaded_df = text.read_scored_pairs(text.read_text_lines(spark, str(tmp_path)))
    assert_same_rows(rows(reloaded_df, *scored_df.columns), scored_rows)


def test_write_scored_pairs_rejects_nulls(spark, tmp_path):
    scored_df = spark.createDataFrame(
        [("a", None, 2)], "word string, neighbor string, score bigint"
    )
    with pytest.raises(Exception, match="Cannot save a null"):
        sinks.write_scored_pairs(scored_df, str(tmp_path))


def test_read_csv_records_assigns_first_matching_status(spark):
    long_note = 'x,""' * 20_000
    cases = {
        "a,1,2": ("ok", "a", 1, 2),
        '"a,""b""\\",+01,"-2"': ("ok", 'a,"b"\\', 1, -2),
        '"",1,': ("ok", None, 1, None),
        " ,4294967296,": ("ok", " ", 2**32, None),
        f'"{long_note}",1,': ("ok", 'x,"' * 20_000, 1, None),
        "a,1": ("bad_shape", None, None, None),
        "a,1,2,": ("bad_shape", None, None, None),
        'a"b,1,x': ("bad_shape", None, None, None),
        '"a" ,1,2': ("bad_shape", None, None, None),
        '"a,1,2': ("bad_shape", None, None, None),
        "a,,12k": ("bad_number", None, None, None),
        "a,1, 2": ("bad_number", None, None, None),
        "a,1,4294967296": ("bad_number", None, None, None),
        '"note","id","size"': ("bad_number", None, None, None),
        'a,"",2': ("no_key", None, None, None),
    }
    schema = StructType.fromDDL("note string, id bigint, size int")
    records_df = read_csv_records(
        make_lines_df(spark, "note,id,size", "", *cases), schema, "id"
    )
    assert rows(records_df, "status", *schema.names) == list(cases.values())
