import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairstats.llm import decontamination
from pairstats.llm.decontamination import find_contamination
from pairstats.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, get_executed_operators, rows

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def split_normalized_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, items, window=13):
    ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        id_str = "" if item_id is None else str(item_id)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_phrase[tuple(words[start : start + window])].add(id_str)
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ids_by_phrase)):
            for start in range(len(words) - size + 1):
                if (phrase := tuple(words[start : start + size])) in ids_by_phrase:
                    hits.update(range(start, start + size))
                    matched_ids |= ids_by_phrase[phrase]
        yield doc_id, len(words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    )


@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4), max_size=6),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    padded = np.array(
        [phrase + [0] * (4 - len(phrase)) for phrase in phrases], int
    ).reshape(-1, 4)
    matches = FMIndex(np.array(text, int), 5, sample_rate).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("period", [[1], [70_000, 3, 70_000]])
def test_suffix_array_sorts_periodic_text(period):
    text = period * 300 + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_edge_case_rows_and_items_match_brute_force(spark, odd_docs):
    suffix = ", ".join(LONG_TEXT.split()[-20:]).upper()
    items = [
        (10, suffix),
        (9, suffix),
        (9, "TAIL"),
        (None, "é 😀"),
        (3, None),
        (4, "?!"),
    ]
    # This item's words are consecutive only across a document boundary, so it must not match.
    items.append(
        (5, " ".join(random_text(6, 40).split()[-3:] + random_text(6, 40).split()[:3]))
    )
    result = find_contamination(odd_docs, make_benchmark_df(spark, items))
    assert_same_rows(
        rows(result, *COLUMNS), brute_force_contamination(EDGE_CASE_ROWS, items)
    )
    assert "Exchange" not in get_executed_operators(result)


@pytest.mark.parametrize("pass_blocks", [1, 2, 32])
def test_small_shards_and_blocks_match_brute_force(spark, monkeypatch, pass_blocks):
    monkeypatch.setattr(decontamination, "PASS_BLOCKS", pass_blocks)
    docs = [(i, random_text(i, i, vocabulary=6)) for i in range(60)]
    items = [(i % 7, random_text(-i, 2 + i, vocabulary=6)) for i in range(12)]
    result = find_contamination(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, items),
        4,
        shard_bytes=500,
        block_chars=120,
    )
    assert_same_rows(rows(result, *COLUMNS), brute_force_contamination(docs, items, 4))
    assert ("Scan parquet" in get_executed_operators(result)) == (pass_blocks < 32)


def test_shard_is_indexed_once_for_all_blocks(monkeypatch):
    index_builds = []
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda *args: index_builds.append(1) or FMIndex(*args),
    )
    blocks = [
        decontamination._PhraseBlock([(item_id, f"{item_id} z")], 13)
        for item_id in "abcd"
    ]
    broadcasts = [SimpleNamespace(value=block) for block in blocks]
    (result,) = decontamination._search_shard(
        broadcasts, pa.array(["a z x d z"]), *[pa.nulls(1)] * 2
    )
    assert (result[:4], index_builds) == ((5, 4, ["a", "d"], [(0, 2), (3, 5)]), [1])


def test_spans_and_contamination_threshold(spark):
    docs = [
        (1, "Zé: a-b, C! d e b"),
        (2, "a b c" + " x" * 57),
        (3, "a b c" + " x" * 58),
    ]
    benchmark = make_benchmark_df(spark, [(1, "a b"), (2, "b c"), (3, "e")])
    result = (
        find_contamination(make_docs_df(spark, docs), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert (result[0].spans, result[0].text) == ([(1, 4), (5, 6)], "Zé: ! d  b")
    assert [row.contaminated for row in result] == [True, True, False]


def test_empty_tables(spark, odd_docs, no_docs):
    assert rows(find_contamination(no_docs, make_benchmark_df(spark, [(1, "a")]))) == []
    result = find_contamination(odd_docs, make_benchmark_df(spark, []))
    assert_same_rows(
        rows(result, *COLUMNS), brute_force_contamination(EDGE_CASE_ROWS, [])
    )
