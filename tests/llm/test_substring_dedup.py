import pyarrow as pa
import pytest

from pairstats.llm import substring_dedup
from pairstats.llm.postings import PostingRouter
from pairstats.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import EDGE_CASE_ROWS, make_docs_df, random_text, split_words
from tests.support.frames import assert_same_rows, rows


def brute_force_substring_dedup(docs, window):
    def ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in ngrams(split_words(text)):
            first_doc_id.setdefault(ngram, doc_id)
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(ngrams(words)):
            if doc_id is not None and first_doc_id[ngram] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def summarize_result(result_df):
    result_rows = rows(result_df, "doc_id", "n_words", "n_removed", "text")
    return [(*row[:3], split_words(row[3])) for row in result_rows]


def test_edge_case_rows_match_brute_force(odd_docs, any_size):
    assert_same_rows(
        summarize_result(remove_repeated_passages(odd_docs)),
        brute_force_substring_dedup(EDGE_CASE_ROWS, 13),
    )


@pytest.mark.parametrize("range_bytes", [100, 300, 10**6])
def test_dense_repeats_match_brute_force(spark, range_bytes, monkeypatch):
    monkeypatch.setattr("pairstats.llm.postings.DIRECT_RANGES", 50)
    docs = [(i * 37 % 101, random_text(i, i, vocabulary=5)) for i in range(80)]
    result_df = remove_repeated_passages(
        make_docs_df(spark, docs), window=5, range_bytes=range_bytes
    )
    assert_same_rows(summarize_result(result_df), brute_force_substring_dedup(docs, 5))


def test_merges_windows_into_spans_and_preserves_remaining_whitespace(spark):
    docs_df = make_docs_df(
        spark, [(1, "a b c d . p q r p q r"), (2, "é\na b c\td p q r\nz a b c")]
    )
    result_df = remove_repeated_passages(docs_df, window=3).orderBy("doc_id")
    assert rows(result_df, "spans", "text") == [
        ([], "a b c d . p q r p q r"),
        ([(1, 8), (9, 12)], "é\n\nz "),
    ]


def test_frequent_window_does_not_skew_hash_ranges():
    batch = pa.record_batch({"doc_id": range(2000), "text": ["same " * 20] * 2000})
    (postings,) = substring_dedup._emit_window_postings(13, 50, PostingRouter(), batch)
    sizes = [len(blob) for blob in postings["hashes"].to_pylist()]
    assert max(sizes) < sum(sizes) / 20


@pytest.mark.parametrize("ranges", [100_000, 30_000_000])
def test_postings_stay_batched_with_many_hash_ranges(ranges):
    batch = pa.record_batch({"doc_id": [1], "text": [random_text(1, 700_000)]})
    (postings,) = substring_dedup._emit_window_postings(
        13, ranges, PostingRouter.to(ranges), batch
    )
    assert 700_000 / len(postings) > 100


def test_handles_empty_input_and_texts_shorter_than_window(spark, no_docs):
    assert rows(remove_repeated_passages(no_docs)) == []
    result_df = remove_repeated_passages(make_docs_df(spark, [(1, None), (2, "a b")]))
    assert_same_rows(rows(result_df), [(1, 0, 0, [], ""), (2, 2, 0, [], "a b")])
