import re
from hashlib import sha256

from pairstats.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    id_order,
)
from tests.support.frames import (
    assert_same_rows,
    get_executed_operators,
    largest_task_share,
    rows,
)

# Texts that diverge at each refinement step, including a long one that differs only at the end.
ROWS = EDGE_CASE_ROWS + [
    (10, "one two"),
    (11, "one\r\n\x0b\x0c two"),
    (12, "one two "),
    (13, "One two"),
    (14, LONG_TEXT[:-1] + "!"),
    (15, LONG_TEXT.replace(" ", "\n")),
]


def expected_dedup_rows(docs):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in docs
    ]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = min(group, key=id_order)
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            text.encode()
        ).hexdigest()


def test_duplicate_groups_match_brute_force(spark, any_size):
    assert_same_rows(
        rows(find_exact_duplicates(make_docs_df(spark, ROWS))),
        expected_dedup_rows(ROWS),
    )


def test_keeps_one_unmodified_row_per_group(spark, any_size):
    docs = make_docs_df(spark, ROWS)
    kept_rows = {
        row for row, dedup_row in zip(ROWS, expected_dedup_rows(ROWS)) if dedup_row[3]
    }
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        rows(result),
        [(*row, None, *["extra"] * len(CONFLICTING_COLUMNS)) for row in kept_rows],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(find_exact_duplicates(no_docs)) == []


def test_large_group_does_not_skew_tasks_or_use_python_udfs(spark, as_if_large):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id < 3000, 'same', string(id)) AS text"
    )
    result = find_exact_duplicates(docs)
    assert not [
        name
        for name in get_executed_operators(result)
        if re.search("Python|Pandas|Arrow", name)
    ]
    assert largest_task_share(result.where("group_size = 3000")) < 0.25
