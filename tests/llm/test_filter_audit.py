import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import lit, when, xxhash64

from pairstats.llm import filter_audit
from pairstats.llm.filter_audit import audit_filters, evaluate_filters
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import assert_same_rows, largest_task_share, rows


def make_docs_df(spark, docs):
    schema = "doc_id bigint, lang string, text string"
    return add_conflicting_columns(
        spark.createDataFrame(docs, schema).coalesce(3)
    ).checkpoint()


def make_labels_df(spark, labels):
    return add_conflicting_columns(
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    )


def get_failed_filters(doc_id, text, docs):
    words = split_words(text)
    group_ids = [
        other_id for other_id, _, other_text in docs if (other_text or "") == text
    ]
    failure_flags = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        doc_id is not None
        and any(other_id is not None and other_id < doc_id for other_id in group_ids),
    ]
    return {name for name, fails in zip("ABCDE", failure_flags) if fails}


def brute_force_audit(docs, labels):
    """Yield the expected audit rows by applying every permutation of the filters sequentially."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    evaluated = [
        (lang or "", i, get_failed_filters(i, text or "", docs))
        for i, lang, text in docs
    ]
    for part in {row[0] for row in evaluated}:
        part_docs, report, shapley = (
            [row[1:] for row in evaluated if row[0] == part],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                failing = [failed for _, failed in part_docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                report.append((name, (part, order, step, *counts, *removed_by_label)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in report)


def test_all_filter_orders_match_brute_force(spark, any_size):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        *((unique_words[:n] * 2)[:100] for n in (79, 80)),
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "AÉ" + "😀" * 8,
        "A" + "😀" * 8,
        "a b",
        "a  b",
        "a b ",
    ]
    for seed in range(40):
        text = random_text(seed, rng.choice([20, 150]), rng.choice([30, 5000]))
        texts.append(rng.choice([text, text.upper()]) + rng.choice(["", "", *"#$%&*|"]))
    docs = [
        (100 + n, rng.choice(["en", "de", "", None]), rng.choice(texts))
        for n in range(150)
    ]
    docs += [(300 + n, "edge", text) for n, text in enumerate(texts[:9])]
    docs += [
        (doc_id, rng.choice(["en", None]), text) for doc_id, text in EDGE_CASE_ROWS
    ]
    ids = [row[0] for row in docs] + [999]
    labels = [(rng.choice(ids), *rng.choices([0, 1, None], k=2)) for _ in range(200)]
    report = audit_filters(
        make_docs_df(spark, docs), make_labels_df(spark, [*labels, (None, 1, 1)])
    )
    assert [dtype for _, dtype in report.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(rows(report), brute_force_audit(docs, labels))


def test_reports_failed_filters_per_document(spark):
    clean_text = " ".join(f"w{n}" for n in range(100))
    texts = [
        clean_text,
        clean_text,
        clean_text.upper(),
        f"{clean_text} #",
        f"{clean_text} {clean_text}",
    ]
    docs = [(100 + n, "en", text) for n, text in enumerate(texts)]
    docs += [(doc_id, None, text) for doc_id, text in EDGE_CASE_ROWS]
    evaluated = (
        (i, lang or "", get_failed_filters(i, text or "", docs))
        for i, lang, text in docs
    )
    expected = Counter(
        (i, part, "".join(sorted(failed))) for i, part, failed in evaluated
    )
    actual = Counter()
    for doc_id, part, doc_count, failed in rows(
        evaluate_filters(make_docs_df(spark, docs))
    ):
        actual[doc_id, part, failed] += doc_count
    assert actual == expected and {"", *"ABCDE"} <= {failed for _, _, failed in actual}


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = spark.createDataFrame(enumerate("abab"), "doc_id bigint, text string")
    colliding = texts.withColumn("hash", lit(0).cast("bigint"))
    assert sorted(
        rows(filter_audit._find_later_duplicates(colliding, colliding), "doc_id")
    ) == [(2,), (3,)]


def test_large_duplicate_group_does_not_skew_tasks(spark, as_if_large):
    texts = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id * (id % 2)) AS text"
    )
    hashed = texts.withColumn("hash", xxhash64("text"))
    duplicates = filter_audit._find_later_duplicates(hashed, hashed)
    assert duplicates.count() == 2999 and largest_task_share(duplicates) < 0.2


def test_custom_filters_and_grouping_column(spark):
    docs = make_docs_df(spark, [(1, "en", "x"), (2, "de", "x"), (3, "de", "y")])
    filters = {"x": lambda text, words: when(text == "x", True)}
    report = audit_filters(
        docs, make_labels_df(spark, []), filters, copy_filter="=", part="host"
    )
    assert sorted(rows(report, "part", "filter_order", "step", "kept", "shapley")) == [
        ("extra", "=x", 1, 2, 1),
        ("extra", "=x", 2, 1, 3),
        ("extra", "x=", 1, 1, 3),
        ("extra", "x=", 2, 1, 1),
    ]
    with pytest.raises(ValueError, match="different letters"):
        audit_filters(docs, make_labels_df(spark, []), copy_filter="A")


def test_empty_input_returns_no_rows(spark, no_docs):
    assert rows(audit_filters(no_docs, make_labels_df(spark, [(1, 1, 1)]))) == []
    assert rows(evaluate_filters(no_docs)) == []
