"""Frequent itemsets, Jaccard similarity and phrase merging, checked against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from pairstats.operators.jaccard import similar_parents
from pairstats.operators.patterns import frequent_child_sets
from tests.support import brute
from tests.support.frames import assert_same_rows, make_entries_df, rows


@pytest.mark.parametrize("stripe_items", [64, 2])
def test_itemset_support_is_relative_to_non_empty_entries(
    spark, monkeypatch, stripe_items
):
    monkeypatch.setattr("pairstats.operators.patterns.STRIPE_ITEMS", stripe_items)
    rng = random.Random(5)
    child_lists = [rng.choices("aaabbcdefg", k=rng.randint(1, 9)) for _ in range(99)]
    child_lists.append([*"abcdefg", *(f"rare{n}" for n in range(5000))])
    support_counts = Counter(
        subset
        for children in child_lists
        for size in (2, 3, 4)
        for subset in combinations(sorted(set(children) & set("abcdefg")), size)
    )
    expected = [
        (" ".join(s), len(s), n, n / 100) for s, n in support_counts.items() if n >= 7
    ]
    entries = make_entries_df(
        spark, [("p", children) for children in child_lists + [[]] * 50]
    )
    assert_same_rows(
        rows(frequent_child_sets(entries, min_lines=2, min_share=0.07)), expected
    )


def test_long_entry_is_counted_without_enumerating_its_subsets(spark):
    children = [f"c{number}" for number in range(20_000)]
    child_lists = [[child] for child in children] + [children, ["c1", "c2", "c3"]]
    entries = make_entries_df(spark, [("p", child_list) for child_list in child_lists])
    actual = rows(
        frequent_child_sets(entries, min_lines=2, min_share=0), "children", "line_count"
    )
    assert sorted(actual) == [("c1 c2", 2), ("c1 c2 c3", 2), ("c1 c3", 2), ("c2 c3", 2)]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_parents_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(11)
    pool = ["hub"] * 9 + list("abcdefghijkl")
    sets = {
        f"p{n}": set(rng.choices([*pool, f"own{n}"], k=rng.randint(3, 16)))
        for n in range(70)
    }
    sets.update({"copy": set("abcde"), "twin": set("abcde"), "": set("abcde")})
    eligible = sorted(
        parent for parent, children in sets.items() if parent and len(children) >= 5
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible, 2)
    ]
    entries = make_entries_df(
        spark, [(parent, sorted(sets[parent]) * 2) for parent in sets]
    )
    expected = [row for row in overlaps if row[3] >= threshold]
    assert_same_rows(rows(similar_parents(entries, threshold)), expected)


def merge_phrases_once(documents):
    counts = Counter(pair for tokens in documents for pair in zip(tokens, tokens[1:]))
    significant_pairs = {
        pair
        for pair, (count, score, positively_associated) in brute.scored(counts).items()
        if count >= 5 and positively_associated and score >= 50
    }
    for tokens in documents:
        merged, pos = [], 0
        while pos < len(tokens):
            width = 2 if tuple(tokens[pos : pos + 2]) in significant_pairs else 1
            merged.append(" ".join(tokens[pos : pos + width]))
            pos += width
        yield merged
