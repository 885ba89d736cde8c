import math
import random
from collections import Counter

import pytest

from pairstats.functions.scores import chi_square_tail
from pairstats.operators import association, collocation
from pairstats.plans import collocations as queries
from tests.support import brute
from tests.support.frames import assert_same_rows, rows

BIGRAM_SCHEMA = "source string, target string"
WORDS = "red fox ran off red hen ran".split()
OBSERVED_PAIRS = [*zip(WORDS, WORDS[1:]), ("red", "fox"), ("red", "hen")]


def make_counts_df(spark, counts):
    records = [(*pair, count) for pair, count in counts.items()]
    return spark.createDataFrame(records, f"{BIGRAM_SCHEMA}, pair_count bigint")


def compute_g2_scores(spark, contingency_tables):
    cells_df = spark.createDataFrame(
        contingency_tables, "k11 bigint, k12 bigint, k21 bigint, k22 bigint"
    )
    return [score for (score,) in rows(collocation.g2_score(cells_df), "score")]


def test_ranks_pairs_by_g2(spark):
    scored_df = collocation.collocations_g2(
        spark.createDataFrame(OBSERVED_PAIRS, BIGRAM_SCHEMA), support=1
    )
    assert rows(collocation.sort_by_score(scored_df)) == [
        ("off", "red", 6.02832258),
        ("ran", "off", 6.02832258),
        ("red", "fox", 3.45218487),
        ("red", "hen", 3.45218487),
        ("fox", "ran", 3.25573386),
        ("hen", "ran", 3.25573386),
    ]


def test_thresholds_are_inclusive_and_do_not_affect_scores(spark):
    bigrams_df = spark.createDataFrame(OBSERVED_PAIRS, BIGRAM_SCHEMA)
    filtered_df = collocation.collocations_g2(bigrams_df, support=2, llr=3.45218487)
    assert sorted(rows(filtered_df)) == [
        ("red", "fox", 3.45218487),
        ("red", "hen", 3.45218487),
    ]
    assert collocation.collocations_g2(bigrams_df, support=2, llr=3.45218488).isEmpty()


def test_frequency_is_relative_to_valid_pair_count(spark):
    observed = [
        ("a", "b"),
        ("a", "b"),
        ("b", "a"),
        ("", "  "),
        (" ", "a"),
        ("a", " "),
        (None, "a"),
    ]
    freq_df = collocation.collocations_freq(
        spark.createDataFrame(observed, BIGRAM_SCHEMA)
    )
    assert sorted(rows(freq_df)) == [
        ("", "  ", 0.25),
        ("a", "b", 0.5),
        ("b", "a", 0.25),
    ]


def test_g2_matches_known_values(spark):
    expected = {
        (1, 0, 0, 1): 2.77258872,
        (10, 0, 0, 10): 27.72588722,
        (5, 5, 5, 5): 0.0,
        (9, 1, 1, 9): 14.72256829,
        (1, 9, 9, 1): 14.72256829,
        (3, 0, 0, 0): 0.0,
    }
    assert compute_g2_scores(spark, list(expected)) == list(expected.values())


@pytest.mark.parametrize("total", [10**4, 10**8, 10**13])
def test_g2_is_numerically_stable_for_large_totals(spark, total):
    rng = random.Random(total)
    tables = [
        (rng.randint(0, 9), rng.randint(0, 999), rng.randint(1, 999), total)
        for _ in range(99)
    ]
    expected = pytest.approx([brute.g2(*cells) for cells in tables], rel=0, abs=1.1e-8)
    assert compute_g2_scores(spark, tables) == expected
    assert compute_g2_scores(spark, [(a, c, b, d) for a, b, c, d in tables]) == expected


def test_chi_square_tail_matches_erfc(spark):
    statistics = [
        0.0,
        1e-8,
        0.01,
        1.0,
        3.84,
        6.63,
        10.83,
        50.0,
        78.9,
        79.0,
        400.0,
        1400.0,
        1e6,
    ]
    df = spark.createDataFrame([(value,) for value in statistics], "x double")
    p_values = [p_value for (p_value,) in rows(df, chi_square_tail("x"))]
    expected = [math.erfc(math.sqrt(value / 2)) for value in statistics]
    assert p_values == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_significant_pairs_follow_benjamini_hochberg(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = brute.scored(brute.pair_counts(data_dir))
    candidates = [
        (*pair, count, score)
        for pair, (count, score, _) in scored.items()
        if count >= 2
    ]
    candidates.sort(key=lambda row: -row[3])
    cutoff_rank = max(
        rank
        for rank, row in enumerate(candidates, 1)
        if math.erfc(math.sqrt(row[3] / 2)) <= 0.01 * rank / len(candidates)
    )
    assert cutoff_rank < len(candidates)
    assert_same_rows(
        rows(queries.significant_pairs(spark, data_dir)), candidates[:cutoff_rank]
    )


def test_independent_pairs_are_not_significant(spark):
    uniform_counts = Counter(
        {(source, target): 5 for source in "abc" for target in "xyz"}
    )
    assert association.significant_pairs(
        make_counts_df(spark, uniform_counts)
    ).isEmpty()
    sweep = rows(association.threshold_sweep(make_counts_df(spark, uniform_counts)))
    assert [row[2:] for row in sweep] == [(0, 0, 0)] * 25


def test_underrepresented_pair_thresholds_are_inclusive(spark):
    counts_df = make_counts_df(spark, {("a", "x"): 10, ("b", "y"): 10})
    underrepresented_df = association.find_underrepresented_pairs(counts_df).drop(
        "score"
    )
    assert sorted(rows(underrepresented_df)) == [("a", "y", 0, 5.0), ("b", "x", 0, 5.0)]


def test_count_products_beyond_64_bits_do_not_overflow(spark):
    scale = 10**12
    counts = {
        ("a", "x"): 7 * scale,
        ("a", "y"): scale,
        ("b", "x"): scale,
        ("b", "y"): 7 * scale,
    }
    underrepresented_df = association.find_underrepresented_pairs(
        make_counts_df(spark, counts)
    )
    assert sorted(rows(underrepresented_df, "source", "target")) == [
        ("a", "y"),
        ("b", "x"),
    ]
    measures = association.association_measures(make_counts_df(spark, counts)).collect()
    assert len(measures) == 4
    for row in measures:
        assert (row.signed_g2 > 0) == (row.pmi > 0) == (row.pair_count > scale)
        assert row.chi_square == pytest.approx(9 * scale)
