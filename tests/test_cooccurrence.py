import random
from collections import Counter

import pytest

from pairstats.operators import baskets, cooccurrence
from tests.support import brute
from tests.support.frames import assert_same_rows, make_entries_df, rows


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    words = [None, "", "hub", "hub", "hub", *"abcdefgh"]
    return [rng.choices(words, k=rng.choice([0, 1, 2, 3, 12])) for _ in range(60)]


@pytest.fixture(scope="module")
def entries(spark, sequences):
    return make_entries_df(
        spark, [("p", None), *(("p", children) for children in sequences)]
    )


def test_counts_self_pairs_twice_and_excludes_parent(spark):
    neighbors_df = cooccurrence.cooccurrence(
        make_entries_df(spark, [("p", ["a", "a", "b"])]), threshold=0
    )
    assert sorted(rows(neighbors_df)) == [
        ("a", "a", 2, 1),
        ("a", "b", 1, 2),
        ("b", "a", 1, 1),
    ]


@pytest.mark.parametrize(
    "window, threshold, top",
    [(1, 1, 5), (2, 0, 99), (3, 9, 2), (2**40, 1, 2000)]
    + [(0, 0, 5), (-1, 0, 5), (1, 0, 0), (1, 0, -1)],
)
def test_top_neighbors_match_brute_force(entries, sequences, window, threshold, top):
    expected = brute.top_neighbors(brute.matrix(sequences, window), threshold, top)
    assert_same_rows(
        rows(cooccurrence.cooccurrence(entries, window, threshold, top)), expected
    )


def test_matrix_matches_neighbor_pair_counts(entries, sequences):
    expected = [(*pair, count) for pair, count in brute.matrix(sequences, 2).items()]
    counts_df = cooccurrence.pair_counts(cooccurrence.neighbor_pairs(entries, 2))
    assert_same_rows(rows(counts_df), expected)
    assert_same_rows(
        rows(cooccurrence.cooccurrence_matrix(entries.repartition(7), 2)), expected
    )


def test_paginates_long_neighbor_lists(spark, as_if_large):
    scored = [("hub", f"n{n:02d}", n % 5) for n in range(25)] + [("rare", "hub", 2)]
    df = spark.createDataFrame(scored, "word string, neighbor string, score bigint")
    pages_df = cooccurrence.neighbor_lists(df, page_size=10)
    ranked = sorted((row[1:] for row in scored[:-1]), key=lambda row: (-row[1], row[0]))
    assert sorted(rows(pages_df)) == [
        *(("hub", page, ranked[10 * page : 10 * page + 10]) for page in range(3)),
        ("rare", 0, [("hub", 2)]),
    ]
    expected_text = " ".join(f"{neighbor}:{score}" for neighbor, score in ranked)
    rendered_df = cooccurrence.render_neighbor_lists(pages_df)
    assert sorted(rows(rendered_df)) == [
        ("hub", 25, 50, expected_text),
        ("rare", 1, 2, "hub:2"),
    ]


@pytest.mark.parametrize(
    "narrow_width, threshold, top", [(1000, 1, 5), (6, 1, 5), (6, 0, 2), (0, 1, 3)]
)
def test_basket_neighbors_are_exact_for_any_width_cutoff(
    spark, narrow_width, threshold, top
):
    rng = random.Random(narrow_width + top)
    words = [f"w{n:02d}" for n in range(90)]
    contents = [rng.choices(words, k=rng.randint(1, 5)) for _ in range(80)]
    contents += [["hub", "twin", *rng.choices(words[:20], k=9)] for _ in range(40)]
    contents += [words, words[30:], words[50:] * 2, ["hub", *words[:60]]]
    records = [
        (basket_id, [*basket, None]) for basket_id, basket in enumerate(contents)
    ] + [(-1, None)]
    df = spark.createDataFrame(records, "basket int, words array<string>")

    basket_counts = Counter(
        pair for basket in contents for pair in brute.matrix([basket], 999)
    )
    top_rows = brute.top_neighbors(brute.matrix(contents, 999), threshold, top)
    expected = [
        (a, b, score, basket_counts[a, b], rank) for a, b, score, rank in top_rows
    ]
    neighbors_df = baskets.top_neighbors_from_arrays(df, threshold, top, narrow_width)
    assert_same_rows(rows(neighbors_df), expected)


def test_large_baskets_avoid_quadratic_pair_explosion(spark):
    items_df = spark.range(120_000).selectExpr("id % 2 AS basket", "id DIV 2 AS word")
    neighbors_df = baskets.top_neighbors_from_rows(items_df, top=2)
    counts_df = neighbors_df.groupBy("neighbor", "score").count()
    assert sorted(rows(counts_df)) == [(0, 2, 59_999), (1, 2, 59_999), (2, 2, 2)]


def test_partially_overlapping_wide_baskets_are_exact_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("pairstats.operators.products.BLOCK_WORDS", 50)
    monkeypatch.setattr("pairstats.operators.products._BASKETS_PER_STEP", 5)
    rng = random.Random(8)
    contents = [rng.sample(range(300), 150) for _ in range(16)]
    df = spark.createDataFrame(
        list(enumerate(contents)), "basket int, words array<int>"
    )
    actual = rows(baskets.top_neighbors_from_arrays(df).drop("basket_count"))
    assert_same_rows(actual, brute.top_neighbors(brute.matrix(contents, 999)))
