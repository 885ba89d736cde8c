"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy
import pytest

from pairstats.operators import sketches
from pairstats.operators.cooccurrence import cooccurrence_matrix
from tests.support import brute
from tests.support.frames import rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_sequences(data_dir):
    return [entry.children for entry in brute.entries(data_dir)]


def assert_frequent_pairs(actual, exact_counts, total):
    estimates = {(source, target): estimate for source, target, estimate, _ in actual}
    assert len(estimates) == len(actual)
    assert {row[3] for row in actual} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count * 2000 >= total
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.0004 * total
        assert 0 <= estimate - exact_counts[pair] <= 0.0001 * total


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    bigrams_df = spark.range(600_000).selectExpr(
        "IF(id % 2000 = 0, '1:', IF(id % 3000 = 1, '', string(id))) AS source",
        "'a b' AS target",
    )
    exact_counts = Counter({("1:", "a b"): 300, ("", "a b"): 200})
    assert_frequent_pairs(
        rows(sketches.frequent_pairs(bigrams_df)), exact_counts, 600_000
    )


def exact_cosines(sequences):
    """Return ``{word: {other: cosine}}`` for words whose co-occurrence counts sum to at least 20."""
    counts = brute.matrix(sequences, 2)
    features = sorted({word for word, _ in counts})
    vectors = {
        word: [counts[word, feature] for feature in features] for word in features
    }
    words = [word for word in features if sum(vectors[word]) >= 20]
    unit_vectors = numpy.array(
        [vectors[word] / numpy.linalg.norm(vectors[word]) for word in words]
    )
    return {
        word: {
            other: cosine
            for other, cosine in zip(words, row)
            if other != word and cosine > 0
        }
        for word, row in zip(words, unit_vectors @ unit_vectors.T)
    }


def hit_rate(actual, expected):
    actual_cosines = defaultdict(list)
    for word, other, cosine in actual:
        assert cosine == pytest.approx(expected[word][other], abs=1e-12)
        actual_cosines[word].append(cosine)
    assert len({row[:2] for row in actual}) == len(actual)
    hits = 0
    for word, cosines in expected.items():
        top_cosines = sorted(cosines.values(), reverse=True)[:5]
        assert sorted(actual_cosines[word], reverse=True) == pytest.approx(
            top_cosines, abs=1e-12
        )
        hits += sum(
            cosine >= top_cosines[-1] - 1e-12 for cosine in actual_cosines[word]
        )
    return hits / len(actual)
