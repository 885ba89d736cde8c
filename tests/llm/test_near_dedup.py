from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pairstats.llm import near_dedup
from pairstats.llm.dart_minhash import compute_signatures
from pairstats.llm.near_dedup import NearDedupConfig, find_near_duplicates
from pairstats.llm.shingles import jaccard_similarity_matrix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs_df,
    replace_random_words,
    id_order,
    random_text,
    split_words,
)
from tests.support.frames import assert_same_rows, rows


def shingles(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def brute_force_near_dedup(docs):
    multisets = [shingles(text) for _, text in docs]
    sizes, labels = [multiset.total() for multiset in multisets], list(range(len(docs)))
    for left, right in combinations(range(len(docs)), 2):
        is_candidate = (
            0.7 < sizes[left] / sizes[right] < 1.4 and labels[left] != labels[right]
        )
        if (
            is_candidate
            and jaccard_similarity(multisets[left], multisets[right]) >= 0.8
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    for (doc_id, _), doc_label in zip(docs, labels):
        members = [
            other_id for (other_id, _), label in zip(docs, labels) if label == doc_label
        ]
        yield doc_id, min(members, key=id_order), len(members)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([2], [5]),
        ([0.2, 0.3], [0.1, 0.6]),
        ([1000, 1, 4], [700, 50, 4]),
        ([1] * 30000, [1] * 10000 + [0] * 20000),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    weights = np.array([left, right], float)
    doc_indices, elements = np.nonzero(weights)
    hashes = np.random.default_rng(1).integers(0, 2**64, len(left), np.uint64)
    left_sig, right_sig = compute_signatures(
        doc_indices, hashes[elements], weights[doc_indices, elements], 2, 4096
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(expected, abs=0.03)


def test_similarity_matrix_is_exact():
    texts = [random_text(seed, 3 * seed, vocabulary=2) for seed in range(25)] + [
        "A b",
        "a B",
    ]
    expected = [
        [jaccard_similarity(shingles(a), shingles(b)) for b in texts] for a in texts
    ]
    assert jaccard_similarity_matrix(pa.array(texts), 5).tolist() == expected


def test_edge_case_rows_transitive_matches_and_threshold(spark):
    base = random_text("edge", 104).split()
    chain = [
        " ".join(random_text("chain", 500).split()[9 * step :][:100])
        for step in range(30)
    ]
    docs = EDGE_CASE_ROWS + [(100 + step, text) for step, text in enumerate(chain)]
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    docs += [
        (20, " ".join(base)),
        (21, " ".join(base[:84]).upper()),
        (22, " ".join(base[-83:])),
    ]
    result = rows(find_near_duplicates(make_docs_df(spark, docs)))
    assert_same_rows([row[:3] for row in result], brute_force_near_dedup(docs))
    result_by_id = {row[0]: row[1:4] for row in result}
    assert [result_by_id[doc_id] for doc_id in (20, 21, 22, 129)] == [
        (20, 2, True),
        (20, 2, False),
        (22, 1, True),
        (100, 30, False),
    ]


def test_oversized_buckets_do_not_miss_duplicates(spark, as_if_large, monkeypatch):
    base = random_text("family", 200)
    passage = random_text("passage", 150)
    variants = [replace_random_words(base, seed, 1 + seed % 7) for seed in range(70)]
    shared_prefix_texts = [f"{passage} {random_text(seed, 50)}" for seed in range(90)]
    near_duplicates = [text + " more" for text in shared_prefix_texts[:45]]
    docs = list(enumerate(variants + shared_prefix_texts + near_duplicates))

    node_counts = []
    original_tile_pairs = near_dedup._tile_pairs

    def spy_tile_pairs(members, *args):
        node_counts.append(members.select("node").distinct().count())
        return original_tile_pairs(members, *args)

    monkeypatch.setattr(near_dedup, "_tile_pairs", spy_tile_pairs)
    # Short LSH bands produce oversized buckets, and each tile holds about four texts.
    config = NearDedupConfig(bands=8, band_rows=1, tile_shingles=5000)
    result = find_near_duplicates(make_docs_df(spark, docs), config)
    assert_same_rows(
        rows(result, "doc_id", "class_id", "class_size"), brute_force_near_dedup(docs)
    )
    # Shared-prefix texts with no near-duplicate are pruned before tile pairs are generated.
    assert 0 < node_counts[0] <= len(docs) - 45


def test_empty_input_returns_no_rows(no_docs):
    assert rows(find_near_duplicates(no_docs)) == []
