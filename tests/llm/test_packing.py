import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairstats.llm.bin_completion import (
    best_fit_decreasing,
    min_bins_lower_bound,
    is_dominated,
    pack_bins,
)
from pairstats.llm.packing import assemble_sequences, pack_pieces
from pairstats.llm.queries import TOKENIZER_FILE
from pairstats.llm.tokenization import CachedWordEncoder, tokenize_pieces
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support.frames import assert_same_rows, rows


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def count_sequences(placements, capacity):
    """Count sequences, asserting ``(sequence_id, offset, length)`` rows are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_bin_count(sizes, capacity):
    """Return the optimal bin count, using dynamic programming over subsets of the items."""
    best = {0: (1, 0)}
    for mask in range(2 ** len(sizes) - 1):
        bins, load = best[mask]
        for item, size in enumerate(sizes):
            if not mask >> item & 1:
                state = (
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
                best[mask | 1 << item] = min(best.get(mask | 1 << item, state), state)
    return best[2 ** len(sizes) - 1][0]


def test_pack_bins_finds_optimal_bin_count():
    rng, num_improved = random.Random(0), 0
    for _ in range(600):
        low, high = rng.choice([(1, 100), (20, 50), (15, 40), (25, 60)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(7, 10))]
        bins = pack_bins(sizes, 100, 10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            min_bins_lower_bound(sizes, 100) <= len(bins) == min_bin_count(sizes, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert num_improved > 10


@pytest.mark.parametrize("steps", [0, 50, 1000, 50_000])
def test_step_limited_search_is_no_worse_than_best_fit(steps):
    sizes = random.Random(1).choices(range(300, 900), k=1500)
    bins = pack_bins(sizes, 2048, steps)
    assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (steps > 1000)


def test_dominance():
    assert (
        is_dominated([3, 4], 0, [7])
        and is_dominated([5], 2, [6])
        and is_dominated([5], 2, [1])
    )
    assert not is_dominated([5], 2, [3, 5, 8])


def test_cached_word_encoder_matches_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = CachedWordEncoder(tokenizer, cached_ids=200)
    fragments = [
        *"aZ9' \t\n\x0b\x1c\x00.Σİé\u0301\u00a0\u2003😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join), min_size=1, max_size=4
        )
    )
    @examples(max_examples=300, deadline=None)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1])):
            assert (
                actual_ids.tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match()


def test_whitespace_preserving_tokenizer_encodes_full_texts(odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    assert_same_rows(
        rows(tokenize_pieces(odd_docs, path, 0)), expected_pieces(EDGE_CASE_ROWS, path)
    )
    with pytest.raises(ValueError, match="white space"):
        tokenize_pieces(odd_docs, path, 0, by_word=True)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed_df = pack_pieces(
        tokenize_pieces(odd_docs, tokenizer_path(), 0, by_word=True)
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    pieces = [
        (*piece, length, bytes(sequences[sequence_id][4 * offset :][: 4 * length]))
        for *piece, length, _, sequence_id, offset in rows(packed_df)
    ]
    assert_same_rows(pieces, expected_pieces(EDGE_CASE_ROWS, tokenizer_path()))


def test_sequence_ids_do_not_collide_across_shards_or_duplicate_keys(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    pieces_df = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS doc_id",
        "0 AS piece",
        "1 + pmod(hash(doc_id), 90) AS length",
    )
    packed = rows(
        pack_pieces(pieces_df, 100, shards=6), "sequence_id", "offset", "length"
    )
    assert len(packed) == 3000
    assert count_sequences(packed, 100) < 1.1 * min_bins_lower_bound(
        [row[2] for row in packed], 100
    )


def test_sharded_packing_is_deterministic_and_no_worse_than_best_fit(spark, settings):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "int(pow(1.0076, pmod(hash(id), 1000))) AS length"
    )
    packed = sorted(rows(pack_pieces(pieces_df, shards=20)))
    baseline = best_fit_decreasing([row[2] for row in packed], 2048)
    assert count_sequences([(*row[3:], row[2]) for row in packed], 2048) <= len(
        baseline
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert sorted(rows(pack_pieces(pieces_df.repartition(5), shards=20))) == packed


def test_packing_handles_invalid_lengths_and_empty_input(spark, no_docs):
    edge_cases = [
        (1, 0, None, "x"),
        (2, 0, 0, "x"),
        (3, 0, 11, "x"),
        (None, None, 10, "x"),
    ]
    pieces_df = spark.createDataFrame(
        edge_cases, "doc_id bigint, piece int, length bigint, offset string"
    )
    expected = [(*row[:3], None, None) for row in edge_cases[:3]] + [
        (None, None, 10, 0, 0)
    ]
    assert_same_rows(rows(pack_pieces(pieces_df, 10)), expected)
    empty_df = pack_pieces(tokenize_pieces(no_docs, tokenizer_path(), 0))
    assert rows(empty_df) == rows(assemble_sequences(empty_df)) == []
