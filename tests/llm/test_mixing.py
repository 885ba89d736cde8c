import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import product
from math import comb, prod

import numpy as np
import pytest

from pairstats.llm.mixing import DataMixture, MixConfig, cyclic_weights
from pairstats.llm.splitting_tree import SplittingTree, sample_hypergeometric, permute
from pairstats.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import assert_same_rows, largest_task_share, rows

SMALL_CONFIG = MixConfig(block_words=16, shard_blocks=10, strip_sources=3)
WEIGHTS = {"big": 1, "middle": 2, "small": 3, "tiny": 3, "blank": 2, "": 1, None: 2}


def make_docs_df(spark, docs):
    schema = "doc_id bigint, source string, text string"
    return add_conflicting_columns(
        spark.createDataFrame(docs, schema).coalesce(3)
    ).checkpoint()


def make_weights_df(spark, weights):
    weight_rows = [
        (source, None if weight is None else float(weight))
        for source, weight in weights
    ]
    return spark.createDataFrame(weight_rows, "source string, weight double")


def compute_exact_targets(sizes, weights, budget):
    """Compute target word counts as exact fractions, capping one source at a time at 3 epochs."""
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(budget) * sum(sizes.values())
    uncapped = {source: weights[source] for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if targets[source] > 3 * sizes[source]
        ]
        if not over_cap:
            break
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        remaining -= targets[over_cap[0]]
        del uncapped[over_cap[0]]
    return targets


def assert_usage(usage, docs, weights, budget=1):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    targets = compute_exact_targets(sizes, weights, budget)
    actual = usage.collect()
    expected = [
        (i, len(split_words(text)), sizes[s], float(targets[s]), s)
        for i, s, text in docs
    ]
    assert_same_rows([(*row[:4], row.source) for row in actual], expected)
    for row in actual:
        sampled_words[row.source] += row.taken
        epochs = targets[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    sources = (
        ["big"] * 90 + ["middle"] * 20 + ["small"] * 9 + ["tiny", "", ""] + [None] * 15
    )
    random_docs = [
        (n, source, random_text(n, rng.randint(1, 60)))
        for n, source in enumerate(sources)
    ]
    return random_docs + [
        (-1, "blank", " "),
        (-2, "big", " two\n\nlines\t"),
        (-3, "unweighted", "a b"),
    ]


def test_shards_match_targets_with_disjoint_blocks(spark, docs, any_size, monkeypatch):
    monkeypatch.setattr("pairstats.llm.mixing._TASK_BLOCKS", 40)
    mix = DataMixture(
        make_docs_df(spark, docs), make_weights_df(spark, WEIGHTS.items()), SMALL_CONFIG
    )
    usage = mix.usage().checkpoint()
    assert_usage(usage, docs, WEIGHTS)

    words = {doc_id: split_words(text) for doc_id, _, text in docs}
    block_sizes = Counter()
    seen = Counter()
    slots = defaultdict(set)
    for piece in sorted(mix.texts().collect(), key=lambda piece: piece.offset):
        assert (
            split_words(piece.text)
            == words[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == block_sizes[piece.shard, piece.slot, piece.source]
        block_sizes[piece.shard, piece.slot, piece.source] += len(
            split_words(piece.text)
        )
        seen.update(
            (piece.doc_id, piece.start + n, piece.epoch) for n in range(piece.length)
        )
        slots[piece.shard].add(piece.slot)
    assert set(seen.values()) == {1}
    assert Counter(word_key[0] for word_key in seen) == Counter(
        dict(rows(usage, "doc_id", "taken"))
    )
    assert max(block_sizes.values()) == 16 and sum(
        n < 16 for n in block_sizes.values()
    ) <= 3 * len(WEIGHTS)
    assert sum(map(len, slots.values())) == len(block_sizes) and slots.keys() == set(
        range(len(slots))
    )
    assert all(
        used_slots in (set(range(9)), set(range(10))) for used_slots in slots.values()
    )


def test_mix_depends_on_seed_but_not_input_order(spark, docs, tmp_path):
    weights = make_weights_df(spark, WEIGHTS.items())
    baseline = rows(
        DataMixture(make_docs_df(spark, docs), weights, SMALL_CONFIG).pieces()
    )
    for seed, should_match in ((-1, False), (0, True)):
        shuffled = make_docs_df(spark, docs[::-1]).repartition(5)
        DataMixture(shuffled, weights, replace(SMALL_CONFIG, seed=seed)).write(
            str(tmp_path)
        )
        written = read_table(spark, str(tmp_path))
        pieces = rows(written, "shard", *written.columns[:-2])
        assert (Counter(pieces) == Counter(baseline)) == should_match
    assert [p for p in pieces if p[0] == 0] == sorted(p for p in baseline if p[0] == 0)


@pytest.mark.parametrize("budget", [0.3, 9])
def test_edge_case_rows_and_weights(spark, budget):
    docs = [(i, "long" if i == 4 else None, text) for i, text in EDGE_CASE_ROWS]
    docs += [
        (20 + n, source, "some words")
        for n, source in enumerate(["nan", "minus", "unset"])
    ]
    weights = [
        ("long", 1),
        (None, 1),
        (None, 2),
        ("nan", "nan"),
        ("minus", -1),
        ("unset", None),
    ]
    weights = make_weights_df(spark, [*weights, ("absent", 5)])
    mix = DataMixture(make_docs_df(spark, docs), weights, MixConfig(budget=budget))
    usage = mix.usage().checkpoint()
    assert_usage(usage, docs, {"long": 1, None: 3}, budget)
    total_words = sum(len(split_words(text)) for (text,) in rows(mix.texts(), "text"))
    assert total_words == sum(taken for (taken,) in rows(usage, "taken"))


def test_input_without_words_returns_no_pieces(spark):
    for docs in ([], [(1, "a", None)]):
        mix = DataMixture(make_docs_df(spark, docs), make_weights_df(spark, [("a", 1)]))
        assert rows(mix.usage()) == [(1, 0, 0, 0.0, 0, "a")] * len(docs)
        assert rows(mix.texts()) == []


def test_cyclic_weights_follow_code_point_order(spark):
    sources = ["", "B", "a", "\uff5e", "\U0001f600", None]
    docs = make_docs_df(spark, [(1, source, "") for source in sources[::-1] * 2])
    assert dict(rows(cyclic_weights(docs, [1, 2, 3, 4]))) == dict(
        zip(sources, [1, 2, 3, 4, 1, 2])
    )


def test_single_source_does_not_skew_tasks(spark, as_if_large):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'all' AS source", "'a b c' AS text"
    )
    mix = DataMixture(docs, make_weights_df(spark, [("all", 1)]), SMALL_CONFIG)
    assert (
        largest_task_share(mix._documents) < 0.3
        and largest_task_share(mix.pieces()) < 0.2
    )


def count_shuffled_text_rows(df):
    """Execute ``df`` and count the records written by shuffles that include a ``text`` column."""

    def count_in_subtree(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        shuffles_text = name == "Exchange" and "text" in node.schema().fieldNames()
        num_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return num_records + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_small_budget_shuffles_only_sampled_texts(spark, as_if_large):
    docs = make_docs_df(spark, [(n, "all", f"text {n} of many") for n in range(4000)])
    mix = DataMixture(
        docs, make_weights_df(spark, [("all", 1)]), replace(SMALL_CONFIG, budget=0.1)
    )
    assert 400 <= count_shuffled_text_rows(mix.texts()) < 440


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 0, 3, 2])
    trials = 20_000
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(trials)
    )
    assert len(frequencies) == 11
    for sample, observed in frequencies.items():
        expected = trials * prod(map(comb, counts, sample)) / comb(10, 4)
        assert sum(sample) == 4 and abs(observed - expected) < 4 * expected**0.5
    large_counts = np.array([10**12, 3 * 10**12, 1])
    assert sample_hypergeometric(rng, large_counts, 10**12).sum() == 10**12
    assert (
        sample_hypergeometric(rng, large_counts, large_counts.sum()).tolist()
        == large_counts.tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutes_blocks_and_keeps_partial_block_last(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        permute(indices, sizes, np.full(size + 1, key, np.uint64)) for key in (7, 2**63)
    )
    assert sorted(perm_a) == sorted(perm_b) == indices.tolist() and perm_a[-1] == size
    assert size < 16 or np.mean(perm_a == perm_b) < 0.3


def test_splitting_tree_matches_uniform_shuffle():
    strips = [np.array([2, 0, 1]), np.array([2])]
    trials = 1500
    arrangements = Counter()
    for seed in range(trials):
        tree, source_by_position = SplittingTree((3, 2), 3, seed), {}
        for strip, shards in product((0, 1), (range(2), range(2, 3))):
            for assignment in tree.deal(strip, strips[strip], shards):
                for slot, source in zip(assignment.slots, assignment.sources):
                    source_by_position[assignment.shard, slot] = strip, source
        arrangements[
            tuple(
                source_by_position[position] for position in sorted(source_by_position)
            )
        ] += 1
    # Three sources with 2, 1 and 2 blocks have 5! / (2! * 1! * 2!) = 30 distinct arrangements.
    assert len(arrangements) == 30
    assert all(abs(observed - trials / 30) < 28 for observed in arrangements.values())
