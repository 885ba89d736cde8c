"""Tests that the models outperform simple baselines on held-out data."""

import math
import random
from collections import Counter
from itertools import combinations, product
from statistics import mean

import numpy
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from pairstats.models.next_child import NextChildModel, predict_last_children
from pairstats.models.outcome import OutcomeModel
from pairstats.models.recommender import recommend_children
from pairstats.models.topics import TopicModel
from pairstats.plans import models
from pairstats.sources.tables import load_table
from tests.support import brute
from tests.support.frames import make_entries_df, rows


def test_next_child_model_beats_bigram_baseline(spark, medium_dir):
    training, held_out = brute.split_last_week(brute.entries(medium_dir))
    bigram_counts = Counter(
        bigram for e in training for bigram in zip(e.children, e.children[1:])
    )
    top_successor = {
        word: successor
        for word, successor, _, _ in brute.top_neighbors(
            bigram_counts, threshold=0, top=1
        )
    }
    test_sequences = {e.line_id: e.children for e in held_out if len(e.children) > 1}
    baseline_hits = sum(
        top_successor.get(children[-2]) == children[-1]
        for children in test_sequences.values()
    )

    predictions = rows(models.next_child_model(spark, medium_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        (n, c[-1]) for n, c in test_sequences.items()
    )
    assert {row[2] for row in predictions} <= {
        child for e in training for child in e.children
    }
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        > 1.5 * baseline_hits
    )


def test_saved_next_child_model_uses_context_and_falls_back(spark, tmp_path):
    training = [("p", ["a", "m", "x"]), ("p", ["b", "m", "y"]), ("q", ["m"])] * 3
    NextChildModel.fit(make_entries_df(spark, training)).save(str(tmp_path))
    test_df = make_entries_df(
        spark, [("p", ["a", "m"]), ("p", ["b", "m"]), ("new", ["new"]), ("new", [])]
    )
    predictions = NextChildModel.load(spark, str(tmp_path)).predict(test_df)
    assert sorted(rows(predictions, "line_id", "predicted")) == list(enumerate("xymm"))
    untrained_model = NextChildModel.fit(make_entries_df(spark, []))
    assert rows(untrained_model.predict(test_df), "predicted") == [(None,)] * 4


def test_predictions_match_when_model_is_too_large_to_broadcast(
    spark, request, odd_dir, tmp_path
):
    predictions = sorted(rows(models.next_child_model(spark, odd_dir)))
    request.getfixturevalue("as_if_large")
    assert (
        predictions
        == sorted(rows(models.next_child_model(spark, odd_dir, str(tmp_path))))
        != []
    )
    assert (
        NextChildModel.load(spark, str(tmp_path))
        .contexts.filter("kind = 'nothing'")
        .count()
        == 1
    )


def test_next_child_model_uses_context_with_many_low_probability_successors(spark):
    def make_entries(start, end):
        # The most frequent of the 400 successors has a 1.4% share. The parent carries no signal.
        successor_expr = "IF(pmod(hash(id, 1), 1000) < 12, 0, pmod(hash(id, 2), 400))"
        return spark.range(start, end).selectExpr(
            "id AS line_id",
            "string(pmod(hash(id, 3), 50)) AS parent",
            f"array(string(id % 20), concat(id % 20, '-', {successor_expr})) AS children",
        )

    model = NextChildModel.fit(make_entries(0, 200_000))
    predictions = rows(predict_last_children(model, make_entries(200_000, 220_000)))
    optimal_hits = sum(actual.endswith("-0") for _, actual, _ in predictions)
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        >= optimal_hits
        > 200
    )


def test_child_with_uniform_neighbor_distribution_yields_recommendations(spark):
    entries = [("", ["spread", f"n{number:03d}"]) for number in range(300)] + [
        ("p", ["spread"])
    ]
    entries += [(f"other{number}", ["popular"]) for number in range(5)]
    recommendations = recommend_children(make_entries_df(spark, entries), top=3).filter(
        "parent = 'p'"
    )
    assert sorted(rows(recommendations, "rank", "child")) == [
        (1, "n000"),
        (2, "n001"),
        (3, "n002"),
    ]


def test_recommender_beats_popularity_baseline(spark, medium_dir):
    training, held_out = brute.split_last_week(brute.entries(medium_dir))
    training_pairs = {(e.parent, child) for e in training for child in e.children}
    held_out_pairs = {(e.parent, child) for e in held_out for child in e.children}
    popularity = Counter(child for _, child in training_pairs)
    popular_children = sorted(popularity, key=lambda child: (-popularity[child], child))
    parents = {parent for parent, _ in training_pairs if parent}
    baseline_pairs = {
        (parent, child)
        for parent in parents
        for child in [
            child for child in popular_children if (parent, child) not in training_pairs
        ][:10]
    }

    recommendations = rows(models.child_recommender(spark, medium_dir))
    recommended_pairs = {(parent, child) for parent, _, child in recommendations}
    assert sorted(row[:2] for row in recommendations) == sorted(
        product(parents, range(1, 11))
    )
    assert len(recommended_pairs) == len(recommendations)
    assert (
        not recommended_pairs & training_pairs
        and {child for _, child in recommended_pairs} <= popularity.keys()
    )
    assert len(recommended_pairs & held_out_pairs) > 1.5 * len(
        baseline_pairs & held_out_pairs
    )


def test_recommendations_are_backfilled_from_low_ranked_candidates(spark):
    common_children = [f"c{n:04d}" for n in range(1500)]
    entries = [
        ("big", common_children),
        ("", common_children),
        ("", ["z1"]),
        ("", ["z2"]),
        ("all", [*common_children, "z1"]),
    ]
    recommendations = recommend_children(
        make_entries_df(spark, [*entries, ("all", ["z2"])])
    )
    assert sorted(rows(recommendations)) == [("big", 1, "z1"), ("big", 2, "z2")]


def unit_vectors(spark, data_dir):
    word_counts = Counter(
        child for entry in brute.entries(data_dir) for child in entry.children
    )
    vector_rows = rows(models.word_vectors(spark, data_dir))
    assert sorted(row[:2] for row in vector_rows) == sorted(
        item for item in word_counts.items() if item[1] >= 5
    )
    assert all(
        len(row[2]) == 32 and math.hypot(*row[2]) == pytest.approx(1)
        for row in vector_rows
    )
    return {word: numpy.array(vector) for word, _, vector in vector_rows}


def test_cooccurring_words_have_similar_vectors(spark, medium_dir):
    vectors = unit_vectors(spark, medium_dir)
    cooccurrences = brute.matrix(
        [entry.children for entry in brute.entries(medium_dir)], 1
    )
    pairs = list(combinations(vectors, 2))
    related_similarities = [
        vectors[a] @ vectors[b] for a, b in pairs if cooccurrences[a, b] >= 5
    ]
    unrelated_similarities = sorted(
        vectors[a] @ vectors[b] for a, b in pairs if not cooccurrences[a, b]
    )
    assert (
        numpy.searchsorted(unrelated_similarities, related_similarities).mean()
        / len(unrelated_similarities)
        > 0.9
    )


def test_word_without_neighbors_has_vector(spark, odd_dir):
    assert "lonely" in unit_vectors(spark, odd_dir)


def test_topic_model_recovers_planted_topics_in_unseen_entries_despite_hub(
    spark, tmp_path
):
    rng = random.Random(4)

    def sample_children(topic):
        return [f"{topic}{rng.randrange(6)}" for _ in range(6)]

    training = [("p", ["hub", *sample_children(topic)]) for topic in "abcdefgi" * 30]
    TopicModel.fit(make_entries_df(spark, training)).save(str(tmp_path))
    unseen = [
        ["hub", *sample_children("c")],
        sample_children("a") * 3 + sample_children("b"),
        ["new"],
        [],
    ]
    mixtures = TopicModel.load(spark, str(tmp_path)).mixes(
        make_entries_df(spark, zip("pppp", unseen))
    )
    topic_shares = sorted(rows(mixtures, "line_id", "topic", "share"))
    # The hub is also assigned a topic, but its weight is negligible.
    assert [row for row in topic_shares if row[2] > 0.01] == [
        (0, "c0", pytest.approx(1, abs=0.01)),
        (1, "a0", pytest.approx(0.75, abs=0.03)),
        (1, "b0", pytest.approx(0.25, abs=0.03)),
        (2, None, 1.0),
    ]


def test_children_that_cooccur_once_are_assigned_a_topic(spark):
    entries = make_entries_df(spark, [("p", ["a", "b"]), ("p", ["c", "d"])])
    assert sorted(rows(TopicModel.fit(entries).mixes(entries))) == [
        (0, "a", 1.0),
        (1, "c", 1.0),
    ]


def test_topic_shares_sum_to_one_for_every_entry_with_children(spark, odd_dir):
    totals = Counter()
    for line_id, _, share in rows(models.entry_topics(spark, odd_dir)):
        totals[line_id] += share
    assert totals == pytest.approx(
        {e.line_id: 1 for e in brute.entries(odd_dir) if e.children}
    )


def test_outcome_model_beats_win_rate_baseline(spark, medium_dir, tmp_path):
    battles = brute.table(medium_dir, "battles")
    outcomes = {
        battle["battle_number"]: battle["attacker_outcome"] for battle in battles
    }
    training_ids = {
        n for n, outcome in outcomes.items() if outcome in ("won", "lost") and n % 5
    }
    win_rate = mean(outcomes[number] == "won" for number in training_ids)

    predictions = rows(
        models.battle_outcome_model(spark, medium_dir, f"{tmp_path}/model")
    )
    assert sorted(row[0] for row in predictions) == sorted(
        outcomes.keys() - training_ids
    )
    labeled_predictions = [
        (row[1] == "won", row[2]) for row in predictions if row[1] in ("won", "lost")
    ]
    log_loss = mean(
        -math.log(probability if won else 1 - probability)
        for won, probability in labeled_predictions
    )
    assert log_loss < 0.9 * mean(
        -math.log(win_rate if won else 1 - win_rate) for won, _ in labeled_predictions
    )

    loaded_model = OutcomeModel.load(f"{tmp_path}/model")
    loaded_predictions = loaded_model.predict(load_table(spark, medium_dir, "battles"))
    assert {row[::2] for row in predictions} <= set(
        rows(loaded_predictions, "battle_number", "win_probability")
    )


@pytest.mark.parametrize("training", ["true", "attacker_outcome = 'won'", "false"])
def test_edge_case_battles_get_valid_probabilities_for_any_training_set(
    spark, odd_dir, training
):
    battles = load_table(spark, odd_dir, "battles")
    probabilities = rows(
        OutcomeModel.fit(battles.filter(training)).predict(battles), "win_probability"
    )
    assert len(probabilities) == battles.count()
    assert all(0 < probability < 1 for (probability,) in probabilities)


def test_outcome_model_works_after_session_uses_observation(spark, odd_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    probabilities = rows(models.battle_outcome_model(spark, odd_dir), "win_probability")
    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )
