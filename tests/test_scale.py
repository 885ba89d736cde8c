"""Query plan and partition size checks that operators scale to large, skewed input."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, lit

from pairstats.graph.adjacency import join_endpoint_labels, compose_labels
from pairstats.models.surprise import score_transition_surprisal
from pairstats.operators import collocation, cooccurrence, events, ordering, skew
from pairstats.operators.parcels import sum_by_shard
from pairstats.operators.patterns import frequent_child_runs
from pairstats.plans import battles, collocations, neighbors
from pairstats.workspace import store
from tests.support.frames import (
    assert_same_rows,
    get_executed_operators,
    largest_task_share,
    rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def grouped():
    """Return shuffled ``(group, place, value)`` rows, about half of them in one hot group."""
    rng = random.Random(1)
    groups = ["hot"] * 4 + [None, "", "a", "z"]
    data = [
        (rng.choice(groups), pos, rng.choice([None, "x", "y", "z"]))
        for pos in range(400)
    ]
    return rng.sample(data, len(data))


@pytest.fixture
def grouped_frame(spark, grouped):
    return spark.createDataFrame(grouped, "group string, place int, value string")


def ordered_groups(grouped):
    groups = defaultdict(list)
    for row in sorted(grouped, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.mark.parametrize(
    "query",
    [
        collocations.min_llr,
        collocations.association_measures,
        collocations.collocations_by_feed,
        collocations.relative_frequency,
        collocations.token_marginals,
        collocations.top_followers,
        collocations.trending_pairs,
        neighbors.neighbors_by_g2,
        neighbors.parent_child_g2,
        neighbors.mutual_neighbors,
    ],
)
def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(
    spark, small_dir, query
):
    plan = get_executed_operators(query(spark, small_dir))
    assert plan.count("Scan parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", " ".join(plan))


def test_window_group_limit_applies_before_and_after_shuffle(spark, small_dir):
    plan = get_executed_operators(neighbors.top_neighbors(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange") == 2


def test_typed_projection_prunes_unused_columns(spark, small_dir, capsys):
    battles.typed_projection(spark, small_dir).explain("formatted")
    columns = "battle_number:bigint,year:int,attacker_king:string,defender_king:string"
    assert f"ReadSchema: struct<{columns}>" in capsys.readouterr().out


def test_contingency_avoids_skew_on_hot_token(spark):
    counts = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS source",
        "IF(id % 3 = 1, 'hot', string(id)) AS target",
        "1L AS pair_count",
    )
    cells = collocation.contingency(counts)
    assert largest_task_share(cells) < 0.15
    marginals = Counter(rows(cells, "head_count", "tail_count"))
    assert marginals == {(10_000, 1): 10_000, (1, 10_000): 10_000, (1, 1): 10_000}


def test_suggestion_candidates_avoid_skew_on_child_shared_by_all_parents(
    spark, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    parent_child_df = store(
        spark.range(60_000).selectExpr("string(id) AS parent", "'hub' AS child")
    )
    neighbors_df = spark.range(2).selectExpr(
        "'hub' AS word", "string(id) AS neighbor", "id + 5 AS score"
    )
    candidates = cooccurrence.generate_suggestion_candidates(
        parent_child_df, neighbors_df
    )
    assert dict(rows(candidates.groupBy("score").count())) == {5: 59_999, 6: 59_999}
    assert largest_task_share(candidates) < 0.25


def test_sessionization_avoids_skew_on_single_user_burst(spark):
    burst = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS user_id",
        "timestamp_ntz '2025-03-03' AS ts",
        "id AS event_id",
    )
    sessionized = events.with_sessions(burst)
    assert rows(sessionized.groupBy("session_end").count(), "count") == [(6000,)]
    assert largest_task_share(sessionized) < 0.2


def test_compose_labels_avoids_skew_on_hot_label(spark):
    labels = spark.range(6000).selectExpr(
        "id AS node", "IF(id % 2 = 0, 0, id) AS label"
    )
    merged = compose_labels(
        labels, spark.range(6000).selectExpr("id AS node", "-id AS label")
    )
    assert sorted(rows(merged)) == [(node, -node * (node % 2)) for node in range(6000)]
    assert largest_task_share(merged) < 0.2


@pytest.mark.parametrize("weight", [None, "rows"])
def test_skew_aware_join_distributes_hot_key_without_aqe(spark, settings, weight):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(6000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = store(
        spark.range(5000).selectExpr("id AS key", "IF(id = 0, 3000, 1) AS rows")
    )
    joined = skew.join_skew_aware(skewed_df, lookup_df, ["key"], weight)
    assert sorted(rows(joined)) == sorted(rows(skewed_df.join(lookup_df, "key")))
    assert largest_task_share(joined) < 0.2


def test_endpoint_label_join_avoids_skew_on_hub_node(spark):
    edges = spark.range(6000).selectExpr("id AS src", "IF(id % 2 = 0, 0, id) AS dst")
    labelled = join_endpoint_labels(
        edges, spark.range(6000).selectExpr("id AS node", "-id AS label")
    )
    assert labelled.filter("src_label = -src AND dst_label = -dst").count() == 6000
    assert largest_task_share(labelled) < 0.2


@pytest.mark.parametrize(
    "max_words, most_passed", [(skew.MAX_BLOOM_FILTER_WORDS, 1400), (2, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_passed
):
    keys = spark.range(20_000).selectExpr("string(id) AS key")
    lookup_df = store(keys.filter("key % 20 = 0").withColumn("weight", lit(1)))
    filtered_df = skew.screen(keys, lookup_df, ["key"], max_words)
    assert set(rows(lookup_df, "key")) <= set(rows(filtered_df))
    assert filtered_df.count() <= most_passed
    assert_same_rows(
        rows(skew.join_prefiltered(keys, lookup_df, ["key"], "weight")), rows(lookup_df)
    )


def test_surprisal_scoring_avoids_skew_on_unseen_hot_transition(spark):
    training = spark.range(10).selectExpr("array('a', 'b') AS children")
    children = "IF(id % 2 = 0, array('new', 'hot'), array('a', string(id))) AS children"
    transitions = score_transition_surprisal(
        training, spark.range(6000).selectExpr("id AS line_id", children)
    )
    assert largest_task_share(transitions) < 0.2
    inverse_prob_counts = Counter(
        (source, round(math.exp(value))) for _, source, _, value in rows(transitions)
    )
    assert inverse_prob_counts == {("new", 3): 3000, ("a", 13): 3000}


def test_hot_key_broadcast_is_bounded(spark):
    keys = spark.range(3 * skew.MAX_HOT_KEYS).selectExpr("id", "1000000000L AS weight")
    assert skew.broadcast_hot_keys(keys, col("weight")).isEmpty()


def test_tiled_join_distributes_hot_key_and_matches_plain_join(spark):
    left = spark.range(260).selectExpr("IF(id < 200, 0, id) AS key", "id AS a")
    right = spark.range(240).selectExpr("IF(id < 150, 0, id) AS key", "id AS b")
    tiled = skew.join_tiled(left, right, ["key"], tile_rows=10)
    assert sorted(rows(tiled)) == sorted(rows(left.join(right, "key")))
    assert largest_task_share(tiled) < 0.2


def test_ranks_are_consecutive_across_partitions(grouped, grouped_frame):
    expected = [
        (*row, rank)
        for group in ordered_groups(grouped)
        for rank, row in enumerate(group, 1)
    ]
    assert_same_rows(
        rows(ordering.with_rank(grouped_frame, ["place"], by=["group"])), expected
    )
    global_ranks = ordering.with_rank(grouped_frame, [desc("place")])
    assert_same_rows(rows(global_ranks), [(*row, 400 - row[1]) for row in grouped])
    assert largest_task_share(global_ranks) < 0.2


def test_previous_value_is_found_across_partitions(grouped, grouped_frame):
    expected = [
        (*row, prev_row[2])
        for group in ordered_groups(grouped)
        for prev_row, row in zip([(None, None, None), *group], group)
    ]
    lagged_df = ordering.with_previous(grouped_frame, ["group"], ["place"], "value")
    assert_same_rows(rows(lagged_df), expected)


def test_hot_group_is_sorted_in_bounded_chunks(grouped, grouped_frame):
    values = grouped_frame.dropna(subset=["value"])
    chunks = ordering.render_ordered_chunks(
        values.union(values), ["group"], ["place"], "value"
    )
    assert max(rows(chunks, "item_count"))[0] < 60
    expected = [
        (g[0][0], " ".join(row[2] for row in g if row[2]))
        for g in ordered_groups(grouped)
    ]
    assert_same_rows(
        rows(ordering.concat_chunks(chunks, ["group"]), "group", "text"), expected
    )


def test_median_is_exact_across_value_buckets(spark):
    rng = random.Random(4)
    groups = {None: [-(2**31), 2**31 - 1], "one": [7], "edge": [65_535, 65_536] * 3}
    for size in (500, 501):
        groups[str(size)] = [
            rng.randrange(-(2**19), 2**19) // 999 * 999 for _ in range(size)
        ]
    count_rows = [
        (g, *item) for g, values in groups.items() for item in Counter(values).items()
    ]
    count_rows += [("one", None, 9), ("unknown", None, 1)]
    counts = spark.createDataFrame(count_rows, "group string, value int, times bigint")
    medians = dict(rows(ordering.exact_median(counts, ["group"], "value", "times")))
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_sum_by_shard_matches_group_by_sum_for_arbitrary_string_keys(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr("pairstats.operators.parcels.CHUNK_BYTES", 1000)
    rng = random.Random(2)
    texts = [None, "", " ", "a", "a b", "\n\t\0", "ýþÿ", "\U00010428" * 99]
    data = [(*rng.choices(texts, k=2), rng.randrange(-9, 2**40), 1) for _ in range(900)]
    df = spark.createDataFrame(data, "a string, b string, x bigint, y int")
    assert_same_rows(
        rows(sum_by_shard(df, ["a", "b"], 5)), rows(df.groupBy("a", "b").sum())
    )
    assert rows(sum_by_shard(df.filter("y = 0"), ["a", "b"], 5)) == []
