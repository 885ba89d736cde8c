import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy
import pytest

from pairstats.graph.adjacency import Adjacency
from pairstats.graph.communities import (
    _LouvainLevel,
    _propose_moves,
    communities,
    community_labels,
)
from pairstats.graph.components import connected_components
from pairstats.graph.cycles import cycle_groups, start_waves
from pairstats.graph.propagation import longest_chains
from pairstats.graph.reach import find_dependents
from pairstats.plans import graphs
from pairstats.workspace import fits_broadcast, store
from tests.support import brute
from tests.support.frames import (
    assert_same_rows,
    get_executed_operators,
    largest_task_share,
    rows,
)

EDGE_SCHEMA = "src string, dst string"


def chain(prefix, length):
    return [(f"{prefix}{n:03d}", f"{prefix}{n + 1:03d}") for n in range(length - 1)]


def make_cycle_edges(prefix, length):
    return [*chain(prefix, length), (f"{prefix}{length - 1:03d}", f"{prefix}000")]


def test_hub_edges_are_distributed_across_tasks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("pairstats.graph.adjacency.SHARD_EDGES", 50)
    edges = spark.range(6000).selectExpr("IF(id % 2 = 0, -1, id) AS src", "id AS dst")
    state = spark.range(-1, 6000).selectExpr("id AS node", "id AS value")
    with Adjacency(edges) as graph:
        messages = graph.send(state)
        assert sorted(rows(messages, "value", "node")) == sorted(rows(edges))
        assert largest_task_share(messages) < 0.2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_service_rank_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    call_log = brute.table(data_dir, "service_calls")
    calls = {row["call_id"]: (row["source"], row["target"]) for row in call_log}
    counts = Counter(pair for pair in calls.values() if not {None, " "} & set(pair))
    names = sorted({name for pair in counts for name in pair})
    transitions = numpy.array(
        [[counts[source, target] for target in names] for source in names], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    size = len(names)
    expected = numpy.linalg.solve(
        numpy.eye(size) - 0.85 * transitions.T, numpy.full(size, 0.15 / size)
    )

    scores = dict(rows(graphs.service_rank(spark, data_dir)))
    assert sorted(scores) == names
    assert sum(abs(scores[name] - value) for name, value in zip(names, expected)) < 1e-9


def test_find_dependents_uses_shortest_paths_in_long_cycle(spark):
    edges = [
        *make_cycle_edges("r", 300),
        ("r002", "r006"),
        ("r000", "r000"),
        ("r001", "leaf"),
    ]
    origins = spark.createDataFrame([("r000",), ("leaf",)], "origin string")
    dependents = find_dependents(
        spark.createDataFrame(edges, "source string, target string"), origins
    )
    reversed_edges = [(target, source) for source, target in edges]
    expected = [
        (origin, node, hops)
        for origin in ("r000", "leaf")
        for node, hops in brute.shortest_path_lengths(reversed_edges, origin).items()
        if hops
    ]
    assert_same_rows(rows(dependents), expected)


def test_find_dependents_traverses_salted_hub(spark, monkeypatch):
    monkeypatch.setattr("pairstats.graph.adjacency.SHARD_EDGES", 5)
    callers = [f"caller{n}" for n in range(40)]
    edges = [("hub", "store"), *((caller, "hub") for caller in callers)]
    origins = spark.createDataFrame([("store",)], "origin string")
    dependents = find_dependents(
        spark.createDataFrame(edges, "source string, target string"), origins
    )
    assert dict(rows(dependents, "node", "hops")) == {
        "hub": 1,
        **dict.fromkeys(callers, 2),
    }


def test_connected_components_span_long_chains(spark):
    sizes = {"a": 600, "b": 40, "c": 2}
    links = [link for prefix, size in sizes.items() for link in chain(prefix, size)]
    expected = [
        (f"{prefix}{n:03d}", f"{prefix}000", size)
        for prefix, size in sizes.items()
        for n in range(size)
    ]
    assert_same_rows(
        rows(connected_components(spark.createDataFrame(links, EDGE_SCHEMA))), expected
    )


def test_cycle_groups_exclude_chains_between_cycles(spark):
    sizes = {"a": 40, "b": 2, "c": 5}
    edges = [
        edge
        for prefix, size in sizes.items()
        for edge in make_cycle_edges(prefix, size)
    ]
    edges += [*chain("x", 6), ("x002", "x002")]
    edges += [("a007", "x000"), ("x005", "b000"), ("b001", "c003")]
    expected = [
        (f"{prefix}{n:03d}", f"{prefix}000", size)
        for prefix, size in sizes.items()
        for n in range(size)
    ]
    assert_same_rows(
        rows(cycle_groups(spark.createDataFrame(edges, EDGE_SCHEMA))), expected
    )


def test_longest_chains_needs_far_fewer_supersteps_than_dag_depth(spark, monkeypatch):
    rng = random.Random(0)
    send_calls = []
    original_send = Adjacency.send
    monkeypatch.setattr(
        Adjacency, "send", lambda *args: send_calls.append(1) or original_send(*args)
    )
    edges = [
        (a, b) for b in range(1, 400) for a in [b - 1, *rng.choices(range(b), k=8)]
    ]
    depths = longest_chains(
        spark.createDataFrame([*edges, (-1, 7)], "src int, dst int")
    )
    assert dict(rows(depths)) == {-1: 0} | {node: node for node in range(400)}
    assert len(send_calls) < 100


def modularity(links, labels):
    total_weight = sum(links.values())
    volumes = Counter()
    for link, weight in links.items():
        for node in link:
            volumes[labels[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in links.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(links):
    """Return community labels from a sequential reference implementation of Louvain.

    Move one node at a time until modularity stops improving, then recurse on the aggregated graph.
    """
    adjacency = defaultdict(Counter)
    degree = Counter()
    for (a, b), weight in links.items():
        for node, neighbor in ((a, b), (b, a)):
            degree[node] += weight
            adjacency[node][neighbor] += weight * (a != b)
    labels = {node: node for node in degree}
    volume = degree.copy()
    total_degree = sum(degree.values())
    previous_labels = None
    while previous_labels != labels:
        previous_labels = dict(labels)
        for node in degree:
            volume[labels[node]] -= degree[node]
            label_weights = Counter({labels[node]: 1e-9})
            for neighbor, weight in adjacency[node].items():
                label_weights[labels[neighbor]] += weight
            labels[node] = max(
                label_weights,
                key=lambda c: label_weights[c]
                - degree[node] * volume[c] / total_degree,
            )
            volume[labels[node]] += degree[node]
    if len(set(labels.values())) == len(labels):
        return labels
    aggregated_links = Counter()
    for (a, b), weight in links.items():
        aggregated_links[labels[a], labels[b]] += weight
    coarse_labels = sequential_louvain(aggregated_links)
    return {node: coarse_labels[label] for node, label in labels.items()}


def assert_good_partition(links, labels, tolerance):
    assert labels.keys() == {node for link in links for node in link}
    internal_edges = [(a, b) for a, b in links if labels[a] == labels[b]]
    internal_edges += [(b, a) for a, b in internal_edges]
    for label in set(labels.values()):
        members = {node for node in labels if labels[node] == label}
        assert label == min(members)
        assert brute.shortest_path_lengths(internal_edges, label).keys() == members
    assert (
        modularity(links, labels)
        >= modularity(links, sequential_louvain(links)) - tolerance
    )


def test_word_community_modularity_is_close_to_sequential_louvain(spark, medium_dir):
    counts = brute.matrix([entry.children for entry in brute.entries(medium_dir)], 1)
    links = {(a, b): count for (a, b), count in counts.items() if a < b and count > 1}
    assert_good_partition(
        links, dict(rows(graphs.neighbor_communities(spark, medium_dir))), 0.04
    )


def test_communities_do_not_collapse_into_hub_or_depend_on_row_order(spark):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "abcdefghijklmnop"]
    links = {link: 3 for clique in cliques for link in combinations(clique, 2)}
    links.update({(node, "hub"): 10 for clique in cliques for node in clique})
    weighted_links = [(*link, weight) for link, weight in links.items()]

    def detect_communities(link_rows):
        links_df = spark.createDataFrame(link_rows, f"{EDGE_SCHEMA}, weight bigint")
        return dict(rows(communities(links_df), "node", "group"))

    labels = detect_communities(weighted_links)
    assert_good_partition(links, labels, 0.01)
    assert (
        detect_communities(random.Random(2).sample(weighted_links, len(weighted_links)))
        == labels
    )


def test_detects_weak_communities_that_need_many_sweeps(spark):
    rng, links = random.Random(1), {}
    for node in list(range(1200)) * 12:
        neighbor = (
            rng.randrange(node % 4, 1200, 4)
            if rng.random() < 0.5
            else rng.randrange(1200)
        )
        if neighbor != node:
            links[min(node, neighbor), max(node, neighbor)] = 2
    edges = [
        (*edge, weight) for link, weight in links.items() for edge in (link, link[::-1])
    ]
    edges_df = spark.createDataFrame(
        edges, "src int, dst int, weight bigint"
    ).checkpoint()
    planted_modularity = modularity(links, {node: node % 4 for node in range(1200)})
    assert (
        modularity(links, dict(rows(community_labels(edges_df))))
        > planted_modularity - 0.03
    )


def test_communities_converge_when_synchronous_moves_oscillate(spark, as_if_large):
    bipartite_links = [
        (f"{prefix}{a}", f"{prefix}{b}")
        for prefix in "xy"
        for a in "abc"
        for b in "def"
    ]
    edges = [(*edge, 1) for link in bipartite_links for edge in (link, link[::-1])]
    labels = community_labels(
        spark.createDataFrame(edges, f"{EDGE_SCHEMA}, weight bigint").checkpoint()
    )
    assert modularity(dict.fromkeys(bipartite_links, 1), dict(rows(labels))) == 0.5


def test_community_detection_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("pairstats.graph.communities._MAX_LEVELS", 1)
    links = spark.createDataFrame(
        [("a", "b", 1), ("c", "d", 1)], f"{EDGE_SCHEMA}, weight bigint"
    )
    with pytest.raises(RuntimeError, match="converge"):
        communities(links)


def test_start_waves_does_not_broadcast_large_tables(spark, monkeypatch):
    large_df = store(spark.range(100_000).selectExpr("xxhash64(id) x"))
    broadcastable = []
    original_send = Adjacency.send

    def spy_send(*args):
        broadcastable.append(fits_broadcast(large_df))
        return original_send(*args)

    monkeypatch.setattr(Adjacency, "send", spy_send)
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    waves = start_waves(nodes, spark.createDataFrame([("a", "b")], EDGE_SCHEMA))
    assert sorted(rows(waves)) == [("a", "a", 1), ("b", "b", 0)]
    assert broadcastable and not any(broadcastable)
    assert fits_broadcast(large_df)


def test_louvain_sweep_shuffles_messages_once(spark, as_if_large):
    symmetric_edges_expr = (
        "stack(2, id, (id + 1) % 30, (id + 1) % 30, id) AS (src, dst)"
    )
    edges = spark.range(30).selectExpr(symmetric_edges_expr, "1L AS weight")
    state = spark.range(30).selectExpr(
        "id node", "id DIV 3 label", "6L volume", "3L size"
    )
    with _LouvainLevel(edges, 60, 0.01, iter([])) as level:
        messages = store(level.send(state))
    assert get_executed_operators(level._ask(messages)).count("Exchange") == 1
    assert_same_rows(rows(level._ask(messages)), rows(_propose_moves(messages, 60)))
