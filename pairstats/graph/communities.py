"""Community detection by modularity optimization (parallel Louvain)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from pairstats.graph.adjacency import Adjacency, join_endpoint_labels, compose_labels
from pairstats.graph.components import connected_components
from pairstats.operators.ordering import top_per_group
from pairstats.operators.skew import join_skew_aware, join_lookup
from pairstats.workspace import Scratch, fits_broadcast, materialize, store

_MAX_LEVELS = 100
# Only this fraction of the nodes may move per sweep, so neighbors cannot swap labels forever.
_ACTIVE_FRACTION = 5 / 6
# When starting from singletons, continue while a sweep adds this fraction of the cumulative gain.
_GATHERING_FRACTION = 0.1
# Modularity changes below this are treated as floating-point error.
_EPSILON = 1e-12
# A community is contended if its proposed inflow exceeds the total volume divided by this value,
# which also bounds the number of contended communities.
_MAX_CONTENDED_COMMUNITIES = 200


def communities(links: DataFrame) -> DataFrame:
    """Return ``node, group, size`` for undirected ``src, dst, weight`` edges, each listed once.

    Every community is internally connected and is labeled with its minimum node.
    """
    edges = materialize(
        links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    labeled_edges = join_endpoint_labels(edges, community_labels(edges))
    # Moves can leave a community disconnected; splitting it up can only increase modularity.
    internal_edges = labeled_edges.selectExpr(
        "src", "IF(src_label = dst_label, dst, src) AS dst"
    )
    return connected_components(internal_edges)


def community_labels(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return ``node, label`` for materialized ``src, dst, weight`` edges listed in both directions.

    Implements the Louvain method (Blondel et al., 2008) with synchronous moves. Nodes move until
    the measured modularity plateaus, then each community is contracted into a node of the next
    level. This continues until no merging could gain more than ``tolerance``. A refinement pass
    over the original nodes then corrects early misassignments, and the whole process repeats if
    that pass gains more than ``tolerance``.

    Tie-breaking and sampling use hashes of node names, so the result is deterministic. Raises
    ``RuntimeError`` if the algorithm does not converge.
    """
    volume = edges.agg(F.sum("weight")).first()[0]
    if not volume:
        return materialize(edges.selectExpr("src AS node", "src AS label").distinct())
    seeds = count()
    with Scratch() as scratch, _LouvainLevel(
        edges, volume, tolerance, seeds
    ) as base_level:
        membership, _ = base_level.settle()
        coarse_edges, has_merged = _contract_graph(edges, membership), False
        for _ in range(1, _MAX_LEVELS):
            if _merge_gain_upper_bound(coarse_edges, volume) > tolerance:
                with _LouvainLevel(coarse_edges, volume, tolerance, seeds) as level:
                    labels, _ = level.settle()
                membership = store(compose_labels(membership, labels))
                coarse_edges, has_merged = _contract_graph(coarse_edges, labels), True
                continue
            membership, gain = (
                base_level.settle(membership) if has_merged else (membership, 0)
            )
            if gain <= tolerance:
                return scratch.keep(membership)
            coarse_edges, has_merged = _contract_graph(edges, membership), False
    raise RuntimeError(f"The communities did not converge within {_MAX_LEVELS} levels")


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    merged = (
        join_endpoint_labels(edges, labels)
        .groupBy("src_label", "dst_label")
        .sum("weight")
    )
    return store(merged.toDF("src", "dst", "weight"))


def _merge_gain_upper_bound(edges: DataFrame, volume: int) -> float:
    """Bound the modularity gain from merging by summing each edge's weight above expectation."""
    with_degrees = join_endpoint_labels(
        edges, edges.groupBy("dst").sum("weight").toDF("node", "label")
    )
    excess = f"greatest(weight - double(src_label) * dst_label / {volume}, 0)"
    return (
        with_degrees.filter("src != dst")
        .selectExpr(f"nvl(sum({excess}), 0)")
        .collect()[0][0]
        / volume
    )


class _MoveProposals(NamedTuple):
    """A community assignment and the move proposed for each node."""

    wishes: DataFrame
    nodes: int
    #: Modularity, up to an additive constant shared by all assignments at this level.
    quality: float
    #: Estimated modularity gain from all proposed moves, assuming they do not interact.
    promise: float
    #: Proposed inflow volume of each contended community, keyed by label hash.
    crowds: dict[int, float]


class _LouvainLevel(Adjacency):
    """The graph at one level of the Louvain hierarchy, with its local moving phase."""

    def __init__(
        self, edges: DataFrame, volume: int, tolerance: float, seeds: Iterator[int]
    ):
        self._volume = volume
        self._tolerance = tolerance
        self._seeds = seeds
        degrees = store(edges.groupBy("dst").agg(F.sum("weight").alias("degree")))
        self._degrees = degrees.toDF("node", "degree")
        neighbor_edges = join_skew_aware(
            edges.filter("src != dst"), degrees, ["dst"], "degree"
        )
        self_loops = degrees.selectExpr("dst", "dst AS src", "0 AS weight", "degree")
        super().__init__(neighbor_edges.unionByName(self_loops))

    def settle(self, labels: DataFrame | None = None) -> tuple[DataFrame, float]:
        """Run local moving from ``labels`` or singletons; return the best labels and their gain."""
        if labels is None:
            initial = self._poll(self._degrees.withColumn("label", col("node")))
        else:
            initial = self._poll(self._degrees.join(labels, "node"))
        best, active_fraction = initial, _ACTIVE_FRACTION

        def is_sufficient_gain(gain: float) -> bool:
            # High-degree singletons gain very little in the first sweeps and more in later ones.
            relative_tol = (
                _GATHERING_FRACTION * (best.quality - initial.quality) + _EPSILON
            )
            return gain > (
                min(self._tolerance, relative_tol)
                if labels is None
                else self._tolerance
            )

        while is_sufficient_gain(best.promise * active_fraction):
            candidate = self._poll(
                _apply_moves(best, active_fraction, self._volume, next(self._seeds))
            )
            gain = candidate.quality - best.quality
            if gain > _EPSILON:
                best = candidate
            if best is initial:
                # Concurrent moves canceled out. A single move cannot, so retry with fewer nodes.
                active_fraction = max(active_fraction / 2, 1 / (1 + initial.nodes))
            elif not is_sufficient_gain(gain):
                break
        return (
            best.wishes.selectExpr("node", "home AS label"),
            best.quality - initial.quality,
        )

    def _poll(self, members: DataFrame) -> _MoveProposals:
        """Score the assignment in a ``node, degree, label`` table and propose moves."""
        community_stats = members.groupBy("label").agg(
            F.sum("degree").alias("volume"), F.count("*").alias("size")
        )
        labels = members.select("node", "label")
        # There is at most one community per node, so the stats are broadcastable if the nodes are.
        if fits_broadcast(self._degrees):
            state = labels.join(broadcast(community_stats), "label")
        else:
            state = join_lookup(
                labels, community_stats, ["label"], "volume", lit(self._volume)
            )
        moves = store(self._ask(self.send(state)))

        target_stats = moves.groupBy(xxhash64("wants").alias("key")).agg(
            expr("(count(*) AS nodes, sum(worth) AS worth, sum(gain) AS gain) AS sums"),
            expr("sum(degree) FILTER (WHERE wants != home) AS inflow"),
        )
        is_contended = f"inflow > {self._volume} / {_MAX_CONTENDED_COMMUNITIES}"
        num_nodes, total_score, total_gain, contended_inflows = target_stats.selectExpr(
            *(f"sum(sums.{name})" for name in ("nodes", "worth", "gain")),
            f"collect_list((key, inflow)) FILTER (WHERE {is_contended})",
        ).collect()[0]
        quality_and_gain = total_score / self._volume, 2 * total_gain / self._volume
        return _MoveProposals(
            moves, num_nodes, *quality_and_gain, dict(map(tuple, contended_inflows))
        )

    def _ask(self, messages: DataFrame) -> DataFrame:
        """Run :func:`_propose_moves` with a single shuffle for non-hub nodes.

        A hub's messages are spread over many tasks and need two shuffles.
        """
        if self._hubs is None:
            return _propose_moves(messages.repartition("node"), self._volume)
        # Edges are symmetric, so nodes with a high out-degree also have a high in-degree.
        hubs = self._hubs.selectExpr("src AS node")
        non_hub_moves = _propose_moves(
            messages.join(hubs, "node", "anti").repartition("node"), self._volume
        )
        return non_hub_moves.union(
            _propose_moves(messages.join(hubs, "node", "semi"), self._volume)
        )


def _propose_moves(messages: DataFrame, volume: int) -> DataFrame:
    """Return each node's current (``home``), target (``wants``) and ``fallback`` community.

    ``worth`` is the current community's score, ``gain`` is the best community's improvement over
    it, and ``lead`` is the best community's margin over the runner-up.
    """
    candidates = (
        messages.groupBy("node", "degree", "label", "volume", "size")
        .agg(F.sum("weight").alias("tie"), F.max("own").alias("own"))
        .selectExpr(
            "node",
            "degree",
            "own",
            f"""(tie - double(degree) * (volume - IF(own, degree, 0)) / {volume} AS worth, own,
                (volume, xxhash64(label), label) AS seniority, size, label) AS choice""",
        )
    )
    # Keep the current community and the two best alternatives.
    top_candidates = top_per_group(
        candidates, ["node"], [desc("own"), desc("choice")], 3
    )
    current, first, second = (
        f"max(choice) FILTER (WHERE rank = {rank})" for rank in (1, 2, 3)
    )
    choices = top_candidates.groupBy("node", "degree").agg(
        expr(f"{current} AS present"),
        expr(f"greatest({current}, {first}) AS best"),
        expr(f"greatest({current}, {second}) AS next_best"),
    )

    def target_label_expr(choice: str) -> str:
        # To prevent two singletons from swapping, only the one with lower `seniority` moves.
        should_stay = f"{choice}.size = 1 AND present.size = 1 AND {choice}.seniority < present.seniority"
        return f"IF({should_stay}, present.label, {choice}.label)"

    return choices.selectExpr(
        "node",
        "degree",
        "present.label AS home",
        f"{target_label_expr('best')} AS wants",
        f"{target_label_expr('next_best')} AS fallback",
        "present.worth",
        "best.worth - present.worth AS gain",
        "best.worth - next_best.worth AS lead",
    )


def _apply_moves(
    proposals: _MoveProposals, active_fraction: float, volume: int, seed: int
) -> DataFrame:
    """Return ``node, degree, label`` after moving a random ``active_fraction`` of the nodes.

    A target community stops being a node's best choice once it has grown by a certain volume. If
    the proposed inflow exceeds that volume, the move is accepted with proportional probability, and
    a rejected node takes its fallback. This keeps all of a hub's neighbors from joining it at once.
    """

    def uniform_expr(salt: str) -> str:
        return f"pmod(xxhash64('{salt} {seed}', node), 1000000007) / 1000000007"

    map_entries = ", ".join(
        f"bigint('{key}'), double({size})" for key, size in proposals.crowds.items()
    )
    inflow = (
        f"try_element_at(map({map_entries}), xxhash64(wants))"
        if map_entries
        else "NULL"
    )
    is_rejected = f"{uniform_expr('admit')} * {inflow} * {active_fraction}D > degree + lead * {volume} / degree"
    label_expr = f"CASE WHEN {uniform_expr('idle')} >= {active_fraction}D THEN home WHEN {is_rejected} THEN fallback"
    return proposals.wishes.selectExpr(
        "node", "degree", f"{label_expr} ELSE wants END AS label"
    )
