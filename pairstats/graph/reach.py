"""Shortest call paths to a small set of services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pairstats.graph.propagation import lowest_values
from pairstats.operators.collocation import tail_counts
from pairstats.workspace import materialize


def find_dependents(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``origin, node, hops`` for every other node with a call path to one of ``origins``.

    Calls are edges from ``source`` to ``target``, and ``origins`` has the column ``origin``. All
    origins are searched in a single traversal with no depth limit.
    """
    reversed_edges = calls.selectExpr("target AS src", "source AS dst", "1 AS cost")
    initial_state = origins.selectExpr("origin", "origin AS node", "0 AS value")
    distances = lowest_values(reversed_edges, initial_state, by=["origin"])
    return distances.filter("value > 0").selectExpr("origin", "node", "value AS hops")


def outage_reach(counts: DataFrame, num_services: int = 10) -> DataFrame:
    """Return ``failed, service, hops``: dependents of the ``num_services`` most called services."""
    counts = materialize(counts)
    most_called = (
        tail_counts(counts).orderBy(desc("tail_count"), "target").limit(num_services)
    )
    dependents = find_dependents(counts, most_called.selectExpr("target AS origin"))
    return dependents.toDF("failed", "service", "hops")
