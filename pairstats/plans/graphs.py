"""Analyses of the call graph and of the co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairstats.graph import reach
from pairstats.graph.communities import communities
from pairstats.graph.components import connected_components
from pairstats.graph.cycles import cycle_groups, start_waves
from pairstats.graph.pagerank import pagerank
from pairstats.graph.triangles import triangle_counts
from pairstats.operators import calls
from pairstats.operators.calls import count_call_pairs
from pairstats.operators.cooccurrence import (
    upper_triangular_matrix,
    min_count,
    explode_children,
)
from pairstats.plans import inputs
from pairstats.sources.tables import load_table, write_table
from pairstats.workspace import new_folder_path


def dependency_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every dependency in the entry files or the call log, noting where it was found."""
    calls_df = load_table(spark, data_dir, "service_calls")
    catalog = calls.dependency_catalog(inputs.entries(spark, data_dir), calls_df)
    return write_table(catalog, output or new_folder_path(spark, "dependency_catalog"))


def service_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by PageRank on the call graph, weighted by call count."""
    counts = count_call_pairs(load_table(spark, data_dir, "service_calls"))
    return pagerank(counts).toDF("service", "score")


def outage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependents of the ten most called services."""
    return reach.outage_reach(
        count_call_pairs(load_table(spark, data_dir, "service_calls"))
    )


def call_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies as strongly connected components of the parent-child graph."""
    edges = explode_children(inputs.entries(spark, data_dir)).toDF("src", "dst")
    return cycle_groups(edges).toDF("service", "cycle_group", "group_size")


def service_start_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort services into start-up waves. Services in a cycle start together."""
    entries = inputs.entries(spark, data_dir).filter("parent != ''")
    services = entries.selectExpr(
        "explode(array_append(children, parent)) AS node"
    ).distinct()
    waves = start_waves(services, explode_children(entries).toDF("src", "dst"))
    return waves.toDF("service", "start_group", "wave")


def neighbor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per word, to distinguish members of dense clusters from hubs between them."""
    return triangle_counts(_build_neighbor_edges(spark, data_dir)).withColumnRenamed(
        "node", "word"
    )


def neighbor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of repeatedly adjacent words."""
    components = connected_components(_build_neighbor_edges(spark, data_dir))
    return components.toDF("word", "component", "component_size")


def neighbor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently adjacent words, even when hubs connect most of the graph."""
    return (
        communities(_build_neighbor_edges(spark, data_dir))
        .select("node", "group")
        .toDF("word", "community")
    )


def _build_neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``src, dst, weight`` edges between distinct words that are adjacent more than once."""
    frequent_pairs = min_count(upper_triangular_matrix(inputs.entries(spark, data_dir)))
    return frequent_pairs.filter("word != neighbor").toDF("src", "dst", "weight")
