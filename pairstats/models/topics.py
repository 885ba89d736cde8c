"""Discover topics among children and compute each entry's topic mixture."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pairstats.functions.evaluation import explode_once
from pairstats.graph.adjacency import join_endpoint_labels, label_groups_by_min_node
from pairstats.graph.communities import community_labels
from pairstats.operators.cooccurrence import cooccurrence_matrix, with_children
from pairstats.operators.skew import join_skew_aware
from pairstats.sources.tables import write_table
from pairstats.workspace import materialize, store


@dataclass(frozen=True)
class TopicModel:
    """A topic model backed by a ``child, topic, affinity`` table that is joined, never collected.

    Topics are communities in the co-occurrence graph of adjacent children, each labelled with its
    minimum child, so the number of topics is inferred from the data. Every child with a neighbor
    belongs to one topic. Its affinity is the probability that two of its neighbors both belong to
    that topic, which down-weights children that are common across topics. Such children are also
    down-weighted as neighbors; otherwise the topic they are assigned to would dominate the rest.
    """

    affinities: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame) -> TopicModel:
        """Fit on all adjacent ``children``, merging topics until there is no further improvement."""
        matrix = cooccurrence_matrix(entries).filter("word != neighbor")
        edges = materialize(matrix.toDF("src", "dst", "weight"))
        topics = label_groups_by_min_node(
            community_labels(edges), ["label"]
        ).withColumnRenamed("group", "label")
        # Edges are symmetric. Use dst as the child, since its edges are already co-located.
        labelled_edges = join_endpoint_labels(edges, topics).selectExpr(
            "dst AS child",
            "dst_label AS topic",
            "src",
            "weight",
            "src_label = dst_label AS within",
        )
        labelled_edges = store(labelled_edges)
        initial_affinities = store(
            _compute_affinities(labelled_edges).selectExpr("child AS src", "affinity")
        )
        edges_with_affinity = join_skew_aware(
            labelled_edges, initial_affinities, ["src"]
        )
        return cls(
            _compute_affinities(
                edges_with_affinity.withColumn("weight", expr("weight * affinity"))
            )
        )

    def save(self, path: str) -> TopicModel:
        """Write the model to ``path`` and return a model backed by the saved table."""
        return TopicModel(write_table(self.affinities, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(spark.read.parquet(path))

    def mixes(self, entries: DataFrame) -> DataFrame:
        """Return each entry's topic mixture as ``line_id, topic, share``.

        The affinities of an entry's children are summed per topic and normalized to sum to 1. An
        entry whose children have no topic gets a single row with a null topic and a share of 1.
        """
        children = entries.select("line_id", explode_once("children").alias("child"))
        weights = (
            join_skew_aware(children, self.affinities.filter("affinity > 0"), ["child"])
            .groupBy("line_id", "topic")
            .agg(F.sum("affinity").alias("weight"))
            .withColumn("total", F.sum("weight").over(Window.partitionBy("line_id")))
        )
        mixtures = (
            with_children(entries).select("line_id").join(weights, "line_id", "left")
        )
        share_expr = "coalesce(round(weight / total, 12), 1) AS share"
        return mixtures.selectExpr("line_id", "topic", share_expr)


def _compute_affinities(edges: DataFrame) -> DataFrame:
    """Return ``child, topic, affinity``: the squared fraction of edge weight ``within`` the topic."""
    intra_topic_fraction = (
        "zeroifnull(try_divide(sum(IF(within, weight, 0)), sum(weight)))"
    )
    return edges.groupBy("child", "topic").agg(
        expr(f"pow({intra_topic_fraction}, 2) AS affinity")
    )
