"""Pre-partitioned edge lists and label helpers for iterative message passing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from pairstats.operators.skew import MAX_HOT_KEYS, join_skew_aware, join_lookup
from pairstats.session import shuffle_partitions
from pairstats.sizing import at_most
from pairstats.workspace import fits_broadcast, materialize, store

SHARD_EDGES = 250_000
LOOP_BROADCAST_BYTES = 256 * 1024

_MIN_SHARD_EDGES = 64
# Every task adds driver overhead in every iteration, so avoid unnecessarily small tasks.
_SHARDS_PER_TASK = 4


def with_small_broadcasts(search: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to cap the auto-broadcast join threshold while it runs.

    Broadcasts go through the driver, so an iterative algorithm would otherwise collect its node
    tables there in every iteration.
    """

    @wraps(search)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with at_most(
            df.sparkSession,
            "spark.sql.autoBroadcastJoinThreshold",
            LOOP_BROADCAST_BYTES,
        ):
            return search(*args, **kwargs)

    return wrapper


class Adjacency:
    """Edges ``src, dst, ...``, partitioned and sorted once so iterations only shuffle values.

    A hub is a node whose out-degree exceeds the average edges per task or ``SHARD_EDGES``. Its edges
    are salted into shards of about that size, and its state is replicated to each shard. The cache
    is backed by a reliable checkpoint, from which partitions are recomputed after executor loss.
    Use as a context manager, and materialize any result that must outlive the ``with`` block.
    """

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        self._shuffle_tasks = shuffle_partitions(edges)
        degrees = self.edges.groupBy("src").count()
        self.size, max_degree = degrees.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        edges_per_task = max(self.size // self._shuffle_tasks, _MIN_SHARD_EDGES)
        shard_size = max(min(edges_per_task, SHARD_EDGES), self.size // MAX_HOT_KEYS)
        self._hubs = (
            _find_hubs(degrees, shard_size) if max_degree > shard_size else None
        )
        sharded = self.edges
        self._keys = ["src"]
        if self._hubs is not None:
            salt_expr = "pmod(xxhash64(dst), coalesce(_shards, 1)) AS _shard"
            sharded = sharded.join(self._hubs, "src", "left").selectExpr(
                *edges.columns, salt_expr
            )
            self._keys.append("_shard")
        cores = edges.sparkSession.sparkContext.defaultParallelism
        required_tasks = self.size // (_SHARDS_PER_TASK * SHARD_EDGES)
        self._tasks = min(self._shuffle_tasks, max(cores, required_tasks))
        sharded = sharded.repartition(self._tasks, *self._keys).sortWithinPartitions(
            *self._keys
        )
        self._placed = sharded.persist()

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_: object) -> None:
        self._placed.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each node's ``state`` row along its out-edges; the output ``node`` is the receiver.

        ``own`` flags messages sent along a self-loop, which is how a node retains its own value.
        """
        senders = state.withColumnRenamed("node", "src")
        if self._hubs is not None:
            salt_expr = "explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard"
            senders = senders.join(self._hubs, "src", "left").selectExpr(
                *senders.columns, salt_expr
            )
        if self._tasks < self._shuffle_tasks:
            # Co-partition the state with the edges; otherwise Spark would reshuffle the edges.
            senders = senders.repartition(self._tasks, *self._keys)
        messages = self._placed.join(senders.hint("merge"), self._keys)
        flagged = messages.withColumn("own", expr("src = dst"))
        return flagged.drop(*self._keys).withColumnRenamed("dst", "node")

    def nodes(self) -> DataFrame:
        """Return each ``node`` that has a self-loop."""
        return self.edges.filter("src = dst").selectExpr("src AS node")


def _find_hubs(degrees: DataFrame, shard_size: int) -> DataFrame:
    """Return shard counts for nodes with more than ``shard_size`` edges, hinted for broadcast.

    The result is small: at most one row per ``shard_size`` edges in the graph.
    """
    shard_counts = degrees.selectExpr("src", f"ceil(count / {shard_size}) AS _shards")
    return broadcast(materialize(shard_counts.filter("_shards > 1")))


def join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a ``node, label`` table.

    Edges with an unlabeled endpoint are dropped.
    """
    labels = store(labels.select("node", "label"))
    if fits_broadcast(labels):
        for endpoint in ("src", "dst"):
            edges = join_skew_aware(
                edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
            )
        return edges
    # Count both endpoints up front to avoid recomputing the first join for the second one's counts.
    degrees = edges.selectExpr("stack(2, src, dst) AS node").groupBy("node").count()
    labels = store(labels.join(degrees, "node"))
    for endpoint in ("src", "dst"):
        lookup = labels.toDF(endpoint, f"{endpoint}_label", "_ends")
        edges = (
            join_lookup(edges, lookup, [endpoint], "_ends")
            .filter("_ends IS NOT NULL")
            .drop("_ends")
        )
    return edges


def compose_labels(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Relabel each ``node, label`` row using a contracted graph whose nodes are those labels."""
    mapping = store(coarse_labels.selectExpr("node AS label", "label AS coarser"))
    return join_skew_aware(labels, mapping, ["label"]).selectExpr(
        "node", "coarser AS label"
    )


def label_groups_by_min_node(
    members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``node, group, size``, labeling each ``group_cols`` group with its minimum node."""
    groups = members.groupBy(*group_cols).agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return join_lookup(members, groups, group_cols, "size").select(
        "node", "group", "size"
    )
