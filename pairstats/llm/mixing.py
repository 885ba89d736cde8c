"""Weighted mixing of data sources into shuffled, equally sized shards.

Each source's documents are concatenated in random order, and the resulting word stream is split
into blocks. The source's target determines an exact quota of blocks, which are sampled from a new
permutation in every epoch, so no word repeats until all others have been sampled. A
:mod:`~pairstats.llm.splitting_tree` distributes the samples across shards, and each shard is
shuffled independently.

Planning uses only ids and sizes. Document text is shuffled only when it is requested.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from pairstats.functions.tokens import text_tokens
from pairstats.llm.arrays import mix
from pairstats.llm.bloom import BloomFilter
from pairstats.llm.frames import null_to_empty
from pairstats.llm.splitting_tree import SplittingTree, permute
from pairstats.llm.tasks import map_batches
from pairstats.operators.ordering import with_rank
from pairstats.operators.skew import join_null_safe
from pairstats.session import shuffle_partitions
from pairstats.sources.outputs import publish_output
from pairstats.workspace import store

_BLOCK_COLUMNS = ("shard", "slot", "stream", "epoch", "block", "block_length")
_PIECE_COLUMNS = (
    "shard",
    "slot",
    "offset",
    "source",
    "epoch",
    "doc_id",
    "start",
    "length",
)
_TASK_BLOCKS = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a :class:`DataMixture`."""

    #: Total words in the mixture, as a multiple of the corpus word count.
    budget: float = 1.0
    #: Maximum number of times any word is sampled.
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0
    #: Maximum number of sources per strip, the group of sources whose quotas one task holds.
    strip_sources: int = 2**16

    def __post_init__(self) -> None:
        sizes = self.max_epochs, self.block_words, self.shard_blocks, self.strip_sources
        if not self.budget >= 0 or min(sizes) < 1:
            raise ValueError(
                f"The budget must not be negative, nor any size below 1: {self}"
            )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources by code point, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = get(lit(list(pattern)), ((col("rank") - 1) % len(pattern)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


class DataMixture:
    """A mixture of ``doc_id, source, text`` rows, weighted by a ``source, weight`` table.

    The sampling plan is computed eagerly. A document's size is its number of words, delimited by
    ASCII whitespace. The budget is allocated to sources in proportion to weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources in the same way. Each source contributes exactly its target, rounded to a whole word.
    The result is deterministic for the same rows and settings, regardless of partitioning.

    Null or empty text has no words, and long text spans as many blocks as needed. A null source is
    treated as a regular source. Every row counts as a document, even with a null or duplicate id.
    Weights that are missing, null or not positive and finite count as 0, and multiple weights for
    one source are summed. If the weighted sources cannot fill the budget, each contributes up to
    its cap. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixConfig = MixConfig()
    ):
        self._settings = settings
        texts = docs.select("doc_id", "source", null_to_empty("text").alias("text"))
        self._texts = texts.withColumn(
            "luck", xxhash64(lit(settings.seed), "doc_id", "text")
        )
        size = F.size(text_tokens("text")).cast("bigint")
        doc_sizes = store(self._texts.withColumn("size", size).drop("text"))

        #: ``source, source_size, weight, target``, plus ``stream``, the id of its word stream.
        self.sources = store(_allocate_budget(doc_sizes, weights, settings))
        self._documents = _assign_stream_offsets(doc_sizes, self.sources)
        self._blocks = store(_draw_blocks(self.sources, settings))

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each document.

        ``taken`` is the number of words sampled from the document, including repeats.
        """
        doc_columns = ["doc_id", "size", "source_size", "target"]
        documents = self._overlaps("left").groupBy(
            "stream", "begin", "source", *doc_columns
        )
        nonempty_docs = documents.agg(F.sum("length").alias("taken"))
        empty_docs = self._documents.filter("size = 0").withColumn("taken", lit(0))
        columns = [*doc_columns, "taken", "source"]
        return nonempty_docs.select(*columns).union(empty_docs.select(*columns))

    def pieces(self) -> DataFrame:
        """Return word spans as ``shard, slot, offset, source, epoch, doc_id, start, length``.

        A piece is ``length`` words of a document, beginning at word ``start``. It is located
        ``offset`` words into the block at position ``slot`` of its shard. All indices are 0-based.
        """
        return self._pieces().select(*_PIECE_COLUMNS)

    def texts(self) -> DataFrame:
        """Return the :meth:`pieces` with their ``text``, keeping each word's trailing whitespace.

        A sampled text is shuffled once, however often it is sampled. A Bloom filter drops almost
        all other texts before the shuffle.
        """
        key = struct("doc_id", "luck").alias("key")
        # Group the pieces by document so that a long text is split into words only once.
        pieces = collect_list(struct(*_PIECE_COLUMNS)).alias("pieces")
        doc_pieces = store(self._pieces().groupBy(key, "stream", "begin").agg(pieces))
        keyed_texts = self._texts.select(key, "text")
        candidates, _ = BloomFilter(doc_pieces.select("key")).screen(
            keyed_texts, col("key")
        )
        joined = doc_pieces.join(
            candidates.dropDuplicates(["key"]).hint("merge"), "key"
        )
        tokenized = joined.withColumn(
            "words", regexp_extract_all("text", lit(r"\S+\s*"), 0)
        )
        text = expr("array_join(slice(words, int(start) + 1, int(length)), '') AS text")
        return tokenized.select("words", inline("pieces")).select(*_PIECE_COLUMNS, text)

    def write(self, path: str, plain: bool = False) -> None:
        """Publish the :meth:`texts` as Parquet, with one file per shard, in reading order."""
        shards = (
            self.texts()
            .repartition("shard")
            .sortWithinPartitions("shard", "slot", "offset")
        )
        metadata = {"job": "mix", **asdict(self._settings)}
        with publish_output(shards.sparkSession, path, metadata, plain) as output_dir:
            shards.write.parquet(output_dir, "append", "shard")

    def _pieces(self) -> DataFrame:
        positions = {"offset": expr("low - block_begin"), "start": expr("low - begin")}
        return self._overlaps("inner").filter("length > 0").withColumns(positions)

    def _overlaps(self, how: str) -> DataFrame:
        """Join each document to the sampled blocks it spans and compute each overlap's ``length``.

        A block holds at most ``block_words`` documents and is sampled at most once per epoch, so
        the join has no hot keys, regardless of source size.
        """
        width = self._settings.block_words
        block_id = expr(
            f"explode(sequence(begin DIV {width}, (begin + size - 1) DIV {width}))"
        )
        doc_blocks = self._documents.filter("size > 0").withColumn("block", block_id)
        return (
            doc_blocks.join(self._blocks, ["stream", "block"], how)
            .withColumn("block_begin", col("block") * width)
            .withColumn("low", greatest("begin", "block_begin"))
            .withColumn(
                "high", expr("least(begin + size, block_begin + nvl(block_length, 0))")
            )
            .withColumn("length", expr("greatest(high - low, 0)"))
        )


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixConfig
) -> DataFrame:
    """Allocate the word budget to sources by weight, redistributing the excess of capped sources.

    Each iteration caps more sources and collects only four aggregates to the driver.
    """
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    weight_sums = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        join_null_safe(sizes, weight_sums, ["source"], "left").fillna({"weight": 0.0})
    )

    cap = col("source_size") * settings.max_epochs
    share, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = share >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        share = (
            weight * (settings.budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    targets = sources.withColumn("target", least(share, cap.cast("double")))
    return with_rank(targets, ["source"]).withColumnRenamed("rank", "stream")


def _assign_stream_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's source columns and ``begin``, its word offset in the source's stream.

    A running sum over a whole source would run in a single task. Instead, documents are hashed into
    buckets (``cell``), with one running sum across buckets and another within each. With sqrt(n)
    buckets for n documents, neither window holds more than about sqrt(n) rows.
    """

    def exclusive_cumsum(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    cell_key = ["source", "cell"]
    bucketed = doc_sizes.withColumn(
        "cell", pmod("luck", lit(isqrt(doc_sizes.count()) + 1))
    )
    cells = bucketed.groupBy(*cell_key).agg(F.sum("size").alias("words"))
    cells = cells.select(
        *cell_key,
        exclusive_cumsum("words", Window.partitionBy("source").orderBy("cell")),
    )
    cells = join_null_safe(cells.toDF(*cell_key, "cell_begin"), sources, ["source"])
    cell_window = Window.partitionBy("stream", "cell").orderBy("luck", "doc_id", "size")
    joined = join_null_safe(bucketed, cells, cell_key)
    return joined.withColumn(
        "begin", col("cell_begin") + exclusive_cumsum("size", cell_window)
    )


def _draw_blocks(sources: DataFrame, settings: MixConfig) -> DataFrame:
    """Sample the blocks of all shards. Each task covers one strip of sources and a shard range."""
    width = settings.block_words
    plan = sources.withColumn("words", F.round("target").cast("bigint")).filter(
        "words > 0"
    )
    epoch_blocks = f"(source_size + {width - 1}) DIV {width}"
    remainder_blocks = f"(words % source_size + {width - 1}) DIV {width}"
    plan = plan.withColumn(
        "quota", expr(f"words DIV source_size * ({epoch_blocks}) + {remainder_blocks}")
    )
    strips = store(
        plan.groupBy(expr(f"(stream - 1) DIV {settings.strip_sources} AS strip")).agg(
            F.sum("quota").alias("quota"),
            expr(
                "sort_array(collect_list((stream, source_size, words, quota))) AS sources"
            ),
        )
    )
    quotas = dict(map(tuple, strips.select("strip", "quota").collect()))
    num_shards = -(-sum(quotas.values()) // settings.shard_blocks)
    ordered_quotas = tuple(
        quotas.get(strip, 0) for strip in range(max(quotas, default=-1) + 1)
    )
    tree = SplittingTree(ordered_quotas, num_shards, settings.seed)

    num_parts = f"least(1 + quota DIV {_TASK_BLOCKS}, {num_shards})"
    tasks = strips.selectExpr(
        "*", f"explode(sequence(0, {num_parts} - 1)) AS part"
    ).selectExpr(
        "strip",
        f"part * {num_shards} DIV {num_parts} AS first_shard",
        f"(part + 1) * {num_shards} DIV {num_parts} AS end_shard",
        "sources",
    )
    num_tasks = sum(1 + quota // _TASK_BLOCKS for quota in ordered_quotas)
    repartitioned = tasks.repartition(max(1, min(num_tasks, shuffle_partitions(tasks))))
    schema = ", ".join(f"{name} bigint" for name in _BLOCK_COLUMNS)
    return map_batches(
        repartitioned, partial(_expand_draws_to_blocks, tree, width), schema
    )


def _expand_draws_to_blocks(
    tree: SplittingTree, width: int, tasks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Convert the splitting tree's draws into block rows.

    A stream's last block may be partial, so it stays last in every epoch and only full blocks are
    permuted. The number of words preceding each draw is therefore known, and the final draw can be
    truncated to match the target.
    """
    seed = np.array([tree.seed % 2**64], np.uint64)
    for strip, first_shard, end_shard, sources in zip(*tasks.columns):
        streams, sizes, target_words, quotas = (
            field.to_numpy() for field in sources.values.flatten()
        )
        for assignment in tree.deal(
            strip.as_py(), quotas, range(first_shard.as_py(), end_shard.as_py())
        ):
            stream = streams[assignment.sources]
            size = sizes[assignment.sources]
            epochs, positions = np.divmod(assignment.draws, -(-size // width))
            blocks = permute(positions, size // width, mix(mix(seed, stream), epochs))
            epoch_words = np.minimum(
                size, target_words[assignment.sources] - epochs * size
            )
            lengths = np.minimum(width, epoch_words - positions * width)
            shard = np.full(len(blocks), assignment.shard)
            columns = shard, assignment.slots, stream, epochs, blocks, lengths
            yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, columns)))
