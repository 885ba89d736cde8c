"""Bin packing of document pieces into fixed-size training sequences, without splitting pieces.

Pieces are sorted by length and assigned round-robin to shards of a few thousand, so all shards have
the same length distribution. Each shard is packed by bin completion. The least-filled sequences of
several shards are then reopened and repacked together, level by level, until one shard remains.
This uses each shard's spare capacity while limiting every task to one shard's worth of pieces.

The search uses only ids and lengths. Tokens are stored separately and joined to the placements.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from pairstats.llm.arrays import expand, counts_to_offsets
from pairstats.llm.bin_completion import pack_bins
from pairstats.llm.tasks import map_groups, release_memory
from pairstats.llm.tokenization import SEQUENCE_TOKENS
from pairstats.operators.ordering import with_rank
from pairstats.workspace import store

SHARD_PIECES = 9000
SEARCH_STEPS = 100_000

# Shards merged per level. To bound the merged size, each may reopen only its share of SHARD_PIECES.
_POOLED_SHARDS = 4
_PLACEMENT_SCHEMA = (
    "key bigint, rank bigint, length bigint, shard bigint, sequence_id bigint, offset bigint,"
    " is_open boolean"
)


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shards: int | None = None,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``sequence_tokens``.
    Each shard's search stops after ``search_steps``, with a packing at least as good as best fit.
    If ``shards`` is None, it is derived from the piece count. The result does not depend on
    partitioning or session configuration.

    Rows with null or duplicate ids are packed too, and pieces of equal length are placed in id
    order. A piece whose length is null, below 1 or above ``sequence_tokens`` gets null in both
    columns. Existing ``sequence_id`` and ``offset`` columns are overwritten, and all other columns
    are preserved. Empty input produces empty output.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    pieces = store(wrapped.withColumn("key", monotonically_increasing_id()))
    sizes = pieces.select(
        "key", "row.doc_id", "row.piece", expr("bigint(row.length) AS length")
    )
    sizes = sizes.filter(col("length").between(1, sequence_tokens))
    if shards is None:
        shards = 1 + pieces.count() // SHARD_PIECES

    def repack(shard: pa.Table) -> pa.Table:
        return _repack_shard(shard, sequence_tokens, search_steps)

    # Start with each piece in its own sequence.
    initial_placement = (
        f"rank % {shards} AS shard",
        "rank - 1 AS sequence_id",
        "0L AS offset",
    )
    ranked = with_rank(sizes, ["length", "doc_id", "piece", "key"])
    pending = ranked.selectExpr("key", "rank", "length", *initial_placement)
    finalized = []
    while shards > 1:
        packed = store(map_groups(pending, ["shard"], repack, _PLACEMENT_SCHEMA))
        finalized.append(packed.filter("NOT is_open"))
        shards = -(-shards // _POOLED_SHARDS)
        pending = packed.filter("is_open").withColumn("shard", col("shard") % shards)
    placements = reduce(
        DataFrame.union,
        finalized,
        map_groups(pending, ["shard"], repack, _PLACEMENT_SCHEMA),
    )
    placements = store(placements.select("key", "sequence_id", "offset"))
    return pieces.join(placements, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in order into ``sequence_id, doc_ids, offsets, ids``.

    Pieces without a sequence are dropped, and null or duplicate document ids are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def _repack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Repack a shard and mark its least-filled sequences as open for the next level.

    The existing packing is kept if it uses fewer sequences. Each sequence id is derived from the
    lowest rank in the sequence, so ids cannot collide across shards.
    """
    release_memory()
    shard = shard.sort_by("rank")
    ranks, lengths, sequence_ids, offsets = (
        shard[name].to_numpy() for name in ("rank", "length", "sequence_id", "offset")
    )
    bins = pack_bins(lengths.tolist(), capacity, max_steps)
    if len(bins) <= len(np.unique(sequence_ids)):
        sequence_ids, offsets = _get_bin_positions(bins)
    _, first_indices, bin_indices = np.unique(
        sequence_ids, return_index=True, return_inverse=True
    )

    loads = np.bincount(bin_indices, lengths)
    counts = np.bincount(bin_indices)
    load_order = np.argsort(loads, kind="stable")
    is_open = loads < capacity
    is_open[
        load_order[np.cumsum(counts[load_order]) > SHARD_PIECES // _POOLED_SHARDS]
    ] = False
    placement_cols = {
        "sequence_id": ranks[first_indices][bin_indices] - 1,
        "offset": offsets,
    }
    passthrough_cols = {
        name: shard[name] for name in ("key", "rank", "length", "shard")
    }
    return pa.table(
        passthrough_cols | placement_cols | {"is_open": is_open[bin_indices]}
    )


def _get_bin_positions(bins: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin, with items sorted by size."""
    sizes = np.array([size for items in bins for size in items], np.int64)
    bin_indices, positions = expand(np.array([len(items) for items in bins], np.int64))
    starts = counts_to_offsets(sizes)[:-1]
    offsets = starts - starts[np.arange(len(sizes)) - positions]
    order = np.argsort(sizes, kind="stable")
    return bin_indices[order], offsets[order]
