"""Near-duplicate detection with banded DartMinHash signatures and exact verification.

1. Each text's signature assigns it to one LSH *bucket* per band. Identical texts are one ``node``.
2. Buckets with the same minimum node are merged into a *cell*. Nodes are hashes, so the chance of
   merging two buckets is roughly their overlap, and each text is shuffled to only a few cells.
3. Each cell is split into *tiles* of bounded size. A task computes exact similarities within a tile
   and emits at most one edge per text. Connected components turn the edges into duplicate classes.
4. In a cell with several tiles, some pairs have not been compared yet. Texts that share too few
   shingles with all the others are pruned, and pairs within the cell's largest class are skipped.
   The rest are compared across pairs of tiles. Bucket size is therefore never capped, and a huge
   group of near duplicates, or of texts with a common passage, takes linear time unless many of
   them fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairstats.graph.components import connected_components
from pairstats.llm.arrays import run_offsets
from pairstats.llm.dart_minhash import band_keys, compute_signatures
from pairstats.llm.frames import (
    KeySet,
    first_row_per_group,
    select_id_and_text,
    look_up,
    null_to_empty,
)
from pairstats.llm.postings import (
    POSTINGS_SCHEMA,
    RANGE_BYTES,
    PostingRouter,
    unpack_postings,
)
from pairstats.llm.shingles import (
    label_connected_components,
    occurrences,
    jaccard_similarity_matrix,
    weighted_shingles,
)
from pairstats.llm.tasks import map_groups, map_slices
from pairstats.workspace import Scratch, store

# Memory overhead of computing one signature, expressed in equivalent bytes of input text.
_SIGNATURE_BYTES = 4096
_SIGNING_SLICE_BYTES = 2**18
# Per-text overhead, in shingles, added when sizing tiles. This also bounds the texts per tile.
_TEXT_COST = 1024
# Sentinel owner for a shingle that appears in multiple texts.
_SHARED = 0


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles, weighted by occurrence
    count, is at least ``threshold``. There are no false positives. A pair with similarity s is
    missed with a probability of at most ``(1 - s**band_rows) ** bands``: by default 6e-5 at 0.8,
    and 3e-7 at 0.85. ``tile_shingles`` controls how much data one task compares at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )


def find_near_duplicates(
    docs: DataFrame, options: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept, text_hash`` for every input row.

    A class is a connected component of the similarity graph. Its ``class_id`` is its smallest
    ``doc_id``, and that document is kept. ``text_hash`` is the 64-bit hash that identifies a text.

    Null text is treated as empty. A text shorter than one shingle matches only texts with the same
    words, and long texts are not truncated. Null ids sort last, and texts with the same id are
    ordered by hash. Duplicate rows each get an identical result row, and each counts toward
    ``class_size``. Other columns are ignored, and empty input produces empty output.
    """
    with Scratch() as scratch:
        texts = select_id_and_text(docs).select(
            "doc_id", _text_hash().alias("node"), "text"
        )
        schema = "doc_id bigint, node bigint, shingles bigint, buckets array<bigint>"
        signature_fn = partial(_compute_signature_batches, options)
        signatures = store(
            map_slices(
                texts, signature_fn, schema, _SIGNING_SLICE_BYTES, _SIGNATURE_BYTES
            )
        )
        members = store(_find_candidate_members(signatures))
        member_texts, _ = KeySet(members.select("doc_id")).split(texts)
        candidates = store(member_texts.select("node", "text").dropDuplicates(["node"]))
        groups = _cluster_candidates(members.drop("doc_id"), candidates, options)
        return scratch.keep(
            _assign_classes(signatures.select("doc_id", "node"), groups)
        )


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, unchanged, without duplicate rows."""
    duplicates = find_near_duplicates(docs, options).filter("class_size > 1")
    counts = duplicates.groupBy("doc_id", "text_hash", "kept").count()
    key = {"doc_id": col("doc_id").cast("bigint"), "text_hash": _text_hash()}
    _, unique_docs = KeySet(counts.filter("NOT kept OR count > 1").select(*key)).split(
        docs, **key
    )
    repeated_keys = counts.filter("kept AND count > 1").select(*key)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs, _ = KeySet(repeated_keys).split(docs, **key)
    return unique_docs.union(first_row_per_group(repeated_docs, _text_hash()))


def _text_hash() -> Column:
    return xxhash64(null_to_empty("text"))


def _compute_signature_batches(
    options: NearDedupConfig, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    owners, hashes, weights = weighted_shingles(rows["text"], options.shingle_words)
    signatures = compute_signatures(
        owners, hashes, weights, len(rows), options.bands * options.band_rows
    )
    keys = band_keys(signatures, options.bands).view(np.int64)
    buckets = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * options.bands, keys.ravel()
    )
    shingle_counts = pa.array(np.bincount(owners, weights).astype(np.int64))
    batch = rows.drop_columns("text").append_column("shingles", shingle_counts)
    yield batch.append_column("buckets", buckets)


def _find_candidate_members(signatures: DataFrame) -> DataFrame:
    """Return ``cell, node, shingles, doc_id`` for texts sharing a bucket with a different text."""
    entries = signatures.withColumn("bucket", explode("buckets")).drop("buckets")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("cell"),
        F.max("node").alias("last"),
        count("*").alias("entries"),
    )
    shared_buckets = buckets.filter("cell != last").drop("last")
    candidates = look_up(entries, shared_buckets, ["bucket"], "entries").filter(
        "cell IS NOT NULL"
    )
    return candidates.groupBy("cell", "node", "shingles").agg(
        F.min("doc_id").alias("doc_id")
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, options: NearDedupConfig
) -> DataFrame:
    """Return ``node, group`` for every text with at least one verified near duplicate."""
    cells = members.groupBy("cell").agg(
        _tiles_needed(options).alias("tiles"),
        F.min("shingles").alias("fewest"),
        count("*").alias("members"),
    )
    members = store(look_up(members, cells, ["cell"], "members"))
    tiled = members.select(
        "cell", _assign_tile(ceil("tiles")), "node", col("node").alias("group")
    )
    edges = store(_verify_candidates(tiled.join(texts, "node"), options))
    groups = store(connected_components(edges).drop("size"))

    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return groups
    candidates = _prune_candidates(multi_tile_members, texts, options).join(
        groups, "node", "left"
    )
    candidates = store(candidates.withColumn("group", coalesce("group", "node")))
    cross_tile_edges = store(
        _verify_candidates(_tile_pairs(candidates, texts, options), options)
    )
    if cross_tile_edges.isEmpty():
        return groups
    return connected_components(cross_tile_edges.union(groups)).drop("size")


def _tiles_needed(options: NearDedupConfig) -> Column:
    """Return the fractional tile count for a group of members, capping each text at one tile."""
    costs = least(col("shingles") + _TEXT_COST, lit(options.tile_shingles))
    return F.sum(costs) / options.tile_shingles


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("cell", "node"), num_tiles).alias("tile")


def _verify_candidates(tiled: DataFrame, options: NearDedupConfig) -> DataFrame:
    """Return enough ``src, dst`` edges to connect all similar groups within each tile."""

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        groups = rows["group"].to_numpy()
        is_similar = (
            jaccard_similarity_matrix(rows["text"], options.shingle_words)
            >= options.threshold
        )
        roots = groups[label_connected_components(is_similar)]
        return pa.table({"src": groups[groups != roots], "dst": roots[groups != roots]})

    rows = tiled.select("cell", "tile", "group", "text")
    return map_groups(rows, ["cell", "tile"], find_edges, "src bigint, dst bigint")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, options: NearDedupConfig
) -> DataFrame:
    """Keep only members that share enough shingles with other texts to reach the threshold."""
    nodes = members.select("node", "shingles").distinct()
    num_ranges = 1 + nodes.agg(F.sum("shingles")).first()[0] // options.tile_shingles
    router = PostingRouter.to(num_ranges)

    def emit_postings(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_indices, hashes = occurrences(rows["text"], options.shingle_words)
        hashes, owners = _resolve_hash_owners(
            hashes, rows["node"].to_numpy()[row_indices]
        )
        yield router.pack(hashes % num_ranges, hashes, owners)

    def count_unshared_shingles(rows: pa.Table) -> pa.Table:
        _, owners = _resolve_hash_owners(*unpack_postings(rows))
        owners, counts = np.unique_counts(owners[owners != _SHARED])
        return pa.table({"node": owners, "private": counts})

    postings = map_slices(
        texts.join(nodes, "node", "semi"), emit_postings, POSTINGS_SCHEMA, RANGE_BYTES
    )
    counts = router.deliver(
        postings, count_unshared_shingles, "node bigint, private bigint"
    )
    unshared_counts = counts.groupBy("node").agg(F.sum("private").alias("private"))
    # Upper bound on similarity: assume the cell's shortest text contains every shingle that this
    # text shares with any other.
    overlap = col("shingles") - coalesce("private", lit(0))
    max_similarity = overlap / (col("shingles") + greatest("fewest", overlap) - overlap)
    candidates = members.join(unshared_counts, "node", "left").filter(
        max_similarity >= options.threshold
    )
    return candidates.select("cell", "node", "shingles")


def _resolve_hash_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with its owner, or with ``_SHARED`` if it occurs more than once."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    first_indices = order[offsets[:-1]]
    return hashes[first_indices], np.where(
        np.diff(offsets) == 1, owners[first_indices], _SHARED
    )


def _tile_pairs(
    members: DataFrame, texts: DataFrame, options: NearDedupConfig
) -> DataFrame:
    """Replicate members into tile pairs for comparison across tiles.

    Every member outside its cell's largest group (``core``) is paired with all others in the cell.
    """
    group_sizes = members.groupBy("cell", "group").agg(
        _tiles_needed(options).alias("tiles")
    )
    cells = group_sizes.groupBy("cell").agg(
        F.max(struct("tiles", "group")).alias("core"), F.sum("tiles").alias("tiles")
    )
    multi_group_cells = cells.filter("tiles > core.tiles")
    candidates = look_up(members, multi_group_cells, ["cell"], "tiles").filter(
        "tiles IS NOT NULL"
    )

    noncore_tiles = expr("ceil(tiles - core.tiles)")
    core_tiles = expr("ceil(core.tiles)")
    in_core = col("group") == col("core.group")
    tile_id = when(in_core, noncore_tiles + _assign_tile(core_tiles)).otherwise(
        _assign_tile(noncore_tiles)
    )
    partner_ids = sequence(
        lit(0), when(in_core, noncore_tiles).otherwise(noncore_tiles + core_tiles) - 1
    )
    replicated = candidates.join(texts, "node").withColumn(
        "partner", explode(partner_ids)
    )
    pair_id = least(tile_id, "partner") * (noncore_tiles + core_tiles) + greatest(
        tile_id, "partner"
    )
    return replicated.withColumn("tile", pair_id)


def _assign_classes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign a class to each ``doc_id, node`` row, combining node groups and exact duplicates."""
    nodes = rows.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes = nodes.join(groups, "node", "left").filter(
        "copies > 1 OR `group` IS NOT NULL"
    )
    nodes = store(nodes.withColumn("group", coalesce("group", "node")))
    canonical_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "node")
    ).alias("first")
    classes = nodes.groupBy("group").agg(canonical_doc, F.sum("copies").alias("size"))
    nodes = look_up(nodes, classes, ["group"], "size").select(
        "node", "copies", "first", "size"
    )
    return look_up(rows, nodes, ["node"], "copies").selectExpr(
        "doc_id",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "size IS NULL OR (doc_id <=> first.doc_id AND node = first.node) AS kept",
        "node AS text_hash",
    )
