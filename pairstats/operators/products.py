"""Top-N entries per row of a sparse matrix product, without materializing the full product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from pairstats.operators.ordering import top_per_group, with_rank
from pairstats.operators.skew import join_skew_aware, join_tiled
from pairstats.session import shuffle_partitions
from pairstats.workspace import store

BLOCK_WORDS = 2048

_BASKETS_PER_STEP = 512
# A strip holds up to a full block of words, so a task fits far fewer strips than ordinary rows.
_STRIPS_PER_TASK = 16


def top_dot_products(cells: DataFrame, words: DataFrame, n: int) -> DataFrame:
    """Return ``word, neighbor`` for each word's top ``n`` neighbors by dot product of ``copies``.

    Ties go to the neighbor that sorts first. ``cells`` has columns ``basket, word, copies``.
    ``words`` has one row per candidate neighbor: ``word``, ``home`` (one of its baskets) and
    ``leads`` (whether to compute neighbors for this word).

    Words are sorted by ``home`` and split into blocks. A *tile* is a pair of blocks with their
    shared baskets. A basket's cells within one block are shuffled as a single row, a *strip*.
    """
    ranked = with_rank(words.select("word", "home", "leads"), ["home", "word"])
    blocks = store(
        ranked.selectExpr("word", "leads", f"rank DIV {BLOCK_WORDS} AS block")
    )
    baskets = (
        cells.groupBy("basket")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    indexed = join_skew_aware(cells, store(baskets), ["basket"], "count")
    indexed = indexed.selectExpr("number AS basket", "word", "copies")
    grouped = join_skew_aware(indexed, blocks, ["word"]).groupBy("basket", "block")
    strips = store(grouped.agg(expr("collect_list((word, copies, leads)) AS cells")))
    basket_blocks = strips.selectExpr("basket", "block AS other")
    tiles = join_tiled(strips, basket_blocks, ["basket"], _STRIPS_PER_TASK).selectExpr(
        "basket",
        """stack(2, true, block, other, filter(cells, cell -> cell.leads),
            false, other, block, cells) AS (asks, row_block, column_block, cells)""",
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        cell_lists = tile["cells"].combine_chunks()
        strip_idx = cell_lists.value_parent_indices().to_numpy()
        flat = cell_lists.flatten()
        _, basket_idx = np.unique(tile["basket"].to_numpy(), return_inverse=True)
        batch_idx, batch_offset = np.divmod(basket_idx[strip_idx], _BASKETS_PER_STEP)
        is_query = tile["asks"].to_numpy()[strip_idx]
        weights = flat.field("copies").to_numpy()
        vocabs = [
            pc.unique(flat.field("word").filter(m)).sort()
            for m in (is_query, ~is_query)
        ]
        word_idx = [
            pc.index_in(flat.field("word"), v).fill_null(0).to_numpy() for v in vocabs
        ]

        def to_dense(side: int, mask: np.ndarray) -> np.ndarray:
            matrix = np.zeros((len(vocabs[side]), batch_offset.max() + 1))
            matrix[word_idx[side][mask], batch_offset[mask]] = weights[mask]
            return matrix

        batch_masks = (batch_idx == i for i in range(batch_idx.max() + 1))
        products = (
            to_dense(0, m & is_query) @ to_dense(1, m & ~is_query).T
            for m in batch_masks
        )
        scores = sum(products, next(products))
        row_idx, results = np.arange(len(scores)), []
        for _ in range(max(n, 1)):
            col_idx = scores.argmax(axis=1)
            best = [vocabs[0], vocabs[1].take(col_idx), scores[row_idx, col_idx]]
            results.append(
                pa.table(best, names=["word", "neighbor", "score"]).filter(best[2] > 0)
            )
            scores[row_idx, col_idx] = 0
        return pa.concat_tables(results)

    schema = words.selectExpr(
        "word", "word AS neighbor", "double(NULL) AS score"
    ).schema
    # Tiles are small but compute-heavy, so partitions must not be coalesced by input size.
    tile_keys = ["row_block", "column_block"]
    partitioned = tiles.filter("size(cells) > 0").repartition(
        shuffle_partitions(tiles), *tile_keys
    )
    candidates = partitioned.groupBy(*tile_keys).applyInArrow(
        multiply_tile, schema.toNullable()
    )
    top_neighbors = top_per_group(candidates, ["word"], [desc("score"), "neighbor"], n)
    return top_neighbors.select("word", "neighbor")
