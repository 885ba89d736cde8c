"""Basket-level co-occurrence, ignoring item position.

A basket with x copies of a and y of b contributes x*y to (a, b) and x*(x-1) to (a, a). The result
has ``word, neighbor, score, basket_count, rank`` for each word's ``top`` neighbors, among the pairs
that score more than ``threshold``.

Only *narrow* baskets are exploded into pairs, which bounds the fan-out per word. *Wide* baskets
are never exploded into all word pairs, but the result is still exact:

1. Words with the same counts in the same wide baskets share a *signature* (the ``kind`` column).
   The wide baskets' contribution to a pair depends only on its two signatures.
2. A neighbor that shares no narrow basket with a word can reach its top-k only if it is in the
   top-k by wide baskets alone. Within a signature, only the words that sort first can qualify.
   These are found by tiled matrix products over signatures, each tile returning only its top-k.
3. The wide-basket contribution is computed only for those candidates and the narrow-basket pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
)

from pairstats.functions.evaluation import evaluate_once
from pairstats.operators.cooccurrence import (
    MIN_COUNT,
    TOP,
    min_count,
    symmetrize,
    top_neighbors,
)
from pairstats.operators.ordering import top_per_group
from pairstats.operators.products import top_dot_products
from pairstats.operators.skew import join_skew_aware, join_lookup, join_tiled
from pairstats.workspace import materialize, materialize_with_count, store

MAX_NARROW_WIDTH = 128
# A word in more wide baskets than this gets a unique signature, to avoid comparing long arrays.
_PROFILE_LENGTH = 32


def top_neighbors_from_arrays(
    baskets: DataFrame,
    threshold: int = MIN_COUNT,
    top: int = TOP,
    max_narrow_width: int = MAX_NARROW_WIDTH,
) -> DataFrame:
    """Rank neighbors from ``basket, words`` rows, counting duplicate words and ignoring nulls."""
    compacted = baskets.select(
        "basket", evaluate_once(array_compact("words")).alias("words")
    )
    is_wide = size(array_distinct("words")) > max_narrow_width
    wide_items, wide_item_count = materialize_with_count(
        compacted.filter(is_wide)
        .select("basket", explode("words").alias("word"))
        .groupBy("basket", "word")
        .agg(count("*").alias("copies"))
    )
    return _top_pairs(
        compacted.filter(~is_wide),
        wide_items if wide_item_count else None,
        threshold,
        top,
    )


def top_neighbors_from_rows(
    items: DataFrame,
    threshold: int = MIN_COUNT,
    top: int = TOP,
    max_narrow_width: int = MAX_NARROW_WIDTH,
) -> DataFrame:
    """Rank neighbors from ``basket, word`` rows, ignoring duplicates and null words.

    Rows are counted per basket first, so only narrow baskets are collected into arrays.
    """
    items = items.filter("word IS NOT NULL")
    widths = items.groupBy("basket").agg(count("*").alias("width"))
    wide_baskets, wide_basket_count = materialize_with_count(
        widths.filter(col("width") > max_narrow_width)
    )
    wide_items = None
    if wide_basket_count:
        flagged = materialize(
            join_lookup(items.distinct(), wide_baskets, ["basket"], "width")
        )
        wide_items = flagged.filter("width IS NOT NULL").selectExpr(
            "basket", "word", "1L AS copies"
        )
        items = flagged.filter("width IS NULL")
    narrow_baskets = items.groupBy("basket").agg(collect_set("word").alias("words"))
    return _top_pairs(narrow_baskets, wide_items, threshold, top)


def _top_pairs(
    narrow_baskets: DataFrame, wide_items: DataFrame | None, threshold: int, top: int
) -> DataFrame:
    """Rank pairs from narrow ``words`` arrays and any wide ``basket, word, copies`` rows."""
    if wide_items is None:
        scored = symmetrize(_count_narrow_pairs(narrow_baskets))
    else:
        narrow_pairs = symmetrize(materialize(_count_narrow_pairs(narrow_baskets)))
        repeated = wide_items.filter("copies > 1")
        self_pairs = repeated.selectExpr("word", "word", "copies * (copies - 1)", "1")
        scored = (
            narrow_pairs.union(self_pairs)
            .union(_wide_basket_contributions(wide_items, narrow_pairs, top))
            .groupBy("word", "neighbor")
            .agg(
                F.sum("score").alias("score"),
                F.sum("basket_count").alias("basket_count"),
            )
        )
    return top_neighbors(min_count(scored, threshold), top)


def _count_narrow_pairs(narrow_baskets: DataFrame) -> DataFrame:
    """Build the upper triangular matrix (``word <= neighbor``) for baskets known to be narrow."""
    word_counts_sql = """transform(sort_array(array_distinct(words)),
        word -> (word, bigint(size(words) - size(array_remove(words, word))) AS copies))"""
    pairs = (
        narrow_baskets.select(evaluate_once(expr(word_counts_sql)).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item)")
        .selectExpr("item.*", "inline(slice(items, place + 1, size(items)))")
        .toDF("word", "copies", "neighbor", "other_copies")
    )
    weight_sql = (
        "IF(word = neighbor, copies * (copies - 1) DIV 2, copies * other_copies)"
    )
    return _aggregate_cooccurrences(pairs, expr(weight_sql), "word", "neighbor")


def _aggregate_cooccurrences(pairs: DataFrame, weight: Column, *keys: str) -> DataFrame:
    grouped = pairs.filter(weight > 0).groupBy(*keys)
    return grouped.agg(F.sum(weight).alias("score"), count("*").alias("basket_count"))


def _word_signatures(wide_items: DataFrame) -> DataFrame:
    """Return ``word, kind``, where ``kind`` is a hash of the word's count in each wide basket."""
    capped_items = top_per_group(wide_items, ["word"], ["basket"], _PROFILE_LENGTH + 1)
    profiles = capped_items.groupBy("word").agg(
        expr("sort_array(collect_list((basket, copies))) AS profile")
    )
    hash_input_sql = (
        f"to_json((profile, IF(size(profile) > {_PROFILE_LENGTH}, word, NULL)))"
    )
    return profiles.selectExpr("word", f"unhex(sha2({hash_input_sql}, 256)) AS kind")


def _wide_basket_contributions(
    wide_items: DataFrame, narrow_pairs: DataFrame, top: int
) -> DataFrame:
    """Compute the wide-basket score of each pair of distinct words that can reach the top-k."""
    word_stats = wide_items.groupBy("word").agg(
        count("*").alias("spread"), F.min("basket").alias("home")
    )
    signatures = store(_word_signatures(wide_items).join(word_stats, "word"))
    # Keep one extra, because a word may appear among its own signature's top neighbors.
    first_words = top_per_group(signatures, ["kind"], ["word"], top + 1)
    first_words = store(
        first_words.selectExpr("word", "kind", "home", "rank = 1 AS leads")
    )
    representatives = first_words.filter("leads").select("word", "kind")
    top_matches = store(
        top_dot_products(wide_items, first_words, top + 1)
        .join(representatives, "word")
        .drop("word")
    )
    candidates = join_tiled(signatures, top_matches, ["kind"])

    pair_cols = ["word", "neighbor"]
    pairs_to_score = store(
        candidates.select(*pair_cols).union(narrow_pairs.select(*pair_cols)).distinct()
    )
    keyed_pairs = pairs_to_score.filter("word != neighbor")
    for side in pair_cols:
        signature_lookup = signatures.selectExpr(
            f"word AS {side}", f"(spread, kind) AS {side}_kind"
        )
        keyed_pairs = join_skew_aware(keyed_pairs, signature_lookup, [side])
    # Look up each basket of the rarer signature among those of the more frequent one.
    rare_sql, frequent_sql = (
        f"{func}(word_kind, neighbor_kind).kind" for func in ("least", "greatest")
    )
    keyed_pairs = store(
        keyed_pairs.selectExpr(
            *pair_cols, f"{rare_sql} AS kind", f"{frequent_sql} AS other_kind"
        )
    )
    signature_baskets = store(
        wide_items.join(representatives, "word").select("basket", "kind", "copies")
    )
    shared_baskets = join_tiled(
        keyed_pairs.drop(*pair_cols).distinct(), signature_baskets, ["kind"]
    ).join(
        signature_baskets.toDF("basket", "other_kind", "other_copies"),
        ["basket", "other_kind"],
    )
    contributions = store(
        _aggregate_cooccurrences(
            shared_baskets, expr("copies * other_copies"), "kind", "other_kind"
        )
    )
    scored = join_skew_aware(keyed_pairs, contributions, ["kind", "other_kind"])
    return scored.select(*pair_cols, "score", "basket_count")
