"""Spelling correction based only on the corpus's own word counts.

*Words* are lowercased runs of Unicode letters and marks in a document's ``text``. A word that
occurs only once may be a typo for a similar common word that often appears in the same context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
)

from pairstats.operators.collocation import bigram_counts
from pairstats.operators.ordering import top_per_group
from pairstats.operators.skew import join_many, screen
from pairstats.workspace import fits_broadcast, store

MIN_COMMON = 10
MIN_SUPPORT = 2

# Cap the segments per word so that the cost of its blocking keys is not quadratic in its length.
_MAX_SEGMENTS = 24


def spelling_suggestions(
    documents: DataFrame, min_common: int = MIN_COMMON, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return ``doc_id, position, token, suggestion, support`` for words that occur only once.

    A suggestion occurs at least ``min_common`` times and is at edit distance 1. Its support is how
    often it follows the token's previous word plus how often it precedes the token's next word. The
    suggestion with the highest support of at least ``min_support`` is returned, with ties going to
    the one that sorts first. Positions are 1-based.

    Of the tokenized text, only suspected typos and potentially supporting bigrams are shuffled.
    """
    words = _tokens_with_context(documents)
    token_counts = words.groupBy("token").agg(count("*").alias("seen"))
    vocabulary = store(token_counts.filter(f"seen = 1 OR seen >= {min_common}"))
    rare = vocabulary.filter("seen = 1").select("token")
    matches = store(
        find_single_edit_matches(rare, vocabulary.filter(col("seen") >= min_common))
    )
    candidates = join_many(store(screen(words, matches, ["token"])), matches, ["token"])

    candidate_cols = ["doc_id", "position", "token", "suggestion"]
    context_expr = (
        "stack(2, previous, suggestion, suggestion, next) AS (source, target)"
    )
    context_pairs = store(candidates.selectExpr(*candidate_cols, context_expr))
    bigrams = words.selectExpr("token AS source", "next AS target")
    # Only words one edit from a suggestion look up its bigrams, so no bigram is a hot join key.
    pair_counts = bigram_counts(screen(bigrams, context_pairs, ["source", "target"]))
    supported = (
        context_pairs.join(pair_counts, ["source", "target"])
        .groupBy(*candidate_cols)
        .agg(F.sum("pair_count").alias("support"))
        .filter(col("support") >= min_support)
    )
    return top_per_group(supported, ["token"], [desc("support"), "suggestion"], 1).drop(
        "rank"
    )


def find_single_edit_matches(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each row of ``words`` to every ``suggestion`` at edit distance 1 from its ``token``.

    An edit inserts, deletes or replaces a code point, and ``dictionary`` must have distinct tokens.
    A single edit affects one segment of a dictionary word and leaves the prefix and suffix around
    it unchanged, so an equi-join on those finds every match without an all-pairs comparison.
    """
    suggestions = dictionary.selectExpr(
        "token AS suggestion", "length(token) AS _length"
    )
    lengths = expr(
        "explode(sequence(greatest(length(token) - 1, 1), length(token) + 1))"
    )
    probes = _with_blocking_keys(words.withColumn("_length", lengths), "token")
    index = store(_with_blocking_keys(suggestions, "suggestion"))
    if not fits_broadcast(index):
        # Prefilter, because each word has dozens of blocking keys and almost none of them match.
        probes = store(screen(probes, index, ["_key"]))
    candidates = join_many(probes, index, ["_key"])
    return (
        candidates.filter(levenshtein("token", "suggestion", 1) == 1)
        .drop("_key")
        .distinct()
    )


def _with_blocking_keys(words: DataFrame, word_col: str) -> DataFrame:
    """Emit one ``_key`` per segment of a word of length ``_length``, hashing the text around it."""
    num_segments = f"greatest(least(_length, {_MAX_SEGMENTS}), 1)"
    prefix = f"left({word_col}, int(_segment * _length DIV {num_segments}))"
    suffix = (
        f"right({word_col}, int(_length - (_segment + 1) * _length DIV {num_segments}))"
    )
    segmented = words.withColumn(
        "_segment", expr(f"explode(sequence(0L, {num_segments} - 1))")
    )
    key = expr(f"xxhash64(_length, _segment, {prefix}, {suffix})")
    return segmented.withColumn("_key", key).drop("_length", "_segment")


def _tokens_with_context(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, position, token``, with the ``previous`` and ``next`` word or null."""
    tokens = regexp_extract_all("text", lit(r"[\p{L}\p{M}]+"), 0)
    # With a plain posexplode, Spark would evaluate the regex again to filter out empty arrays.
    exploded = documents.select("doc_id", tokens.alias("runs")).select(
        "*", posexplode_outer("runs")
    )
    return exploded.filter("pos IS NOT NULL").selectExpr(
        "doc_id",
        "pos + 1L AS position",
        "lower(col) AS token",
        "lower(get(runs, pos - 1)) AS previous",
        "lower(get(runs, pos + 1)) AS next",
    )
