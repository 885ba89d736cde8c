"""Measure how term distributions differ between the sources of each language.

Identical texts in a language are deduplicated into one row that records the number of copies per
source. Each distinct text is tokenized once, and the copy counts weight its contribution to
document frequencies and term counts. Only texts with a duplicate hash are shuffled.

The full source-by-term matrix is never materialized. A source assigns the same *floor* probability
to every term it does not use, so sources are compared on observed terms only, in tiles of bounded
size. All calculations use integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from pairstats.llm.arrays import counts_to_offsets
from pairstats.llm.bloom import BloomFilter
from pairstats.llm.frames import null_to_empty
from pairstats.llm.tasks import combine_slices, map_groups
from pairstats.llm.words import ALPHABETIC_TABLE, WordBatch
from pairstats.operators.ordering import top_per_group, with_rank
from pairstats.operators.skew import join_skew_aware
from pairstats.workspace import store

_GROUP = ["lang", "source"]
_TALLIES = "lang string, term binary, documents bigint, members array<int>, counts array<bigint>"
_DISTANCES = "lang string, source string, item string, value bigint"


@dataclass(frozen=True)
class DivergenceConfig:
    """Configuration for :func:`audit_sources`. The tile sizes only affect partitioning."""

    #: Minimum document frequency for a term to be in a language's vocabulary.
    min_documents: int = 30
    #: Additive smoothing: the pseudocount added to every vocabulary term.
    smoothing: int = 5
    #: Fixed-point scale. Probabilities are multiplied by this, rounded down and incremented by 1.
    resolution: int = 10**9
    top_terms: int = 50
    tile_sources: int = 64
    tile_terms: int = 4096

    def probability(self, count: str, total: str) -> Column:
        """Return a term's probability ``count / total``, smoothed over ``vocabulary`` terms."""
        numerator = (
            f"CAST({count} + {self.smoothing} AS DECIMAL(19)) * {self.resolution}"
        )
        return expr(
            f"1 + {numerator} DIV greatest({total} + {self.smoothing} * vocabulary, 1)"
        )


def audit_sources(
    docs: DataFrame, settings: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compute pairwise source distances and overrepresented terms for each language.

    Takes documents with ``text, lang, source`` and returns ``lang, source, part, item, value, rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Where ``part`` is
    ``pair``, the item is another source in the language, and the value is the L1 distance between
    the two sources' probabilities over the vocabulary. Where it is ``term``, the item is a term
    that is more probable in the source than in the language overall, and the value is the
    difference. Ranks start at 1 per source and part, ordered by descending value and then by item.
    Only ``term`` rows are limited, to ``top_terms``.

    A null text, language or source is treated as an empty string, and long texts are not truncated.
    Every row counts as a document, including duplicates, and ids are not used. A source with no
    terms is still compared, and all distances are 0 in a language with an empty vocabulary. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        *(null_to_empty(col(c).cast("string")).alias(c) for c in (*_GROUP, "text"))
    )
    text_key = xxhash64("lang", "text")
    hashes = store(texts.select(*_GROUP, text_key.alias("hash")))
    source_ids = with_rank(hashes.select(*_GROUP).distinct(), ["source"], by=["lang"])
    source_ids = store(source_ids.selectExpr(*_GROUP, "int(rank - 1) AS member"))

    duplicate_hashes = store(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    deduplicated = _deduplicate_texts(
        *BloomFilter(duplicate_hashes).screen(texts, text_key), source_ids
    )
    counts = store(_count_frequent_terms(deduplicated, settings.min_documents))
    source_stats = store(_with_totals(source_ids, counts))
    term_probs = join_skew_aware(counts, source_stats, ["lang", "member"], "terms")
    term_probs = term_probs.withColumn("p", settings.probability("count", "total"))
    return _compare_source_pairs(term_probs, source_stats, settings).unionByName(
        _top_overrepresented_terms(term_probs, settings)
    )


def _deduplicate_texts(
    candidates: DataFrame, unique_texts: DataFrame, source_ids: DataFrame
) -> DataFrame:
    """Return ``lang, members, copies, text``: each distinct text with its count per source."""
    candidates, unique_texts = (
        join_skew_aware(df, source_ids, _GROUP) for df in (candidates, unique_texts)
    )
    per_source = candidates.groupBy("lang", "text", "member").count()
    per_text = per_source.groupBy("lang", "text").agg(
        expr("collect_list((member, count)) AS held")
    )
    per_text = per_text.selectExpr(
        "lang", "held.member AS members", "held.count AS copies", "text"
    )
    return per_text.union(
        unique_texts.selectExpr("lang", "array(member)", "array(1L)", "text")
    )


def _count_frequent_terms(deduplicated: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang, term, lang_count, member, count`` per vocabulary term and source using it."""
    partial_counts = combine_slices(
        deduplicated, _weighted_terms, _aggregate_term_counts, _TALLIES
    )
    # After pre-aggregation, even a very common term has only one row per many megabytes of text.
    term_window = Window.partitionBy("lang", "term")
    with_doc_freq = partial_counts.withColumn(
        "documents", F.sum("documents").over(term_window)
    )
    return (
        with_doc_freq.filter(col("documents") >= min_documents)
        .selectExpr(
            "lang", "term", "inline(arrays_zip(members, counts)) AS (member, count)"
        )
        .groupBy("lang", "term", "member")
        .agg(F.sum("count").alias("count"))
        .withColumn("lang_count", F.sum("count").over(term_window))
    )


def _weighted_terms(texts: pa.RecordBatch) -> Iterator[pa.Table]:
    """Emit one row per text, term and source, weighted by the text's copy count in that source."""
    words = WordBatch(texts["text"], ALPHABETIC_TABLE)
    terms = words.strings().dictionary_encode()
    num_terms = max(len(terms.dictionary), 1)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    keys, term_freqs = np.unique(
        text_indices * num_terms + terms.indices.to_numpy(), return_counts=True
    )
    text_indices, term_ids = np.divmod(keys, num_terms)

    # Emit one source per text at a time, so memory use does not grow with a text's source count.
    source_ids = texts["members"].flatten()
    copies = texts["copies"].flatten().to_numpy()
    offsets = counts_to_offsets(texts["members"].value_lengths().to_numpy())
    cursors = offsets[text_indices]
    while len(cursors):
        term_columns = {
            "lang": texts["lang"].take(text_indices),
            "term": terms.dictionary.take(term_ids),
        }
        weights = {"documents": copies[cursors], "count": copies[cursors] * term_freqs}
        yield pa.table({**term_columns, "member": source_ids.take(cursors), **weights})
        has_next = cursors + 1 < offsets[text_indices + 1]
        text_indices = text_indices[has_next]
        term_ids = term_ids[has_next]
        term_freqs = term_freqs[has_next]
        cursors = cursors[has_next] + 1


def _aggregate_term_counts(terms: pa.Table) -> pa.Table:
    """Aggregate :func:`_weighted_terms` output into one row per term, with per-source counts."""
    per_source = terms.group_by(["lang", "term", "member"], use_threads=False)
    summed = per_source.aggregate([("documents", "sum"), ("count", "sum")])
    aggregations = [("documents_sum", "sum"), ("member", "list"), ("count_sum", "list")]
    per_term = summed.group_by(["lang", "term"], use_threads=False).aggregate(
        aggregations
    )
    return per_term.rename_columns(["lang", "term", "documents", "members", "counts"])


def _with_totals(source_ids: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each source's distinct ``terms`` and ``total`` count, plus language-level totals."""
    source_totals = counts.groupBy("lang", "member").agg(
        expr("count(*) terms"), expr("sum(count) total")
    )
    lang_totals = counts.groupBy("lang").agg(
        count_distinct("term").alias("vocabulary"), F.sum("count").alias("lang_total")
    )
    source_counts = source_ids.groupBy("lang").agg(F.count("*").alias("sources"))
    lang_stats = source_counts.join(lang_totals, "lang", "left")
    return (
        source_ids.join(source_totals, ["lang", "member"], "left")
        .join(lang_stats, "lang")
        .fillna(0)
    )


def _top_overrepresented_terms(
    term_probs: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    excess = col("p") - settings.probability("lang_count", "lang_total")
    item = col("term").cast("string").alias("item")
    terms = term_probs.select(
        *_GROUP, lit("term").alias("part"), item, excess.alias("value")
    )
    order = [desc("value"), "item"]
    return top_per_group(terms.filter("value > 0"), _GROUP, order, settings.top_terms)


def _compare_source_pairs(
    term_probs: DataFrame, source_stats: DataFrame, settings: DivergenceConfig
) -> DataFrame:
    """Compute pairwise source distances per language, tiled by two source bands and a term block."""
    num_blocks = f"(1 + vocabulary DIV {settings.tile_terms})"
    common_columns = ["lang", "member", "sources", "p", "block"]
    cells = term_probs.withColumn("block", expr(f"pmod(xxhash64(term), {num_blocks})"))
    # Replicate each source's floor to all its tiles, including those where it has no terms.
    floors = source_stats.withColumn("p", settings.probability("0", "total"))
    floors = floors.withColumn("block", expr(f"explode(sequence(0, {num_blocks} - 1))"))
    rows = cells.select(*common_columns, "term").unionByName(
        floors.select(*common_columns, "source", "vocabulary"), allowMissingColumns=True
    )
    last_band = f"(sources - 1) DIV {settings.tile_sources}"
    tiled = (
        rows.withColumn("band", expr(f"member DIV {settings.tile_sources}"))
        .withColumn("other", expr(f"explode(sequence(0, {last_band}))"))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .drop("other", "sources")
    )
    partial_distances = map_groups(
        tiled, ["lang", "low", "high", "block"], _compare_tile, _DISTANCES
    )
    distances = partial_distances.groupBy(*_GROUP, "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs = (
        "stack(2, source, 'pair', item, item, 'pair', source) AS (source, part, item)"
    )
    rank = row_number().over(Window.partitionBy(*_GROUP).orderBy(desc("value"), "item"))
    return distances.selectExpr("lang", symmetric_pairs, "value").withColumn(
        "rank", rank
    )


def _compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the L1 distance of each source pair.

    The sum of ``|p - q|`` equals ``sum(q) - sum(p)`` plus twice the sum of the positive values of
    ``p - q``. If ``p`` has the lower floor, it can exceed ``q`` only on terms that its source uses,
    so all other terms are skipped. The first block accounts for the floors of all terms.
    """
    lang, low_band, high_band, block = (value.as_py() for value in key)
    floor_order = [("p", "ascending"), ("member", "ascending")]
    sources = tile.filter(pc.is_null(tile["term"])).sort_by(floor_order)
    cells = tile.filter(pc.is_valid(tile["term"]))
    floors = sources["p"].to_numpy()
    bands = sources["band"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    p = np.repeat(floors[:, None], len(terms.dictionary), axis=1)
    rows = pc.index_in(cells["member"], sources["member"]).to_numpy()
    p[rows, terms.indices.to_numpy()] = cells["p"].to_numpy()
    masses = (p - floors[:, None]).sum(axis=1)
    if block == 0:
        masses += floors * sources["vocabulary"].to_numpy()

    left_rows, right_rows = np.nonzero(
        np.triu((bands[:, None] != bands) | (low_band == high_band), 1)
    )
    distances = masses[right_rows] - masses[left_rows]
    for row in np.unique(left_rows):
        used_terms = np.flatnonzero(p[row] > floors[row])
        pair_mask = left_rows == row
        distances[pair_mask] += 2 * (
            p[row, used_terms] - p[np.ix_(right_rows[pair_mask], used_terms)]
        ).clip(0).sum(axis=1)
    pair_columns = {
        "source": sources["source"].take(left_rows),
        "item": sources["source"].take(right_rows),
    }
    return pa.table(
        {"lang": pa.repeat(lang, len(distances)), **pair_columns, "value": distances}
    )
