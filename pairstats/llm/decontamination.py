"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and searches it for the
benchmark's phrases. The corpus is not shuffled. Words outside the benchmark's vocabulary can never
match, so the index replaces each run of them with a single separator.

The benchmark is broadcast in blocks of bounded size, and a shard's index is built once for all the
blocks that a worker may hold at a time. Only a larger benchmark needs additional passes over the
corpus. Between passes, only the matches found so far are materialized, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    try_divide,
)

from pairstats.llm.arrays import expand, merge_intervals, counts_to_offsets, run_offsets
from pairstats.llm.fm_index import FMIndex
from pairstats.llm.frames import look_up, null_to_empty
from pairstats.llm.tasks import make_text_udf
from pairstats.llm.words import ALPHANUMERIC_TABLE, WordBatch

WINDOW = 13
MIN_SHARE = 0.05
SHARD_BYTES = 4 * 2**20
BLOCK_CHARS = 4 * 2**20
#: Maximum blocks in a worker's memory per pass. A block takes about one byte per character.
PASS_BLOCKS = 32

_SEPARATOR, _FIRST_WORD = 1, 2
_FINDINGS = (
    "struct<n_words:bigint, n_hit:bigint, item_ids:array<string>,"
    " spans:array<struct<start:bigint,end:bigint>>, text:string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_share: float = MIN_SHARE,
    shard_bytes: int = SHARD_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated, text`` for every row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. An item's phrases are its n-grams of ``window``
    words, or the whole item if it is shorter. A word is a *hit* if it is part of a phrase match. A
    document is contaminated if it has any hits and they make up at least ``min_share`` of its words.

    ``item_ids`` are the matched items, as sorted strings. ``spans`` are the maximal runs of hits,
    as zero-based, end-exclusive word offsets, and ``text`` is the document with them removed.

    A null or empty text has no words in either input, and long texts are searched in full. Each row
    is evaluated independently, even if its id is null or duplicated. Items that share an id are
    listed once, and a null item id is listed as the empty string. Other columns are ignored. Empty
    ``docs`` gives empty output, and an empty ``benchmark`` gives no hits.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return _search(
        texts, benchmark, window, min_share, shard_bytes, block_chars
    ).select(
        "row.doc_id",
        *(f"found.{name}" for name in ("n_words", "n_hit", "item_ids", "spans")),
        "contaminated",
        coalesce("found.text", "row.text").alias("text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, unchanged."""
    results = _search(docs, benchmark, window, min_share, SHARD_BYTES, BLOCK_CHARS)
    return results.filter("NOT contaminated").select("row.*")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_share: float,
    shard_bytes: int,
    block_chars: int,
) -> DataFrame:
    """Return each input ``row`` as a struct, its matches in ``found``, and ``contaminated``."""
    spark = docs.sparkSession
    texts = docs.select(struct("*").alias("row"))
    blocks = _blocks(benchmark, block_chars)
    broadcasts = (
        spark.sparkContext.broadcast(_PhraseBlock(items, window)) for items in blocks
    )
    results = texts.withColumn("found", lit(None).cast(_FINDINGS))
    pass_blocks = []
    for first_block in broadcasts:
        if pass_blocks:
            results = _join_materialized_matches(texts, results)
            for block in pass_blocks:
                block.destroy()
        pass_blocks = [first_block, *islice(broadcasts, PASS_BLOCKS - 1)]
        search_udf = make_text_udf(
            spark, partial(_search_shard, pass_blocks), _FINDINGS, shard_bytes
        )
        results = results.withColumn(
            "found", search_udf("row.text", "found.spans", "found.item_ids")
        )
    hit_ratio = try_divide("found.n_hit", "found.n_words")
    return results.withColumn(
        "contaminated", (col("found.n_hit") > 0) & (hit_ratio >= min_share)
    )


def _join_materialized_matches(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Run a pass eagerly and join its matches to each ``row`` as ``found``, or null if none."""
    digest = sha2("row.text", 256).alias("digest")
    matches = any_value(struct("found.spans", "found.item_ids")).alias("found")
    hits = (
        results.filter("found.n_hit > 0")
        .groupBy(digest)
        .agg(matches, count("*").alias("rows"))
    )
    return look_up(texts.select("row", digest), hits, ["digest"], "rows").select(
        "row", "found"
    )


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Yield at least one block of items. Only a single-item block can exceed ``block_chars``."""
    items = benchmark.select(
        null_to_empty(col("item_id").cast("string")), null_to_empty("text")
    )
    block, remaining_chars = [], block_chars
    for item_id, text in items.toLocalIterator():
        size = len(item_id) + len(text) + 1
        if block and size > remaining_chars:
            yield block
            block, remaining_chars = [], block_chars
        block.append((item_id, text))
        remaining_chars -= size
    yield block


class _PhraseBlock:
    """The phrases of a block of items, stored as words dictionary-encoded by ``vocabulary``."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = WordBatch(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_TABLE
        )
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = np.array([item_id for item_id, _ in items], object)
        self._codes = encoded.indices.to_numpy()
        self._counts = words.counts
        self._window = window

    def spell(self, alphabet: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the phrases whose words are all in ``alphabet``.

        Return one zero-padded row of symbols per phrase, and the index of each phrase's item.
        """
        alphabet_codes = (
            pc.index_in(self.vocabulary, alphabet).fill_null(-_FIRST_WORD).to_numpy()
        )
        symbols = alphabet_codes[self._codes] + _FIRST_WORD
        items, positions = expand(
            np.maximum(self._counts - self._window + 1, self._counts > 0)
        )
        starts = counts_to_offsets(self._counts)[items] + positions
        lengths = np.minimum(self._counts, self._window)[items]
        oov_cumsum = counts_to_offsets(symbols == 0)
        candidates = np.flatnonzero(oov_cumsum[starts] == oov_cumsum[starts + lengths])
        ngrams = sliding_window_view(np.pad(symbols, (0, self._window)), self._window)
        length_mask = np.arange(self._window) < lengths[candidates, None]
        return ngrams[starts[candidates]] * length_mask, items[candidates]


class _IndexShard:
    """An FM-index over a shard of texts, restricted to words that occur in at least one block."""

    def __init__(self, words: WordBatch, blocks: list[_PhraseBlock]):
        encoded = words.strings().dictionary_encode()
        vocab_masks = (
            pc.is_in(encoded.dictionary, block.vocabulary) for block in blocks
        )
        in_vocab = reduce(pc.or_, vocab_masks).to_numpy(zero_copy_only=False)
        self._alphabet = encoded.dictionary.filter(in_vocab)
        self._offsets = words.offsets
        codes = np.where(in_vocab, np.cumsum(in_vocab) - 1, -1)[
            encoded.indices.to_numpy()
        ]

        self._known = np.flatnonzero(codes >= 0)
        needs_separator = np.append(True, codes < 0)
        needs_separator[words.offsets] = True
        self._places = np.arange(len(self._known)) + np.cumsum(
            needs_separator[self._known]
        )
        symbols = np.full(self._places.max(initial=0) + 1, _SEPARATOR, np.int32)
        symbols[self._places] = codes[self._known] + _FIRST_WORD
        self._index = FMIndex(symbols, len(self._alphabet) + _FIRST_WORD)

    def search(
        self, block: _PhraseBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, matched word intervals and matched item ids of each text with a hit."""
        ngrams, items = block.spell(self._alphabet)
        order = np.lexsort(ngrams.T)
        item_offsets = run_offsets(*ngrams[order].T)
        phrases = ngrams[order[item_offsets[:-1]]]
        items = items[order]

        phrase_ids, positions = self._index.find(phrases)
        order = np.argsort(positions)
        phrase_ids = phrase_ids[order]
        starts = self._known[np.searchsorted(self._places, positions[order])]
        text_indices = np.searchsorted(self._offsets, starts, side="right") - 1
        starts = starts - self._offsets[text_indices]
        intervals = np.column_stack(
            [starts, starts + np.count_nonzero(phrases, axis=1)[phrase_ids]]
        )
        for start, end in pairwise(run_offsets(text_indices)):
            matched = np.unique(phrase_ids[start:end])
            groups, ordinals = expand(item_offsets[matched + 1] - item_offsets[matched])
            item_ids = block.item_ids[
                np.unique(items[item_offsets[matched][groups] + ordinals])
            ]
            yield text_indices[start], intervals[start:end], item_ids


def _search_shard(
    held: list[Broadcast],
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> Iterator[tuple]:
    blocks = [block.value for block in held]
    words = WordBatch(texts, ALPHANUMERIC_TABLE)
    spans = [
        [(s["start"], s["end"]) for s in prior or ()]
        for prior in earlier_spans.to_pylist()
    ]
    items = [set(prior or ()) for prior in earlier_items.to_pylist()]
    shard = _IndexShard(words, blocks)
    for block in blocks:
        for i, intervals, item_ids in shard.search(block):
            spans[i] = merge_intervals(*np.vstack([intervals, *spans[i]]).T)
            items[i].update(item_ids)
    for i, (n_words, hit_spans) in enumerate(zip(words.counts.tolist(), spans)):
        n_hit = sum(end - start for start, end in hit_spans)
        yield n_words, n_hit, sorted(items[i]), hit_spans, (
            words.cut_out(i, hit_spans) if hit_spans else None
        )
