"""Remove passages that are duplicated across documents.

Every window of consecutive words gets a Rabin-Karp hash, and Spark groups equal hashes to find the
first document containing each. Later documents are joined with their duplicate hashes, and the
matching windows are merged into maximal intervals. Only those documents' texts are shuffled.

A second Rabin-Karp hash assigns each window to a range. The number of ranges grows with the corpus,
so a window is only ever compared with about a million others, and its false positive probability
stays near 2**-44 at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length

from pairstats.llm.arrays import merge_intervals, mix, run_offsets, to_blobs
from pairstats.llm.bloom import BloomFilter
from pairstats.llm.frames import select_id_and_text
from pairstats.llm.postings import (
    POSTINGS_SCHEMA,
    RANGE_BYTES,
    PostingRouter,
    unpack_postings,
)
from pairstats.llm.tasks import map_slices, make_text_udf
from pairstats.llm.words import HASH_BASES, WordBatch, rolling_hashes
from pairstats.workspace import store

WINDOW_WORDS = 13

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, n_words, n_removed, spans, text`` per row.

    Words are delimited by ASCII whitespace. A word is removed if it is part of a sequence of
    ``window`` words that also occurs in a document with a smaller id. ``spans`` holds the removed
    intervals as zero-based, end-exclusive word offsets, and ``text`` is the remaining text.

    A null text is treated as empty, a text shorter than one window is unchanged, and long texts are
    not truncated. Rows with the same id are not deduplicated against each other. Rows with a null id
    cannot be ordered, so they are unchanged and cause no removals elsewhere. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    ranges = (
        1
        + (texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // range_bytes
    )
    route = PostingRouter.to(ranges)
    emit_postings = partial(_emit_window_postings, window, ranges, route)
    postings = map_slices(texts_with_id, emit_postings, POSTINGS_SCHEMA, range_bytes)
    duplicates = route.deliver(
        postings,
        lambda rows: _emit_duplicate_postings(ranges, route, rows),
        POSTINGS_SCHEMA,
    )
    duplicates_by_doc = store(
        route.deliver(
            duplicates, _group_duplicates_by_document, "doc_id bigint, hashes binary"
        )
    )

    candidates, unaffected = BloomFilter(duplicates_by_doc.select("doc_id")).screen(
        texts, col("doc_id")
    )
    with_hashes = candidates.join(duplicates_by_doc, "doc_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    remove_spans_udf = make_text_udf(
        docs.sparkSession, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
    deduplicated = with_hashes.withColumn("cut", remove_spans_udf("text", "hashes"))
    remaining_text = coalesce("cut.text", "text").alias("text")
    return deduplicated.select(
        "doc_id", "cut.n_words", "cut.n_removed", "cut.spans", remaining_text
    )


def _first_and_duplicate_masks(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence per hash with its smallest id, and all with larger ids."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    doc_ids = doc_ids[order]
    is_min_id = doc_ids == np.minimum.reduceat(doc_ids, offsets[:-1])[group_ids]
    is_first, is_duplicate = np.zeros((2, len(hashes)), bool)
    is_first[order[is_min_id][run_offsets(group_ids[is_min_id])[:-1]]] = True
    is_duplicate[order[~is_min_id]] = True
    return is_first, is_duplicate


def _hash_range(routing_hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (routing_hashes >> 32) * ranges >> 32


def _document_range(doc_ids: np.ndarray, ranges: int) -> np.ndarray:
    """Map document ids to a second set of ranges, where duplicates are collected per document."""
    return ranges + _hash_range(mix(doc_ids.view(np.uint64)), ranges)


def _emit_window_postings(
    window: int, ranges: int, route: PostingRouter, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per distinct window in a slice to that window's hash range.

    Occurrences already known to be duplicates within the slice need no global comparison. They go
    directly to their document's range, so a very common passage does not create a hot partition.
    """
    words = WordBatch(rows["text"])
    text_indices, starts, ends = words.windows(window)
    word_hashes = words.hashes()
    hashes, routing_hashes = (
        rolling_hashes(word_hashes, starts, ends, base) for base in HASH_BASES
    )
    doc_ids = rows["doc_id"].to_numpy()[text_indices]
    is_first, is_duplicate = _first_and_duplicate_masks(hashes, doc_ids)
    range_ids = _hash_range(routing_hashes, ranges)
    range_ids[is_duplicate] = _document_range(doc_ids[is_duplicate], ranges)
    should_emit = is_first | is_duplicate
    yield route.pack(range_ids[should_emit], hashes[should_emit], doc_ids[should_emit])


def _emit_duplicate_postings(
    ranges: int, route: PostingRouter, rows: pa.Table
) -> pa.Table:
    """Forward each posting whose hash also occurs under a smaller id to its document's range."""
    hashes, doc_ids = unpack_postings(rows)
    if rows["range"][0].as_py() < ranges:
        _, is_duplicate = _first_and_duplicate_masks(hashes, doc_ids)
        hashes = hashes[is_duplicate]
        doc_ids = doc_ids[is_duplicate]
    return pa.table(route.pack(_document_range(doc_ids, ranges), hashes, doc_ids))


def _group_duplicates_by_document(rows: pa.Table) -> pa.Table:
    hashes, doc_ids = unpack_postings(rows)
    order = np.argsort(doc_ids)
    hashes, doc_ids = hashes[order], doc_ids[order]
    offsets = run_offsets(doc_ids)
    return pa.table(
        {"doc_id": doc_ids[offsets[:-1]], "hashes": to_blobs(hashes, offsets)}
    )


def _remove_duplicate_spans(
    window: int, texts: pa.Array, repeats: pa.Array
) -> Iterator[tuple]:
    words = WordBatch(texts)
    text_indices, starts, ends = words.windows(window)
    hashes = rolling_hashes(words.hashes(), starts, ends)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for text_index, (n_words, blob) in enumerate(
        zip(words.counts.tolist(), repeats.to_pylist())
    ):
        spans = []
        if blob:
            window_hashes = hashes[offsets[text_index] : offsets[text_index + 1]]
            duplicate_hashes = np.sort(np.frombuffer(blob, np.uint64))
            positions = np.flatnonzero(
                duplicate_hashes.take(
                    duplicate_hashes.searchsorted(window_hashes), mode="clip"
                )
                == window_hashes
            )
            spans = merge_intervals(positions, positions + window)
        n_removed = sum(end - start for start, end in spans)
        yield n_words, n_removed, spans, (
            words.cut_out(text_index, spans) if spans else None
        )
