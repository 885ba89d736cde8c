"""Weighted word shingles and exact pairwise Jaccard similarity within a block of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairstats.llm.arrays import expand, mix, run_offsets
from pairstats.llm.words import WordBatch, rolling_hashes

_MAX_MATRIX_CELLS = 2**21


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text.

    A shingle is ``width`` consecutive lowercased words. A shorter or empty text is one shingle.
    """
    words = WordBatch(pc.utf8_lower(texts))
    text_indices, starts, ends = words.windows(width, short=True)
    hashes = rolling_hashes(words.hashes(), starts, ends)
    for start, end in pairwise(run_offsets(text_indices).tolist()):
        hashes[start:end].sort()
    offsets = run_offsets(text_indices, hashes)
    return text_indices[offsets[:-1]], hashes[offsets[:-1]], np.diff(offsets)


def occurrences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each (shingle, occurrence number) pair in each text.

    The Jaccard similarity of these unweighted sets equals the shingles' weighted Jaccard similarity.
    """
    text_indices, hashes, weights = weighted_shingles(texts, width)
    shingle_indices, occurrence_numbers = expand(weights)
    return text_indices[shingle_indices], mix(
        hashes[shingle_indices], occurrence_numbers
    )


def jaccard_similarity_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Compute the pairwise weighted Jaccard similarity matrix for a block of texts."""
    text_indices, hashes = occurrences(texts, width)
    set_sizes = np.bincount(text_indices)
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    # Only hashes shared by several texts add to an intersection. Each is an incidence matrix column.
    rows = text_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns, _ = expand(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(texts), len(texts)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(texts))
    for start, end in pairwise(run_offsets(columns // chunk_size)):
        chunk_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(texts), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    nodes = np.arange(len(adjacency))
    labels = nodes.copy()
    for node in np.flatnonzero(adjacency.sum(axis=1) > adjacency.diagonal()):
        if labels[node] == node:
            frontier = nodes == node
            while frontier.any():
                labels[frontier] = node
                frontier = adjacency[frontier].any(axis=0) & (labels != node)
    return labels
