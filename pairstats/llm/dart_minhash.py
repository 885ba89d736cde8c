"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") on a weight-by-rank plane.
A dart hits a set if it lands below the set's weight for that element. Each dart maps to one
coordinate of the signature, which keeps the dart with the lowest rank. Two sets then agree in a
coordinate with probability equal to their weighted Jaccard similarity.

The plane is divided into regions that double in size along both axes, and each region into cells
with one expected dart. Only the cells that a set covers are hashed, in rank order, until its
signature is full. For k coordinates this takes about k log k darts, instead of k hashes per element.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

from pairstats.llm.arrays import expand, mix

# Lookup table from the top 16 bits of a cell's hash to its dart count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_IN_CELL = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    length: int,
) -> np.ndarray:
    """Return one signature of ``length`` darts per set. Empty sets get the maximum uint64 value.

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with positive weight ``weights[i]``.
    """
    # Strip s of an element covers the weights from 2**s - 1 to 2**(s + 1) - 1.
    entries, strips = expand(np.ceil(np.log2(weights + 1.0)).astype(np.int64))
    set_ids, seeds = set_ids[entries], mix(elements[entries], strips)
    coverage = np.minimum((weights[entries] + 1.0) / (1 << strips) - 1, 1)

    unset = np.iinfo(np.uint64).max
    signatures = np.full((num_sets, length), unset, np.uint64)
    for level in count():
        if not len(set_ids):
            return signatures
        regions, darts = _throw_darts(mix(seeds, level), strips, coverage * 2.0**level)
        # Within a level, a dart's hash is its rank. Its low 16 bits select the coordinate.
        coordinates = ((darts & 0xFFFF) * length >> 16).view(np.int64)
        min_darts = np.full(signatures.shape, unset, np.uint64)
        np.minimum.at(
            min_darts.reshape(-1), (set_ids * length)[regions] + coordinates, darts
        )
        np.copyto(signatures, min_darts, where=signatures == unset)

        active = (signatures == unset).any(axis=1)[set_ids]
        set_ids, seeds, strips, coverage = (
            a[active] for a in (set_ids, seeds, strips, coverage)
        )


def _throw_darts(
    seeds: np.ndarray, strips: np.ndarray, covered_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region index and hash of every dart that hits its set.

    A region in strip s is a row of columns with 2**s cells each. The set covers the first
    ``covered_columns`` of them, which may be fractional.
    """
    num_columns = np.ceil(covered_columns).astype(np.int64)
    regions, cells = expand(num_columns << strips)
    cell_seeds = mix(seeds[regions], cells)
    dart_cells, dart_indices = expand(_DARTS_IN_CELL[(cell_seeds >> 48).view(np.int64)])
    darts = mix(cell_seeds[dart_cells], dart_indices)
    regions = regions[dart_cells]

    may_miss = np.flatnonzero((num_columns > covered_columns)[regions])
    column = cells[dart_cells[may_miss]] >> strips[regions[may_miss]]
    misses = may_miss[
        column + mix(darts[may_miss]) / 2.0**64 >= covered_columns[regions[may_miss]]
    ]
    if not len(misses):
        return regions, darts
    return np.delete(regions, misses), np.delete(darts, misses)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature into one key per LSH band. Each band is seeded independently."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for darts in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix(darts, keys)
    return keys
