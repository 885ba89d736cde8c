"""Assign blocks to shards as a uniform global shuffle would, without performing that shuffle.

The root of a binary tree holds every source's quota of blocks. Each node samples enough blocks,
without replacement, to fill the left half of its shards and assigns the rest to the right half.
Every quota is therefore met exactly, and shard sizes differ by at most one block.

A node's random state depends only on the seed and its position in the tree, so each task can
descend to its own shards independently and stay consistent with all other tasks. Sources are
grouped into *strips*: a node first samples how many blocks go left from each strip, then splits
that count among the sources of the task's own strip. No task needs the quotas of all sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pairstats.llm.arrays import expand, mix

_FEISTEL_ROUNDS = 6


class BlockDraws(NamedTuple):
    """The blocks assigned to a shard from one strip."""

    shard: int
    #: Each block's source, as an index into the strip.
    sources: np.ndarray
    #: Each block's draw index, unique within its source.
    draws: np.ndarray
    #: Each block's position in the shard after the local shuffle.
    slots: np.ndarray


@dataclass(frozen=True)
class SplittingTree:
    strip_quotas: tuple[int, ...]
    shards: int
    seed: int

    def deal(
        self, strip: int, quotas: np.ndarray, shard_range: range
    ) -> Iterator[BlockDraws]:
        """Yield a strip's blocks for each shard in ``shard_range``, given per-source ``quotas``."""
        total = sum(self.strip_quotas)

        def descend(
            low: int,
            high: int,
            strip_counts: np.ndarray,
            sources: np.ndarray,
            spans: np.ndarray,
        ) -> Iterator[BlockDraws]:
            """Split each source's draws ``[spans[0], spans[1])`` across shards ``[low, high)``."""
            if (
                not strip_counts[strip]
                or high <= shard_range.start
                or shard_range.stop <= low
            ):
                return
            non_empty = spans[0] < spans[1]
            sources, (starts, ends) = sources[non_empty], spans[:, non_empty]
            if high - low == 1:
                span_indices, offsets = expand(ends - starts)
                slots = self._random(low, high).permutation(strip_counts.sum())[
                    strip_counts[:strip].sum() :
                ]
                yield BlockDraws(
                    low,
                    sources[span_indices],
                    starts[span_indices] + offsets,
                    slots[: len(span_indices)],
                )
                return
            middle = (low + high) // 2
            left_capacity = middle * total // self.shards - low * total // self.shards
            left_by_strip = sample_hypergeometric(
                self._random(low, high), strip_counts, left_capacity
            )
            left_by_source = sample_hypergeometric(
                self._random(low, high, strip + 1), ends - starts, left_by_strip[strip]
            )
            yield from descend(
                low,
                middle,
                left_by_strip,
                sources,
                np.stack([starts, starts + left_by_source]),
            )
            yield from descend(
                middle,
                high,
                strip_counts - left_by_strip,
                sources,
                np.stack([starts + left_by_source, ends]),
            )

        spans = np.stack([np.zeros_like(quotas), quotas])
        return descend(
            0, self.shards, np.array(self.strip_quotas), np.arange(len(quotas)), spans
        )

    def _random(self, low: int, high: int, stream: int = 0) -> np.random.Generator:
        return np.random.default_rng([low, high, stream, self.seed % 2**64])


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one selects every item with equal
    probability, then corrects any surplus or shortfall the same way until the size is exact. Every
    step treats items symmetrically, so all samples of the requested size are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` for its 64-bit key.

    A Feistel network permutes a domain rounded up to the next power of four, with cycle walking for
    results outside the range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    Input indices that are out of range are returned unchanged.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (mix(key ^ right, round_index) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
