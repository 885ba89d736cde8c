"""A blocked Bloom filter that is built and probed using only DataFrame expressions.

A key sets one bit in each of the eight words of a single 512-bit block (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is therefore a table
with one row per block: building it takes one aggregation, and a probe takes one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 16
#: Caps the filter at 64 MiB. Keys beyond its capacity only increase the false positive rate.
MAX_BLOCKS = 2**20

_BLOCK_WORDS = 8


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of keys, which is scanned more than once."""

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ):
        self._size = min(
            max_blocks, 1 + keys.count() * bits_per_key // (64 * _BLOCK_WORDS)
        )
        block, masks = self._address(keys[0])
        words = [bit_or(mask).alias(f"_word_{i}") for i, mask in enumerate(masks)]
        self._blocks = broadcast(keys.groupBy(block.alias("_block")).agg(*words))

    def screen(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        block, masks = self._address(key)
        condition = block == self._blocks["_block"]
        for i, mask in enumerate(masks):
            condition &= self._blocks[f"_word_{i}"].bitwiseAND(mask) != 0
        return df.join(self._blocks, condition, "semi"), df.join(
            self._blocks, condition, "anti"
        )

    def _address(self, key: Column) -> tuple[Column, list[Column]]:
        key_hash = xxhash64(key)
        hashes = (shiftright(xxhash64(key_hash), 6 * i) for i in range(_BLOCK_WORDS))
        one = lit(1).cast("bigint")
        masks = [
            call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
            for h in hashes
        ]
        return pmod(key_hash, lit(self._size)), masks
