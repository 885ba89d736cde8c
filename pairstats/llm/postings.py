"""Shuffle one hash per word of a corpus at little more than eight bytes per hash.

A *posting* is a 64-bit hash paired with the id of its owner. The hash space is partitioned into
``range``s that each fit in a task, and all postings from one slice of text to one range are packed
into a single row.

The numbers of slices and ranges both grow with the corpus, so each row would eventually hold just
one posting. Above ``DIRECT_RANGES`` the shuffle therefore runs in two stages: first to a *bundle*
of ranges, then to the target range. Each stage's fan-out is the square root of the range count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pairstats.llm.arrays import from_blobs, run_offsets, to_blobs
from pairstats.llm.tasks import map_groups
from pairstats.session import shuffle_partitions

POSTINGS_SCHEMA = "range int, hashes binary, owners binary, onward binary"
#: Bytes of text hashed per slice, and roughly the amount of text whose postings fill one range.
RANGE_BYTES = 4 * 2**20
#: Maximum range count for a single-stage shuffle. A slice still has dozens of postings per range.
DIRECT_RANGES = 2**14


@dataclass(frozen=True)
class PostingRouter:
    """Routes postings to their hash ranges, with ``bundle_ranges`` ranges per bundle."""

    bundle_ranges: int = 1

    @classmethod
    def to(cls, num_ranges: int) -> PostingRouter:
        return cls() if num_ranges <= DIRECT_RANGES else cls(isqrt(num_ranges) + 1)

    def pack(
        self, range_ids: np.ndarray, hashes: np.ndarray, owner_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Pack postings into one row per bundle, keyed by the bundle's first range.

        ``onward`` holds each posting's range offset within the bundle. Owner ids are delta-encoded,
        which Spark's shuffle compresses well.
        """
        sort_keys = np.sort(
            range_ids.astype(np.int64) // self.bundle_ranges << 32
            | np.arange(len(range_ids))
        )
        bundles = (sort_keys >> 32).astype(np.int32) * self.bundle_ranges
        order = sort_keys & 0xFFFFFFFF
        offsets = run_offsets(bundles)
        starts = offsets[:-1]
        owner_ids = owner_ids[order].astype(np.int64, copy=False)
        deltas = np.diff(owner_ids, prepend=0)
        deltas[starts] = owner_ids[starts]
        range_offsets = pa.nulls(len(starts), pa.binary())
        if self.bundle_ranges > 1:
            range_offsets = to_blobs(
                (range_ids[order] % self.bundle_ranges).astype(np.uint16), offsets
            )
        blobs = {
            "hashes": to_blobs(hashes[order], offsets),
            "owners": to_blobs(deltas, offsets),
        }
        return pa.record_batch(
            {"range": bundles[starts], **blobs, "onward": range_offsets}
        )

    def deliver(
        self, postings: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle postings to their ranges and apply ``func`` to each range's rows.

        Ranges are few and large, so they are assigned to partitions round-robin.
        """
        if self.bundle_ranges > 1:
            # Salt each bundle into as many groups as it has ranges, so each group is range-sized.
            salt = pmod(xxhash64("hashes", "owners"), lit(self.bundle_ranges))
            salted = postings.withColumn("share", salt)
            postings = map_groups(
                salted, ["range", "share"], _forward_postings, POSTINGS_SCHEMA
            )
        partitioned = postings.repartitionById(shuffle_partitions(postings), "range")
        return map_groups(partitioned, ["range"], func, schema)


def unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the hashes and owner ids from rows produced by :meth:`PostingRouter.pack`."""
    hashes, offsets = from_blobs(rows["hashes"], np.uint64)
    deltas, _ = from_blobs(rows["owners"], np.int64)
    owner_ids = np.cumsum(deltas)
    starts = offsets[:-1]
    owner_ids -= np.repeat(owner_ids[starts] - deltas[starts], np.diff(offsets))
    return hashes, owner_ids


def _forward_postings(rows: pa.Table) -> pa.Table:
    range_offsets, _ = from_blobs(rows["onward"], np.uint16)
    range_ids = range_offsets.astype(np.int64) + rows["range"][0].as_py()
    return pa.table(PostingRouter().pack(range_ids, *unpack_postings(rows)))
