"""Sum aggregation over high-cardinality string keys, such as the word pairs of a corpus.

When most keys are rare, partial aggregation barely reduces the row count, and a shuffled row costs
several times the size of its text. Each task therefore packs its partial sums before the shuffle,
emitting one compressed row (a *parcel*) for all the keys of a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

#: A task packs and flushes its buffered batches whenever they reach this size.
CHUNK_BYTES = 32 * 2**20

# These bytes never occur in UTF-8, so they are safe as a null marker and delimiters.
_NULL = b"\xfd"
_KEY_END = b"\xfe"
_FIELD_END = b"\xff"


def sum_by_shard(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Group by the string columns ``keys`` and sum the rest, which must be non-null integers.

    Each shard is aggregated in memory, so ``num_shards`` must scale with the input. Hot keys do not
    cause skew, because a key is sent to its shard only once per chunk.
    """
    keys = list(keys)
    metrics = [name for name in df.columns if name not in keys]

    def sum_by(table: pa.Table, *by: str) -> pa.Table:
        sums = table.group_by(by, use_threads=False).aggregate(
            [(name, "sum") for name in metrics]
        )
        return sums.rename_columns({f"{name}_sum": name for name in metrics})

    def pack_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        fields = [chunk[name].cast(pa.binary()).fill_null(_NULL) for name in keys]
        keyed = chunk.append_column(
            "_key", pc.binary_join_element_wise(*fields, _FIELD_END)
        )
        sums = sum_by(keyed, "_shard", "_key").sort_by("_shard")
        shard_ids, starts = np.unique(sums["_shard"].to_numpy(), return_index=True)
        key_lists = pa.ListArray.from_arrays(
            [*starts, len(sums)], sums["_key"].combine_chunks()
        )
        key_blobs = pc.binary_join(key_lists, _KEY_END)
        codec = pa.Codec("zstd")
        arrays = np.split(
            np.column_stack([sums[name].to_numpy() for name in metrics]), starts[1:]
        )
        columns = {
            "shard": shard_ids,
            "size": pc.binary_length(key_blobs),
            "keys": [codec.compress(blob.as_py(), asbytes=True) for blob in key_blobs],
            "sums": [codec.compress(array.tobytes(), asbytes=True) for array in arrays],
        }
        return pa.table(columns).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= CHUNK_BYTES:
                yield from pack_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from pack_chunk(pa.Table.from_batches(buffer))

    def merge_shard(packed: pa.Table) -> pa.Table:
        def decompress(name: str, sizes: list[int]) -> list[bytes]:
            codec = pa.Codec("zstd")
            blobs = packed[name].to_pylist()
            return [codec.decompress(*args, asbytes=True) for args in zip(blobs, sizes)]

        key_lists = pc.split_pattern(
            pa.array(decompress("keys", packed["size"].to_pylist())), _KEY_END
        )
        sum_bytes = b"".join(
            decompress("sums", [8 * len(metrics) * len(ks) for ks in key_lists])
        )
        columns = np.frombuffer(sum_bytes, np.int64).reshape(-1, len(metrics)).T
        sums = sum_by(
            pa.table([pc.list_flatten(key_lists), *columns], ["_key", *metrics]), "_key"
        )
        fields = pc.split_pattern(sums["_key"], _FIELD_END)
        key_cols = (pc.list_element(fields, i) for i in range(len(keys)))
        key_cols = [
            pc.if_else(pc.equal(c, _NULL), None, c).cast(pa.string()) for c in key_cols
        ]
        return pa.table(
            [*key_cols, *(sums[name] for name in metrics)], [*keys, *metrics]
        )

    shard_id = pmod(xxhash64(*keys), lit(num_shards)).cast("int")
    packed_df = df.withColumn("_shard", shard_id).mapInArrow(
        pack_partition, "shard int, size int, keys binary, sums binary"
    )
    schema = df.select(*keys, *(col(name).cast("bigint") for name in metrics)).schema
    # Re-alias the columns with toDF so that the result can be self-joined.
    return (
        packed_df.groupBy("shard")
        .applyInArrow(merge_shard, schema.toNullable())
        .toDF(*keys, *metrics)
    )
