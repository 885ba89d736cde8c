"""Write pages to WARC archives and read them back, recovering from corrupt data.

Files are written with Spark's own writer, so they can be stored on any filesystem the session can
access, and failed or retried tasks leave no partial archives behind.
"""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pairstats.llm.frames import look_up, null_to_empty
from pairstats.llm.tasks import map_batches, map_partitions
from pairstats.llm.warc_format import (
    MAX_RECORD_BYTES,
    encode_record,
    extract_payload,
    recover_records,
)
from pairstats.sources.folders import Folder
from pairstats.sources.tables import write_table
from pairstats.workspace import store

MIN_REVISIT_BYTES = 100
ARCHIVE_RECORDS = 10_000
ARCHIVE_BYTES = 128 * 2**20

#: Opens an archive in a task, given its full URI.
FileOpener = Callable[[str], pa.NativeFile]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Output columns populated from record headers.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
    "page_id": "page-id",
}
_ENTRY_TYPE = pa.struct(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
    }
    | dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {"payload": pa.binary()}
)
_BATCH_BYTES = 4 * 2**20
_READ_AHEAD_BYTES = 2**20
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_records: int = ARCHIVE_RECORDS,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    Each record is a gzip member, with the UTF-8 HTML as its payload and the id in a ``Page-ID``
    header. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is stored as a ``response``, and the others as ``revisit`` records that refer to it. A file
    holds at most ``archive_records`` records, and exceeds ``archive_bytes`` only if a single record
    does.

    Null HTML is treated as empty, and long HTML is not truncated. A null or empty URL becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. A null id sorts last
    and has no header. Duplicate rows produce identical records. Other columns are ignored, and empty
    input produces no records.
    """
    spark = pages.sparkSession
    payload = null_to_empty("html").cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("digest", sha2("payload", 256))
    dedup_candidates = records.where(length("payload") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("copies")
    )
    records = look_up(records, digest_groups.where("copies > 1"), ["digest"], "copies")

    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    encode = partial(
        _assign_records_to_archives, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    records = records.select("payload", "digest", "page_id", "url", "first")
    members = map_partitions(records, encode, "member binary, roll int")
    writer = members.selectExpr("string(member)", "roll").write.partitionBy("roll")
    writer.option("maxRecordsPerFile", archive_records).text(path, "none", lineSep="\0")
    _rename_part_files(spark, path)


def read_archives(
    spark: SparkSession,
    path: str | list[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
    open_file: FileOpener | None = None,
) -> DataFrame:
    """Read WARC files into one row per valid record and one per corrupt byte range.

    Every row has the ``archive``, ``offset`` and ``length`` of its bytes. A valid record has a null
    ``damage``, the header values ``record_type, record_id, date, url, refers_to_id, page_id`` (null
    if missing), and its ``payload``. For a corrupt range, ``damage`` names the failed check and
    ``payload`` holds the skipped bytes for quarantine. A record larger than ``max_record_bytes``
    does not fit in a row and is also reported as corrupt.

    Files of any size are streamed if they are on a mounted filesystem or ``open_file`` can open
    them. Otherwise only Spark can access the storage, and it loads each file whole, up to 2 GB. An
    empty file produces no rows, and duplicate records are all returned.
    """
    paths = [path] if isinstance(path, str) else path
    if open_file is None and all(
        Folder(spark, p).uri().startswith("file:") for p in paths
    ):
        open_file = _open_mounted
    files = spark.read.format("binaryFile").load(paths)
    files = files.select("path") if open_file else files.select("path", "content")
    schema = from_arrow_type(_ENTRY_TYPE).toDDL()
    entries = map_batches(
        files, partial(_read_files, open_file, max_record_bytes), schema
    )
    return entries.withColumn("page_id", col("page_id").try_cast("bigint"))


def index_captures(entries: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Index the response and revisit records from :func:`read_archives` by their full payload.

    Each row has ``page_id, payload_bytes, payload_digest, record_type, refers_to``, plus ``url,
    archive, offset, length`` to locate the record. A revisit takes its size and SHA-256 from the
    original response, whose page id is ``refers_to``. All three are null if that response is
    missing. If ``quarantine_path`` is set, corrupt ranges are written to a new table there, in the
    same pass over the archives.
    """
    payload_stats = {
        "size": length("payload").cast("bigint"),
        "digest": sha2("payload", 256),
    }
    corrupt_payload = {"payload": when(isnotnull("damage"), col("payload"))}
    captures = store(entries.withColumns(payload_stats | corrupt_payload).drop("date"))
    if quarantine_path is not None:
        corrupt = captures.where("damage IS NOT NULL")
        write_table(
            corrupt.select("archive", "offset", "length", "damage", "payload"),
            quarantine_path,
        )
    payload_info = struct("size", "digest", "page_id")
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    responses_by_id = responses.groupBy(expr("record_id AS refers_to_id")).agg(
        F.min(payload_info).alias("first")
    )
    revisit_targets = responses_by_id.join(
        revisits.groupBy("refers_to_id").count(), "refers_to_id"
    )
    revisits = look_up(revisits, revisit_targets, ["refers_to_id"], "count")

    def select_index_columns(
        df: DataFrame, source: Column, refers_to: Column
    ) -> DataFrame:
        payload_cols = source["size"].alias("payload_bytes"), source["digest"].alias(
            "payload_digest"
        )
        location_cols = "url", "archive", "offset", "length"
        return df.select(
            "page_id",
            *payload_cols,
            "record_type",
            refers_to.alias("refers_to"),
            *location_cols,
        )

    response_index = select_index_columns(
        responses, payload_info, lit(None).cast("bigint")
    )
    return response_index.union(
        select_index_columns(revisits, col("first"), col("first.page_id"))
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _assign_records_to_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row as a gzip ``member``, incrementing ``roll`` when a task's archive is full."""
    archive_index, current_bytes = 0, 0
    for batch in batches:
        members = list(_encode_gzip_members(date, *batch.columns))
        archive_indices = []
        for member in members:
            if current_bytes + len(member) >= archive_bytes:
                archive_index = archive_index + 1
                current_bytes = 0
            current_bytes += len(member) + 1
            archive_indices.append(archive_index)
        columns = pa.array(members, pa.binary()), pa.array(archive_indices, pa.int32())
        yield pa.record_batch(list(columns), names=["member", "roll"])


def _rename_part_files(spark: SparkSession, path: str) -> None:
    """Move part files out of their ``roll=`` partition directories and name them ``*.warc.gz``."""
    folder = Folder(spark, path)

    def move_part_file(partition_dir: str, name: str) -> None:
        archive_name = (
            f"{name.removesuffix('.txt')}-{partition_dir.removeprefix('roll=')}.warc.gz"
        )
        folder.rename(f"{partition_dir}/{name}", archive_name)

    # Object stores implement rename as a copy, so rename many files concurrently.
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for partition_dir in (
            name for name in folder.names() if name.startswith("roll=")
        ):
            list(
                pool.map(
                    partial(move_part_file, partition_dir),
                    Folder(spark, f"{path}/{partition_dir}").names(),
                )
            )
            folder.remove(partition_dir)


def _encode_gzip_members(date: str, *columns: pa.Array) -> Iterator[bytes]:
    """Yield each row's gzip member without its trailing zero byte.

    The text writer restores that byte as the line separator.
    """
    for payload, digest, page_id, url, original_id in zip(
        *(column.to_pylist() for column in columns)
    ):
        is_revisit = original_id not in (None, page_id)
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
        member = gzip.compress(encode_record(headers, block), compresslevel=6, mtime=0)
        # A gzip member ends with the high byte of its uncompressed size, which is non-zero from
        # 16 MiB up. In that case, append an empty member to get a trailing zero byte.
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        yield member[:-1]


def _open_mounted(uri: str) -> pa.NativeFile:
    return pa.OSFile(uri.removeprefix("file:"))


class _BufferedFileBytes:
    """A sliceable view of a file's bytes, backed by a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held, self._held_from = b"", 0

    def __getitem__(self, span: slice) -> bytes:
        start = min(span.start, self._size)
        stop = min(span.stop, self._size)
        if start < self._held_from or stop > self._held_from + len(self._held):
            read_size = min(stop + _READ_AHEAD_BYTES, self._size) - start
            self._held, self._held_from = self._file.read_at(read_size, start), start
        return self._held[start - self._held_from : stop - self._held_from]


def _read_files(
    open_file: FileOpener | None, max_record_bytes: int, files: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_index, path in enumerate(files["path"].to_pylist()):
        if open_file:
            file = open_file(path)
        else:
            file = pa.BufferReader(files["content"][file_index].as_buffer())
        with file:
            for entry in recover_records(_BufferedFileBytes(file), max_record_bytes):
                header_values = map(entry.headers.get, _COLUMN_TO_HEADER.values())
                location = path, entry.offset, entry.length
                rows.append(
                    (*location, entry.damage, *header_values, extract_payload(entry))
                )
                buffered_bytes += (
                    len(entry.block) + sum(map(len, entry.headers.values())) + len(path)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))
