"""WARC read/write tests. The pages are synthetic and the archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest

from pairstats.llm import queries
from pairstats.llm.warc import index_captures, read_archives, write_archives
from pairstats.llm.warc_format import encode_record, recover_records
from tests.llm.samples import random_text, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows

BLOCKS = [random_text(seed, 12).encode() for seed in range(3)]
COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def record(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-03-03",
    }
    return encode_record(headers, block)


def make_pages_df(spark, pages):
    schema = "page_id bigint, url string, html string"
    return add_conflicting_columns(spark.createDataFrame(pages, schema).coalesce(1))


def recover_valid_blocks(data):
    """Return the valid blocks, asserting that the entries cover every input byte exactly once."""
    entries, offset = list(recover_records(data)), 0
    for entry in entries:
        assert entry.offset == offset
        offset += entry.length
        assert entry.damage is None or entry.block == data[entry.offset : offset]
    assert offset == len(data)
    return [entry.block for entry in entries if entry.damage is None]


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_corruption_loses_at_most_the_affected_record(wrap):
    first, middle, last = (wrap(record(block)) for block in BLOCKS)
    assert recover_valid_blocks(first + middle + last) == BLOCKS
    for offset in range(len(middle)):
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        assert recover_valid_blocks(first + corrupted + last) in (BLOCKS, BLOCKS[::2])
        assert recover_valid_blocks(first + middle[:offset] + last) == BLOCKS[::2]
        assert recover_valid_blocks(first + middle[:offset]) == BLOCKS[:1]


def test_corrupt_entries_report_first_failed_check():
    valid_record = record(b"text")
    corrupt_by_reason = {
        "no version line": b"junk \x1f\x8b\x08 WARC/1.0\r\n junk",
        "malformed header": valid_record.replace(b"WARC-Date", b"WARC Date"),
        "wrong length": valid_record.replace(b"Length: 4", b"Length: 40"),
        "wrong digest": valid_record.replace(b"text", b"next"),
        "corrupt member": gzip.compress(valid_record)[:-8] + bytes(8),
        "oversized record": record(bytes(5000)),
        "truncated member": gzip.compress(valid_record)[:-3],
    }
    entries = recover_records(
        valid_record.join(corrupt_by_reason.values()), max_record_bytes=1000
    )
    assert {
        entry.damage: entry.block for entry in entries if entry.damage
    } == corrupt_by_reason


def test_reads_third_party_archives():
    inner_record = record(b"inner")
    digest = base64.b32encode(hashlib.sha1(inner_record).digest())
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2025\r\n"
    header += b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n" % (
        digest,
        len(inner_record),
    )
    outer_record = header + b"\r\n" + inner_record + b"\r\n\r\n"
    entries = list(
        recover_records(gzip.compress(outer_record + b"junk" + record(b"last")))
    )
    assert [entry.block for entry in entries] == [inner_record, b"junk", b"last"]
    assert entries[0].headers["warc-type"] == "resource" and entries[1].damage


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_from_large_or_corrupt_gzip_member(level):
    blocks = [random_text(seed, 12).encode() for seed in range(1000)]
    member = gzip.compress(b"".join(map(record, blocks)), level)
    last = gzip.compress(record(b"z"))

    def recover(data):
        entries = list(recover_records(data, max_record_bytes=1000))
        spans = sorted(
            {(entry.offset, entry.offset + entry.length) for entry in entries}
        )
        assert [0, *(end for _, end in spans)] == [
            *(start for start, _ in spans),
            len(data),
        ]
        return [entry.block for entry in entries if not entry.damage], entries[
            -1
        ].damage

    assert recover(member) == (blocks, None)
    assert recover(member[:-4]) == (blocks, "truncated member")
    assert recover(member[:-8] + bytes(8) + last) == ([*blocks, b"z"], None)
    midpoint = len(member) // 2
    recovered, _ = recover(member[:midpoint] + last)
    assert len(recovered) > 450 and recovered == [*blocks[: len(recovered) - 1], b"z"]
    recovered, _ = recover(
        member[:midpoint] + b"\xff" * 9 + member[midpoint + 9 :] + last
    )
    assert len(recovered) > 450 and recovered == [
        block for block in [*blocks, b"z"] if block in recovered
    ]


def test_gzip_member_is_streamed_with_bounded_memory():
    member = gzip.compress(record(bytes(2**20)) * 200, 1)
    tracemalloc.start()
    assert sum(not entry.damage for entry in recover_records(member)) == 200
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * 2**20


def test_random_pages_match_brute_force_and_respect_file_size_limit(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    bodies = [random_text(i, i) for i in range(60)]
    pages = [
        (page_id, "u", rng.choice(bodies)) for page_id in rng.sample(range(999), 300)
    ]
    write_archives(
        make_pages_df(spark, pages), str(tmp_path / "archives"), archive_bytes=20_000
    )
    sizes = [path.stat().st_size for path in (tmp_path / "archives").glob("*.warc.gz")]
    assert len(sizes) > 5 and 19_000 < max(sizes) <= 20_000
    expected = []
    for page_id, _, html in pages:
        first_id = min(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(html) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(html),
                hashlib.sha256(html.encode()).hexdigest(),
                *type_and_ref,
            )
        )
    # Simulate storage that is not mounted locally and is only accessible through Spark.
    monkeypatch.setattr("pairstats.llm.warc._open_mounted", None)
    index_df = index_captures(read_archives(spark, str(tmp_path / "archives")))
    assert_same_rows(rows(index_df, *COLUMNS), expected)


def test_job_fails_when_page_cannot_be_read_back(spark, tmp_path, monkeypatch):
    def write_and_truncate(pages_df, path):
        write_archives(pages_df, path)
        (archive,) = (tmp_path / "out").glob("*.warc.gz")
        archive.write_bytes(archive.read_bytes()[:-30])

    make_pages_df(spark, [(1, "u", "a"), (2, "u", "b")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    monkeypatch.setattr(queries, "write_archives", write_and_truncate)
    with pytest.raises(OSError, match="1 pages could not be read back"):
        queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/_quarantine/*.parquet")
    assert rows(quarantine_df.selectExpr("damage", "length = len(payload)")) == [
        ("truncated member", True)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, any_size):
    large = "é" * 50
    small = "x" * 99
    adversarial = "\x00\r\n\r\nWARC/1.1\r\n😀" * 9
    cases = [
        (3, "http://n/3", large, 2),
        (2, "http://n/a b\r\nWARC-Type: forged", large, None),
        (None, "http://n/unnamed", large, 2),
        (4, None, small, None),
        (5, "", small, None),
        (6, "http://n/6", None, None),
        (7, "http://n/7", adversarial, None),
        (7, "http://n/7", adversarial, None),
        (8, "http://n/8", adversarial, 7),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_pages_df(spark, [case[:3] for case in cases]),
        str(archive_dir),
        archive_records=4,
    )
    expected = []
    for page_id, _, html, refers_to in cases:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    index_rows = rows(
        index_captures(read_archives(spark, str(archive_dir))), *COLUMNS, "url"
    )
    assert_same_rows([row[:-1] for row in index_rows], expected)
    urls = {row[0]: row[-1] for row in index_rows}
    assert (urls[2], urls[4]) == (
        "http://n/a%20b%0D%0AWARC-Type:%20forged",
        "about:blank",
    )

    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(archives) >= 3 and b"".join(archives).count(large.encode()) == 1


def test_record_over_16_mib_is_read_intact(spark, tmp_path):
    pages_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id",
        "'http://n/' AS url",
        "repeat('a', if(id = 0, 17000000, 1)) AS html",
    )
    write_archives(pages_df, str(tmp_path / "archives"))
    entries_df = read_archives(spark, str(tmp_path / "archives"))
    assert rows(entries_df.selectExpr("damage", "length(payload)")) == [
        (None, 17_000_000),
        (None, 1),
    ]


def test_recovers_valid_records_and_reports_corrupt_byte_range(spark, tmp_path):
    pages = [(1, "u", "a" * 200), (2, "u", "b" * 200), (3, "u", "a" * 200)]
    write_archives(make_pages_df(spark, pages), str(tmp_path / "archives"))
    (archive,) = (tmp_path / "archives").glob("*.warc.gz")
    data = archive.read_bytes()
    (tmp_path / "damaged.warc.gz").write_bytes(data[:40] + data[45:])

    entries_df = read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    corrupt, second, _ = entries_df.collect()
    assert (corrupt.damage, corrupt.offset, corrupt.length) == (
        "corrupt member",
        0,
        second.offset,
    )
    captures = rows(
        index_captures(entries_df), "page_id", "payload_bytes", "record_type"
    )
    assert sorted(captures) == [(2, 200, "response"), (3, None, "revisit")]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert rows(index_captures(read_archives(spark, str(tmp_path / "archives")))) == []
