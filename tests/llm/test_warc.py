"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import hashlib
import logging
import random
import tracemalloc

import pytest
from pyspark.errors import AnalysisException

from gamegraph.llm import queries, warc
from gamegraph.llm.byte_stream import ByteStream
from gamegraph.llm.warc_format import Gap, Record, serialize_record, recover_records
from tests.llm.support import prose

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE_HTML = "é" * 500


def record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01",
    }
    return serialize_record(
        headers, prose(record_id, 30).encode() if block is None else block
    )


def ids(items):
    return [
        int(item.headers["warc-record-id"])
        for item in items
        if isinstance(item, Record)
    ]


def test_round_trip_stores_large_duplicates_as_revisits(spark, folder_with):
    expected = [
        (1, LARGE_HTML, 7),
        (1, LARGE_HTML, 7),
        (None, LARGE_HTML, 7),
        (7, LARGE_HTML, None),
        (7, LARGE_HTML, None),
        (2, "x" * 999, None),
        (3, "x" * 999, None),
        (4, None, None),
        (5, "", None),
        (6, "\r\n\r\n" + record(9).decode(), None),
        (8, "y" * 2**24, None),
        (-1, LARGE_HTML + "!", 0),
        (0, LARGE_HTML + "!", None),
    ]
    urls = [None, "http://example.com/a b\r\nWARC-Type: x", "http://example.com/é"]
    rows = [
        (page_id, urls[i % 3], html, "clash")
        for i, (page_id, html, _) in enumerate(expected)
    ]
    pages_df = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, payload string")

    def build_expected_row(page_id, html, original_id):
        payload = (html or "").encode()
        warc_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            warc_type,
            original_id,
        )

    actual = map(
        tuple, queries.warc_round_trip(spark, folder_with(pages=pages_df)).collect()
    )
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(*row) for row in expected), key=repr
    )


def test_empty_input_produces_no_records(spark, folder_with):
    data_dir = folder_with(pages=spark.createDataFrame([], PAGE_SCHEMA))
    assert queries.warc_round_trip(spark, data_dir).count() == 0


def test_archives_are_size_limited_gzip_files_and_never_overwritten(spark, tmp_path):
    rows = [(i, f"http://example.com/{i}", prose(i)) for i in range(40)]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path / "out"), archive_bytes=2000)
    archives = list(tmp_path.rglob("*.warc.gz"))
    assert len(archives) > 8 and all(path.stat().st_size < 3000 for path in archives)
    content = b"".join(gzip.decompress(path.read_bytes()) for path in archives)
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 40
    assert all(f"\r\n\r\n{prose(i)}\r\n\r\n".encode() in content for i in range(40))
    with pytest.raises(AnalysisException):
        warc.write_archives(pages_df, str(tmp_path / "out"))


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
@pytest.mark.parametrize("seed", range(25))
def test_recovery_skips_only_corrupt_records(wrap, seed):
    rng = random.Random(seed)
    parts = [wrap(record(i)) for i in range(8)]
    corrupt_ids = rng.sample(range(8), 3)
    for i in corrupt_ids:
        part, offset = parts[i], rng.randrange(
            len(parts[i]) * 2 // 3, len(parts[i]) - 8
        )
        bit_flipped = part[:offset] + bytes([part[offset] ^ 1]) + part[offset + 1 :]
        truncated = part[: rng.randrange(1, offset)]
        parts[i] = rng.choice(
            [
                bit_flipped,
                truncated,
                part[3:],
                part[:offset] + rng.randbytes(50) + part[offset:],
            ]
        )
    data = b"".join(parts)
    items = list(recover_records(data))
    assert ids(items) == [i for i in range(8) if i not in corrupt_ids]
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(data),
    ]
    skipped_bytes = sum(
        item.end - item.start for item in items if isinstance(item, Gap)
    )
    assert skipped_bytes == sum(len(parts[i]) for i in corrupt_ids)
    blocks = [
        data[offset : offset + seed + 1] for offset in range(0, len(data), seed + 1)
    ]
    assert (
        list(recover_records(ByteStream([*blocks, b"past the end"], len(data))))
        == items
    )


def test_recovers_next_record_after_truncation_at_any_offset():
    for offset in range(1, len(record(1))):
        gap, recovered = recover_records(record(1)[:offset] + record(2))
        assert (gap.start, gap.end, recovered.start, ids([recovered])) == (
            0,
            offset,
            offset,
            [2],
        )


def test_records_embedded_in_payload_are_not_parsed():
    assert ids(
        recover_records(record(1, record(2) + gzip.compress(record(3))) + record(4))
    ) == [1, 4]


def test_gzip_member_can_contain_multiple_records_and_invalid_bytes():
    items = list(
        recover_records(gzip.compress(record(1) + b"junk" + record(2)) + record(3))
    )
    assert [type(item) for item in items] == [Record, Gap, Record, Record]


def test_recovers_record_after_invalid_prefix_of_any_length():
    for length in [*range(2**14 - 20, 2**14 + 80), 100_000]:
        gap, recovered = recover_records(bytes(length) + record(1))
        assert (gap.end, recovered.start) == (length, length)


def test_parses_long_and_folded_headers():
    for length in [*range(900, 1030), 2**21]:
        note_header = b"Note: " + b"n" * length + b"\r\n\tgoes on\r\nWARC-Type"
        (recovered,) = recover_records(record(1).replace(b"WARC-Type", note_header))
        assert recovered.headers["note"] == "n" * length + " goes on"


def test_peak_memory_depends_on_record_size_not_archive_size():
    valid_record = record(1, random.Random(0).randbytes(2**16))
    bad_length_record = valid_record.replace(b"Length: ", b"Length: 999999")
    blocks = [
        bad_length_record,
        *[valid_record, gzip.compress(valid_record)] * 300,
        *[bytes(2**16)] * 300,
        valid_record,
    ]
    tracemalloc.start()
    item_types = [
        type(item)
        for item in recover_records(ByteStream(blocks, sum(map(len, blocks))))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert item_types == [Gap, *[Record] * 600, Gap, Record] and peak_bytes < 2**21


def test_scan_preserves_bytes_with_small_partitions_and_batches(
    spark, tmp_path, configure
):
    rng, expected = random.Random(0), []
    for file_index, trailer in enumerate(
        [b"", b"\r", b"\r\n", b"WAR", b"WARC/", b"WWARWARC/WARC/"]
    ):
        bodies = [rng.randbytes(50_000) + b"WARWARC/\r\r\n" * i for i in range(5)]
        for suffix, wrap in (".warc", bytes), (".warc.gz", gzip.compress):
            data = b"".join(
                wrap(record(i, body)) + trailer for i, body in enumerate(bodies)
            )
            (tmp_path / f"{file_index}{suffix}").write_bytes(data)
            for item in recover_records(data):
                payload = item.payload if isinstance(item, Record) else None
                expected.append(
                    (f"{file_index}{suffix}", item.start, item.end, payload)
                )
    size_limits = {
        "files.maxPartitionBytes": "65536",
        "execution.arrow.maxBytesPerBatch": "1000",
    }
    configure({f"spark.sql.{name}": value for name, value in size_limits.items()})
    scanned_df = warc.scan_archives(spark, str(tmp_path))
    actual_df = scanned_df.selectExpr(
        "substring_index(archive, '/', -1)", "start", "end", "payload"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_gaps_are_logged_and_quarantined(spark, tmp_path, caplog):
    first_member = gzip.compress(record(1))
    (tmp_path / "a.warc.gz").write_bytes(
        first_member + first_member[:-20] + gzip.compress(record(2))
    )
    (tmp_path / "b.warc").write_bytes(
        record(3).replace(b"Length: ", b"Length: 9") + record(4)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    with caplog.at_level(logging.WARNING):
        result = warc.read_archives(spark, str(tmp_path), str(tmp_path / "out"))
    payloads_by_id = {
        int(row.headers["warc-record-id"]): row.payload
        for row in result.records.collect()
    }
    assert payloads_by_id == {i: prose(i, 30).encode() for i in (1, 2, 4)}
    gaps_df = (
        spark.read.parquet(str(tmp_path / "out/gaps"))
        .orderBy("archive")
        .select("start", "end")
    )
    assert gaps_df.collect() == [
        (len(first_member), 2 * len(first_member) - 20),
        (0, len(record(3)) + 1),
    ]
    assert "2 gaps" in caplog.text
