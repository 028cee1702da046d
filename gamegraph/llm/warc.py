"""Write web pages as WARC archives, and read archives while skipping corrupt data."""

from __future__ import annotations

import gzip
import logging
import string
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from gamegraph.llm.batches import CHUNK_BYTES, Batches, iter_chunks, map_batches
from gamegraph.llm.byte_stream import ByteStream
from gamegraph.llm.corpus import text_or_empty
from gamegraph.llm.warc_format import (
    Gap,
    format_digest,
    serialize_record,
    recover_records,
)
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import materialize, save_with_metrics, output_path
from gamegraph.sources import files
from gamegraph.sources.tables import write_table

log = logging.getLogger(__name__)

PAGE_ID_HEADER = "Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The separator on which Spark splits each file type into blocks: the first bytes of a record, or a
# byte pair that occurs about every 64 KB in compressed data.
_BLOCK_SEPARATORS = {".warc": b"WARC/", ".warc.gz": b"\r\n"}
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """The valid ``records`` and quarantined ``gaps`` (corrupt byte ranges) read from archives."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**26,
) -> None:
    """Write one record per ``page_id``, ``url``, ``html`` row to ``folder``, which must not exist.

    Each record is a separate gzip member, and archives roll over after ``archive_bytes``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id gets the
    response record and the others get revisit records. A null html becomes an empty payload, a null
    url becomes ``about:blank``, and a null id is omitted from the headers and sorts lowest.
    Duplicate rows produce duplicate records, and other columns are ignored. All records are dated
    ``captured_at``, which defaults to the current time.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(_encode_gzip_members, date=date, archive_bytes=archive_bytes)
    pages_with_targets = _with_revisit_targets(pages, min_revisit_bytes)
    members = map_batches(pages_with_targets, compress, "volume long, member binary")
    # Spark's text sink writes bytes unchanged and commits each task's files once, on any file
    # system. It appends a separator to each row, which here restores the member's last byte.
    lines = members.withColumn("member", col("member").cast("string"))
    lines.write.partitionBy("volume").text(folder, compression="none", lineSep="\0")
    for path in files.glob_paths(pages.sparkSession, folder, "volume=*/part-*.txt"):
        files.rename(pages.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record or gap in the ``.warc`` and ``.warc.gz`` files at or under a path.

    Every row has its ``archive`` and its ``start`` and ``end`` byte offsets. A record also has
    ``headers``, keyed by lowercase name, and a ``payload``; a gap has a ``reason`` instead. Empty
    files produce no rows, and a leading byte order mark is not counted. Each archive is streamed
    through one task that buffers one record or gzip member at a time, so it may be of any size.
    """
    blocks = DataFrame.union(
        *(_blocks(spark, path, suffix) for suffix in _BLOCK_SEPARATORS)
    )
    return map_batches(blocks, _scan_batches, from_arrow_schema(_SCAN_SCHEMA))


def read_archives(
    spark: SparkSession, path: str, output: str | None = None, **columns: Column
) -> ArchiveReadResult:
    """Scan archives once, log any corruption, and write gaps to the ``gaps`` table in ``output``.

    Records have the columns of `scan_archives`, or only the given ``columns`` derived from them.
    """
    location_cols = ["archive", "start", "end"]
    columns = columns or {
        name: col(name) for name in [*location_cols, "headers", "payload"]
    }
    gap = when(col("reason").isNotNull(), struct(*location_cols, "reason"))
    record = struct(*(column.alias(name) for name, column in columns.items()))
    scanned = scan_archives(spark, path).select(
        gap.alias("gap"), record.alias("record")
    )
    corrupt_bytes = F.sum(col("gap.end") - col("gap.start"))
    scanned, metrics = save_with_metrics(
        materialize, scanned, gaps=count("gap"), lost=corrupt_bytes
    )
    quarantine_path = output_path(spark, output, "gaps")
    if metrics["gaps"]:
        log.warning(
            "%s gaps of %s bytes are listed in %s",
            metrics["gaps"],
            metrics["lost"],
            quarantine_path,
        )
    gaps = write_table(
        scanned.where("gap IS NOT NULL").select("gap.*"), quarantine_path
    )
    return ArchiveReadResult(scanned.where("gap IS NULL").select("record.*"), gaps)


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page id.

    Duplicates are detected using only ids and digests. The join back to the payloads includes the
    page id in its key, which avoids skew even if a third of the payloads are identical.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    candidates = materialize(
        hashed_pages.where(length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals = candidates.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = lookup(candidates.distinct(), originals, "digest").where(
        "NOT page_id <=> original"
    )
    join_conditions = [
        col(f"page.{key}").eqNullSafe(col(f"revisit.{key}"))
        for key in candidates.columns
    ]
    joined = hashed_pages.alias("page").join(
        revisits.alias("revisit"), join_conditions, "left"
    )
    return joined.select("page.*", "original")


def _encode_gzip_members(batches: Batches, date: str, archive_bytes: int) -> Batches:
    """Encode each page as a gzip member, omitting the trailing zero byte."""
    bytes_written = 0
    for chunk in iter_chunks(batches, "payload"):
        volumes, members = [], []
        for page in chunk.to_pylist():
            member = gzip.compress(
                _serialize_page_record(date, **page), compresslevel=1, mtime=0
            )
            # The last byte is the high byte of the uncompressed size, which is nonzero from 16 MiB.
            # In that case, append an empty member so that the data still ends in 0.
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            volumes.append(bytes_written // archive_bytes)
            members.append(member[:-1])
            bytes_written += len(member)
        yield pa.record_batch({"volume": volumes, "member": members})


def _serialize_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": format_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page_id,
    }
    http_header = _HTTP_HEADER % len(payload)
    if original is None:
        return serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return serialize_record({**headers, **revisit_headers}, http_header)


def _blocks(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read each file's raw bytes as consecutive ``block`` rows, with its ``archive`` and ``size``.

    Hadoop's pass-through codec stops the text source from splitting a file or decompressing it,
    which would fail on corrupt data. The last block may exceed the file size by one separator.
    """
    separator = _BLOCK_SEPARATORS[suffix]
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same option, as it is named in the shaded Hadoop client that ships with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    reader = spark.read.options(
        pathGlobFilter=f"*{suffix}", recursiveFileLookup=True, **passthrough_options
    )
    lines = reader.text(files.escape_glob(path), lineSep=separator.decode())
    block = concat(col("value").cast("binary"), lit(separator))
    blocks = lines.select("_metadata.file_path", "_metadata.file_size", block)
    return blocks.toDF("archive", "size", "block")


def _scan_batches(batches: Batches) -> Batches:
    blocks = (
        row for chunk in iter_chunks(batches, "block") for row in chunk.to_pylist()
    )
    rows, buffered_bytes = [], 0
    for (archive, size), archive_blocks in groupby(
        blocks, itemgetter("archive", "size")
    ):
        for item in recover_records(
            ByteStream(map(itemgetter("block"), archive_blocks), size)
        ):
            row = {"archive": archive, "start": item.start, "end": item.end}
            if isinstance(item, Gap):
                rows.append({**row, "reason": item.reason})
            else:
                rows.append({**row, "headers": item.headers, "payload": item.payload})
                buffered_bytes += len(item.block) + sum(map(len, item.headers.values()))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
