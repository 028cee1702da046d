"""Queries that run the training-data operators on a directory's ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from gamegraph.llm import warc
from gamegraph.llm.corpus import read_documents, text_or_empty
from gamegraph.llm.line_templates import drop_recurring_lines
from gamegraph.llm.minhash import MinHash
from gamegraph.llm.near_duplicates import mark_near_duplicates
from gamegraph.llm.packing import pack_sequences, explode_pieces
from gamegraph.llm.piece_sampling import decode_pieces, sample_pieces
from gamegraph.llm.quality import judge_quality
from gamegraph.llm.repeated_passages import remove_repeated_passages
from gamegraph.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from gamegraph.llm.token_counts import count_tokens
from gamegraph.llm.vocabularies import tokenizer_path
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import output_path
from gamegraph.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SAMPLING_MODEL = "piece_bpe_32k.model"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``spans`` of ``kind:start:end``, with counts by kind.

    A span covers the full pattern match, so an assignment's span starts at its keyword.
    ``base_sha256`` is the digest of the fixed-pattern spans, excluding those found by the model.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read them back, returning each record's payload size and SHA-1.

    A revisit record reports the payload of the response that it ``refers_to``.
    """
    archive_dir = output_path(spark, output, "archives")
    headers = col("headers")
    warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")), archive_dir)
    records_df = warc.read_archives(
        spark,
        archive_dir,
        output,
        page_id=headers[warc.PAGE_ID_HEADER.lower()].cast("long"),
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha1("payload"),
        record_type=headers["warc-type"],
        holder=coalesce(headers["warc-refers-to"], headers["warc-record-id"]),
    ).records
    responses_df = (
        records_df.filter("record_type = 'response'").drop("record_type").distinct()
    )
    payloads_df = responses_df.withColumnRenamed("page_id", "holder_id")
    resolved_df = lookup(
        records_df.select("page_id", "record_type", "holder"),
        payloads_df,
        "holder",
        "left",
    )
    refers_to = when(col("record_type") == "revisit", col("holder_id")).alias(
        "refers_to"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, filter flags, quality score and rule votes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = judge_quality(read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality", "votes"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's location and CRC-32."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizers)
    pieces_df = explode_pieces(
        pack_sequences(read_documents(spark, data_dir), tokenizer_file, END_OF_DOCUMENT)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging those over the 2,048-token context."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts_df.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines matching recurring templates and report which were dropped per document."""
    cleaned_df = drop_recurring_lines(read_documents(spark, data_dir))
    n_dropped = size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned_df.select("doc_id", "text", n_dropped, "dropped_lines")


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample one segmentation per document and report whether it decodes to the original text."""
    model_file = tokenizer_path(SAMPLING_MODEL, tokenizers)
    decoded_df = decode_pieces(
        sample_pieces(read_documents(spark, data_dir), model_file), model_file
    )
    return decoded_df.select(
        "doc_id",
        "piece_ids",
        coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and the remaining bytes' SHA-256."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% four-word shingle similarity, marking the first per group as kept."""
    marked_df = mark_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def _n_bytes() -> Column:
    return octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
