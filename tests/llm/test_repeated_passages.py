"""Tests for suffix sorting against ``sorted`` and passage removal against a sliding-window scan."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamegraph.llm import queries, repeated_passages
from gamegraph.llm.repeated_passages import remove_repeated_passages
from gamegraph.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def reference_removal(texts, length):
    seen_windows = set()
    for text in texts:
        text_bytes = (text or "").encode()
        removal_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - length + 1):
            if text_bytes[start : start + length] in seen_windows:
                removal_mask[start : start + length] = b"x" * length
            seen_windows.add(text_bytes[start : start + length])
        kept_bytes = bytes(
            byte for byte, removed in zip(text_bytes, removal_mask) if not removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def run_removal(spark, texts, **options):
    deduplicated_df = remove_repeated_passages(documents(spark, texts), **options)
    return collect_by_id(deduplicated_df, "removed_spans", "kept_bytes")


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(30))
def test_concatenated_buckets_equal_suffix_array(seed):
    rng = random.Random(seed)
    chunks = [
        bytes(rng.choices(b"\0\0a\xff", k=rng.randint(1, 50)))
        for _ in range(seed % 3 + 1)
    ]
    data = b"".join(rng.choices(chunks, k=seed * 3)) + bytes(seed * 7 % 90)
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), 64
    )
    suffix_array = [start for bucket in buckets for start in bucket]
    assert suffix_array == sorted(range(len(data)), key=lambda start: data[start:])


def test_sample_deduplication_matches_reference(spark, sample_dir, sample_texts):
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            sample_texts, reference_removal(sample_texts, 100)
        )
    ]
    result_df = queries.passage_dedup(spark, sample_dir)
    assert collect_by_id(result_df, "n_removed", "n_spans", "kept_sha256") == expected


def test_handles_document_boundaries_overlaps_and_long_texts(spark):
    passage = prose(1)[:100]
    long_text = prose(2, 30_000)
    halves = [prose(3)[:100], "<" * 60 + prose(3)[:50], prose(3)[50:100] + ">" * 60]
    variants = [
        passage,
        f"({passage[:99]})",
        f"[{passage}]",
        passage * 2,
        f"{passage}|{passage}",
    ]
    periodic = ["z" * 100, "y" * 101, "é" * 200]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        *variants,
        *periodic,
        long_text + long_text[70_000:],
        long_text,
    ]
    assert run_removal(spark, texts) == list(reference_removal(texts, 100))


@pytest.mark.parametrize(
    "length, max_bucket_bytes", [(8, 2**19), (30, 2**19), (30, 100)]
)
def test_matches_reference_across_lengths_and_bucket_sizes(
    spark, length, max_bucket_bytes
):
    rng = random.Random(length)
    chunks = ["".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(8)]
    texts = ["".join(rng.choices(chunks, k=rng.randrange(40))) for _ in range(60)]
    actual = run_removal(spark, texts, length=length, max_bucket_bytes=max_bucket_bytes)
    assert actual == list(reference_removal(texts, length))


def test_line_shared_by_all_documents_does_not_cause_bucket_skew(spark, monkeypatch):
    captured_dfs = []
    original_bounded = repeated_passages._bounded

    def bounded_spy(*args):
        captured_dfs.append(original_bounded(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(repeated_passages, "_bounded", bounded_spy)
    texts = [
        prose(i, 20) + prose(0)[: 80 + i % 30] + prose(-i - 1000, 20)
        for i in range(1, 400)
    ]
    assert run_removal(spark, texts, max_bucket_bytes=5000) == list(
        reference_removal(texts, 100)
    )
    bucket_sizes_df = (
        captured_dfs[0].groupBy("bucket").agg(F.sum(F.length("text")).alias("size"))
    )
    assert bucket_sizes_df.agg(F.max("size")).first()[0] <= 5000


def test_repeated_phrase_does_not_emit_one_row_per_occurrence(spark, monkeypatch):
    row_counts = []
    original_map_batches = repeated_passages.map_batches

    def map_batches_spy(*args):
        df = original_map_batches(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(repeated_passages, "map_batches", map_batches_spy)
    texts = [
        prose(i, 20) + " Da kepo." * (1000 + i) + prose(100 + i, 20) for i in range(20)
    ]
    assert run_removal(spark, texts, max_bucket_bytes=5000) == list(
        reference_removal(texts, 100)
    )
    assert max(row_counts) <= 100 * len(texts)


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    text = prose(1)
    actual = run_removal(spark, [(None, text), (5, text), (5, text), (6, text)])
    assert actual == [([], text.encode())] * 2 + [([(0, len(text))], b"")] * 2
