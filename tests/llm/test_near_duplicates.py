"""Tests for near-duplicate grouping against an all-pairs reference, and for b-bit MinHash."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import avg, col, lit

from gamegraph.llm import queries
from gamegraph.llm.minhash import MinHash
from gamegraph.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose

DEDUP_COLUMNS = "n_shingles", "component_id", "kept"


def reference_dedup(texts, shingle_size):
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingle_sets, roots = list(map(get_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [(len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)]


def numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_sample_groups_match_all_pairs_reference(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, sample_dir), *DEDUP_COLUMNS
    )
    assert actual == reference_dedup(sample_texts, 4)


def test_handles_threshold_boundary_transitive_matches_casing_and_short_texts(spark):
    at_threshold = [
        numbered_words(0, n_words, f"t{i}-") for i in range(100) for n_words in (7, 8)
    ]
    below_threshold = [numbered_words(0, 103, "b"), numbered_words(0, 82, "b")]
    chain = [
        numbered_words(10 * i, 10 * i + 100)
        for i in random.Random(0).sample(range(30), 30)
    ]
    misc = ["Two  WORDS", "words two", "É", "é", prose(1, 40_000), prose(1, 36_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *misc,
    ]
    marked_df = mark_near_duplicates(documents(spark, texts), MinHash(shingle_words=4))
    assert collect_by_id(marked_df, *DEDUP_COLUMNS) == reference_dedup(texts, 4)


def test_finds_duplicates_in_large_buckets_when_pivot_has_no_match(spark):
    prefix = numbered_words(0, 100)
    texts = [
        f"{prefix} {numbered_words(0, 15, f'own{i // 2}-')} end{i}" for i in range(300)
    ]
    marked_df = mark_near_duplicates(documents(spark, texts), MinHash(bands=6, rows=1))
    assert collect_by_id(marked_df, *DEDUP_COLUMNS) == reference_dedup(texts, 5)
    assert marked_df.filter("kept").count() == 150


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    shifts = (0, 20, 60, 180)
    rows = [
        (
            shift,
            numbered_words(0, 180, f"{i}-"),
            numbered_words(shift, shift + 180, f"{i}-"),
        )
        for shift in shifts
        for i in range(100)
    ]
    pairs_df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    signatures_df = pairs_df.withColumns(
        {c: minhash.sketch(col(c))["signature"] for c in "ab"}
    )
    assert len(signatures_df.first().a) == -(-252 * bits // 64)
    mean_estimate = avg(minhash.estimate(col("a"), col("b"))).alias("mean")
    means = collect_by_id(signatures_df.groupBy("doc_id").agg(mean_estimate), "mean")
    assert means == pytest.approx([1, 0.8, 0.5, 0], abs=0.02)


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    rows = [
        (None, prose(1)),
        (4, prose(1)),
        (4, prose(1)),
        (4, prose(2)),
        (None, prose(3)),
    ]
    docs_df = documents(spark, [*rows, (5, None), (5, None), (6, None)])
    deduplicated_df = drop_near_duplicates(docs_df.withColumn("kept", lit("own")))
    expected = [(4, prose(1)), (4, prose(2)), (None, prose(3)), (5, None), (6, None)]
    actual = sorted(map(tuple, deduplicated_df.collect()), key=repr)
    assert actual == sorted(((*row, "own") for row in expected), key=repr)
