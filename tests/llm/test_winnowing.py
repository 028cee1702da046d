"""Test winnowing against a pure-Python reference and verify its match detection guarantee."""

import random
import re

import pytest
import xxhash

from gamegraph.llm import winnowing
from gamegraph.llm.corpus import read_documents
from gamegraph.llm.winnowing import Winnowing, with_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    prose,
)

TOKEN = re.compile("[^ \t-\r぀-鿿]{1,16}|[぀-鿿]")


def reference_fingerprint(text, gram_size, window_size):
    tokens = TOKEN.findall((text or "").lower())

    def hash_gram(start):
        acc = 0
        for i, token in enumerate(tokens[start : start + gram_size]):
            shifted_hash = xxhash.xxh64_intdigest(token.encode(), seed=42) << (
                gram_size - 1 - i
            )
            acc ^= shifted_hash % 2**64 | shifted_hash >> 64
        return (acc + 2**63) % 2**64 - 2**63

    def get_window_starts(items, width):
        return range(max(len(items) - width + 1, min(len(items), 1)))

    hashes = [hash_gram(start) for start in get_window_starts(tokens, gram_size)]
    windows = [
        range(start, min(start + window_size, len(hashes)))
        for start in get_window_starts(hashes, window_size)
    ]
    min_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(min_positions)]


def compare_pairs(spark, pairs, compare_fn):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    return collect_by_id(
        pairs_df.withColumn("found", compare_fn(*map(Winnowing().fingerprint, "ab"))),
        "found",
    )


@pytest.mark.parametrize("gram, window", [(4, 8), (1, 1), (7, 3)])
def test_fingerprints_equal_reference(spark, gram, window):
    rng = random.Random(0)
    texts_with_ties = [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    texts = [*EDGE_CASE_TEXTS, *texts_with_ties, prose(1), prose(1), prose(2, 50_000)]
    actual_df = with_fingerprints(documents(spark, texts), Winnowing(gram, window))
    assert collect_by_id(actual_df, "fingerprint") == [
        reference_fingerprint(text, gram, window) for text in texts
    ]


def test_detects_every_shared_eleven_token_span_at_correct_offset(spark):
    def make_words(prefix, count):
        return "".join(f"{prefix}{i} " for i in range(count))

    shared_spans = [make_words(f"s{n}-", 11) for n in range(100)]
    pairs = [
        (make_words("a", n) + span, span.upper() + make_words("b", 9))
        for n, span in enumerate(shared_spans)
    ]
    for offset, matches in enumerate(compare_pairs(spark, pairs, winnowing.matches)):
        assert (
            matches.first
            and [(h, pos - offset) for h, pos in matches.first] == matches.second
        )


def test_matches_equal_reference_across_text_lengths(spark):
    long_text = prose(1, 200_000)
    pairs = [(None, ""), ("x", ""), (long_text + prose(2), prose(3) + long_text)]
    pairs += [
        (prose(4, num_words), prose(4, 2 * num_words)) for num_words in range(1, 80)
    ]
    for pair, matches in zip(pairs, compare_pairs(spark, pairs, winnowing.matches)):
        fingerprints = [reference_fingerprint(text, 4, 8) for text in pair]
        shared_hashes = dict(fingerprints[0]).keys() & dict(fingerprints[1]).keys()
        assert list(matches) == [
            [gram for gram in fingerprint if gram[0] in shared_hashes]
            for fingerprint in fingerprints
        ]


def test_resemblance_approximates_overlap_ratio(spark):
    base_text = prose(1, 2000)
    extra_text = prose(3, 2000)
    pairs = [
        (None, ""),
        ("", "x"),
        (base_text, base_text.upper()),
        (base_text, prose(2)),
        (base_text, base_text + extra_text),
    ]
    scores = compare_pairs(spark, pairs, winnowing.resemblance)
    assert scores == pytest.approx([1, 0, 1, 0, 0.5], abs=0.04)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(with_fingerprints(read_documents(spark, sample_dir)))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
