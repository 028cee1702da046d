"""Tests for subword sampling: distribution, determinism and round-trip decoding."""

from collections import Counter
from math import exp
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from gamegraph.llm import queries
from gamegraph.llm.piece_sampling import Vocabulary, decode_pieces, sample_pieces
from gamegraph.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose

MODEL_PATH = tokenizer_path(queries.SAMPLING_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in segmentations(processor, text[end:])
            )


def test_texts_round_trip_through_decode_pieces_and_sentencepiece(
    spark, library, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), *sample_texts]
    decoded_df = decode_pieces(
        sample_pieces(documents(spark, texts), MODEL_PATH), MODEL_PATH
    )
    actual = collect_by_id(decoded_df, "decoded", "piece_ids")
    assert [text for text, _ in actual] == texts
    assert [ids for _, ids in actual[:2]] == [None, []]
    assert all(
        library.decode(ids) == text for text, ids in actual[len(EDGE_CASE_TEXTS) :]
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 5.0])
def test_samples_match_exact_segmentation_distribution(spark, library, alpha):
    log_probs = Vocabulary(Path(MODEL_PATH).read_bytes()).log_probs
    n_samples = 30_000
    paths = segmentations(library, "▁to▁torn")
    weights = {path: exp(alpha * log_probs[list(path)].sum()) for path in paths}
    sampled_df = sample_pieces(
        documents(spark, ["to torn"] * n_samples), MODEL_PATH, alpha
    )
    counts = Counter(map(tuple, collect_by_id(sampled_df, "piece_ids")))
    assert counts.keys() <= weights.keys()
    total = sum(weights.values())
    assert (
        sum(abs(counts[path] / n_samples - w / total) for path, w in weights.items())
        < 0.06
    )


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark):
    def sample_ids(rows, partitions=1, **options):
        docs_df = documents(spark, rows, partitions)
        return collect_by_id(sample_pieces(docs_df, MODEL_PATH, **options), "piece_ids")

    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (None, prose(1))]
    first, duplicate, other_key, null_key = sample_ids(rows)
    assert first == duplicate != other_key
    larger_batch = sample_ids(
        [*((i, prose(i)) for i in range(3, 50)), *rows], partitions=4
    )
    assert (larger_batch[0], larger_batch[2], larger_batch[-1]) == (
        first,
        other_key,
        null_key,
    )
    assert sample_ids(rows, seed=1)[0] != first


def test_decoding_handles_special_invalid_and_null_ids(spark, library):
    word_id = library.piece_to_id("▁to")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (0, [1, word_id, None, -4, 99_999, word_id, 2]),
        (1, [invalid_byte_id]),
        (2, None),
        (3, []),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>"), MODEL_PATH
    )
    assert collect_by_id(decoded_df, "decoded") == ["to to", "�", None, ""]
