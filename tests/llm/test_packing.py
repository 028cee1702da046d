"""Tests that harmonic bin packing preserves every token and fills sequences by size class."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gamegraph.llm import queries
from gamegraph.llm.packing import (
    MIXED_SIZE_CLASS,
    HarmonicPacker,
    Piece,
    pack_sequences,
)
from gamegraph.llm.tokenizing import TextEncoder
from gamegraph.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, physical_plan, prose

TOKENIZER_PATH = tokenizer_path(queries.PACKING_TOKENIZER)


def group_rows(rows, key_column, offset_column):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_column]):
        groups[row[key_column]].append(row)
    for group in groups.values():
        *expected_offsets, _ = accumulate((row.length for row in group), initial=0)
        assert [row[offset_column] for row in group] == expected_offsets
    return groups


def test_packs_each_token_exactly_once_with_low_padding(
    spark, folder_with, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), *sample_texts]
    pieces = queries.packed_pieces(
        spark, folder_with(documents=documents(spark, texts))
    ).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    per_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        assert sum(piece.length for piece in per_doc[doc_id]) == len(ids)
        for piece in per_doc[doc_id]:
            id_slice = ids[piece.start : piece.start + piece.length]
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(id_slice.tobytes()),
                len(ids),
            )

    sequences = group_rows(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(lengths) <= 1024 and sum(lengths) >= 0.98 * 1024 * len(lengths)


@pytest.mark.parametrize(
    "rule",
    [
        HarmonicPacker(),
        HarmonicPacker(100, 5, 100),
        HarmonicPacker(7, 20, 0),
        HarmonicPacker(1),
    ],
)
def test_sequence_of_size_class_j_contains_j_pieces_of_that_class(rule):
    sizes = random.Random(0).choices(range(1, 3 * rule.capacity + 1), k=2000)
    pieces = [
        Piece(i, *span, size, b"")
        for i, size in enumerate(sizes)
        for span in rule.cuts(size)
    ]
    sequences = list(rule.fill(pieces))
    assert sorted(piece for _, packed in sequences for piece in packed) == pieces
    for size_class, packed in sequences:
        assert 0 < sum(piece.length for piece in packed) <= rule.capacity
        if size_class != MIXED_SIZE_CLASS:
            assert [rule.capacity // piece.length for piece in packed] == [
                size_class
            ] * size_class


def test_splits_piece_only_when_padding_exceeds_allowed_slack():
    assert list(HarmonicPacker().cuts(1024 + 1010)) == [(0, 1024), (1024, 1010)]
    assert list(HarmonicPacker().cuts(700)) == [(0, 512), (512, 188)]
    assert list(HarmonicPacker(max_slack=1024).cuts(700)) == [(0, 700)]


def test_encodes_whole_text_when_tokenizer_does_not_split_on_spaces():
    tokenizer = Tokenizer.from_str(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    tokenizer.pre_tokenizer.use_regex = False
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, None)], partitions=1)
    (sequence,) = pack_sequences(
        docs_df.selectExpr("*", "0 AS ids"), TOKENIZER_PATH, end_id=9
    ).collect()
    actual = sorted(
        ((piece.doc_id, piece.length) for piece in sequence.pieces), key=repr
    )
    assert actual == [(1, 3), (1, 3), (None, 1)]
    assert np.frombuffer(sequence.ids, "<u4").tolist().count(9) == 3


def test_packing_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in physical_plan(queries.packed_pieces(spark, sample_dir))
