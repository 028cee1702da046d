"""Pack documents into training sequences using harmonic bin packing (Lee and Lee 1985).

A piece is in size class ``j`` if ``j`` pieces of its length fit into a sequence but ``j + 1`` don't.
Any ``j`` pieces of that class fit together, so a worker only needs to count pieces, keeping one open
sequence per class. No coordination between workers is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, substring, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamegraph.llm.batches import Batches, iter_chunks, map_batches
from gamegraph.llm.corpus import text_or_empty
from gamegraph.llm.tokenizing import ID_BYTES, text_encoder

# Size class for sequences holding the smallest pieces and those left at the end of a partition.
MIXED_SIZE_CLASS = 0

_SEQUENCES_PER_PARTITION = 2**33
_TOKENS_PER_BATCH = 2**20
_SEQUENCE_SCHEMA = """sequence_id long, size_class int, ids binary,
    pieces array<struct<doc_id: {}, start: long, length: long, doc_tokens: long, offset: long>>"""


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents and packs the pieces into sequences of at most ``capacity`` tokens.

    Pieces that fit into a sequence ``classes`` or more times are packed with next-fit. A piece that
    would leave more than ``max_slack`` tokens of its slot unused is split to fill a smaller slot
    exactly. If ``max_slack`` is at least the capacity, only documents over capacity are split.
    """

    capacity: int = 1024
    classes: int = 16
    max_slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2 or self.max_slack < 0:
            raise ValueError(
                f"{self} needs a capacity, two classes and no negative slack"
            )

    def cuts(self, num_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield ``(start, length)`` for each piece of a document with ``num_tokens`` tokens."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            size_class = self.capacity // length
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_slack
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` per sequence. Class ``j > 0`` has exactly ``j`` pieces."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        remaining_capacity = self.capacity

        def next_fit(piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
            nonlocal remaining_capacity
            if piece.length > remaining_capacity:
                yield MIXED_SIZE_CLASS, open_bins.pop(MIXED_SIZE_CLASS)
                remaining_capacity = self.capacity
            open_bins[MIXED_SIZE_CLASS].append(piece)
            remaining_capacity -= piece.length

        for piece in pieces:
            size_class = self.capacity // piece.length
            if size_class >= self.classes:
                yield from next_fit(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
        for size_class in sorted(open_bins.keys() - {MIXED_SIZE_CLASS}):
            for piece in open_bins.pop(size_class):
                yield from next_fit(piece)
        yield from open_bins.items()


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into one row per sequence.

    Each row has a unique ``sequence_id``, its ``size_class``, its unpadded ``ids`` as unsigned
    32-bit little-endian integers, and its ``pieces``; see `explode_pieces`. Every token belongs to
    exactly one piece. Null or empty text produces only ``end_id``. All rows are packed, including
    duplicates and rows with a null id. Other columns are ignored.

    Partitions are packed independently without a shuffle, so the layout depends on the input
    partitioning and a failed task can simply be retried. Row order after a shuffle may change on
    retry, so if the input was shuffled, materialize it or the result before shuffling again.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = docs.select(id_col, text_or_empty(text_col)).toDF("doc_id", "text")
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA.format(texts_df.dtypes[0][1]))
    row_type = pa.struct(to_arrow_schema(schema))
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        for chunk in iter_chunks(batches, "text"):
            encoded = text_encoder(tokenizer_json).encode(chunk["text"])
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
                ids += end_bytes
                num_tokens = len(ids) // ID_BYTES
                for start, length in packer.cuts(num_tokens):
                    piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    yield Piece(doc_id, start, length, num_tokens, piece_ids)

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION)
        rows = (
            _build_sequence_row(next(sequence_ids), *sequence)
            for sequence in packer.fill(tokenize_and_split(batches))
        )
        while batch_rows := list(
            islice(rows, 1 + _TOKENS_PER_BATCH // packer.capacity)
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return map_batches(texts_df, pack_partition, schema)


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with that piece's ``ids``.

    A piece holds ``length`` of the ``doc_tokens`` tokens in document ``doc_id``, beginning at
    ``start``. It is located at ``offset`` in sequence ``sequence_id`` of class ``size_class``.
    """

    def with_ids(piece):
        byte_pos = piece["offset"] * ID_BYTES + 1
        num_bytes = piece["length"] * ID_BYTES
        return piece.withField("ids", substring("ids", byte_pos, num_bytes))

    return sequences_df.select(
        inline(transform("pieces", with_ids)), "sequence_id", "size_class"
    )


def _build_sequence_row(
    sequence_id: int, size_class: int, pieces: list[Piece]
) -> tuple:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return (
        sequence_id,
        size_class,
        b"".join(piece.ids for piece in pieces),
        piece_metadata,
    )
