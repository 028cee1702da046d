"""Process Arrow batches of text as flat NumPy arrays, in chunks of bounded size."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from gamegraph.llm.workers import release_task_resources, prepare_session

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**21

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, where ``codes`` index into ``distinct``.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls._of(
            tokens.values.filter(non_empty),
            sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def spaced(cls, texts: pa.Array, no_split_chars: str = "") -> EncodedWords:
        """Split texts losslessly into byte strings, before each space that follows a word.

        Also split between an ASCII letter and a following punctuation mark or newline, unless that
        character is in ``no_split_chars``. This greatly reduces the number of distinct tokens.
        """
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
        may_follow_whitespace = (data[spaces - 1] > 0x7F) & np.isin(
            data[spaces - 2], _WIDE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        delimiters = set(string.punctuation + "\n").difference(no_split_chars)
        is_boundary[1:-1] = _byte_membership_mask(
            data[:-1], string.ascii_letters
        ) & _byte_membership_mask(data[1:], delimiters)
        is_boundary[spaces[~may_follow_whitespace]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._of(
            binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    @classmethod
    def _of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per word occurrence."""
        return np.diff(sizes_to_offsets(per_word)[self.offsets])

    def total_of_distinct(self, per_distinct: np.ndarray | pa.Array) -> np.ndarray:
        """Return the sum over each text's word occurrences, given one value per distinct word."""
        return self.total(np.asarray(per_distinct)[self.codes])


def apply_in_chunks(
    function: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` to columns as an Arrow UDF, in chunks sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(arrays[0]):
                yield function(*(array[row_slice] for array in arrays))
        release_task_resources()

    prepare_session(SparkSession.active())
    return arrow_udf(apply, result_type)(*columns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        release_task_resources()

    prepare_session(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def iter_chunks(batches: Batches, column: str) -> Batches:
    """Split batches into chunks sized by ``column``; see `chunk_slices`."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column]):
            yield batch[row_slice]


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return row slices of about `CHUNK_BYTES` bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // CHUNK_BYTES))
    return (slice(*pair) for pair in pairwise([*boundaries.tolist(), len(values)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word's bytes."""
    word_bytes = np.asarray(words.cast(pa.large_binary())).tolist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` well-mixed hashes."""
    count = max(0, len(hashes) - width + 1)
    windows = hashes[:count].copy()
    for shift in range(1, width):
        windows *= _MIX_FIRST
        windows ^= windows >> 29
        windows += hashes[shift : shift + count]
    return windows


def _byte_membership_mask(data: np.ndarray, characters: Iterable[str]) -> np.ndarray:
    table = np.isin(np.arange(256), list(map(ord, characters))).tobytes()
    return np.frombuffer(data.tobytes().translate(table), bool)
