"""Shingle sets and their b-bit MinHash signatures (Li and König 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, shiftrightunsigned

from gamegraph.llm.batches import (
    EncodedWords,
    run_start_mask,
    apply_in_chunks,
    mix64,
    sizes_to_offsets,
    window_hashes,
    word_hashes,
)

_WORD_BITS = 64
_SHINGLES_PER_PASS = 2**16
# A true match is underestimated by this many standard deviations about once in a million pairs.
_ESTIMATE_MARGIN = 5
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, bands: array<long>>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. They are a candidate pair if all ``rows``
    MinHash values match in at least one of the ``bands``. The signature keeps the low ``bits`` bits
    of each value. With the defaults, it takes 64 bytes, and the LSH false negative rate for pairs
    exactly at the threshold is 3 in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.min_percent, self.bands, self.rows
        if min(sizes) < 1 or self.min_percent > 100 or self.bits not in (1, 2, 4, 8):
            raise ValueError(
                f"{self} needs positive sizes, a percentage, and 1, 2, 4 or 8 bits"
            )

    def sketch(self, text: Column) -> Column:
        """Return ``n_shingles``, ``digest``, ``signature`` and ``bands`` for a text's shingle set."""
        return apply_in_chunks(self._sketch, _SKETCH_SCHEMA, text)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for chance collisions."""
        low_bit_mask = sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))
        mismatches = lit(0)
        for word in range(self._signature_words):
            diff_bits = left[word].bitwiseXOR(right[word])
            for level in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**level))
            mismatches += bit_count(
                diff_bits if self.bits == 1 else diff_bits.bitwiseAND(low_bit_mask)
            )
        return (1 - mismatches / self._minima - self._chance) / (1 - self._chance)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        similarity = self.min_percent / 100
        match_probability = self._chance + (1 - self._chance) * similarity
        stddev = sqrt(match_probability * (1 - match_probability) / self._minima) / (
            1 - self._chance
        )
        return similarity - _ESTIMATE_MARGIN * stddev

    def is_link(self, left: Column, right: Column) -> Column:
        """Check whether two non-blank texts are near duplicates by exact Jaccard similarity."""
        return apply_in_chunks(self._confirm, "boolean", left, right)

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check which set pairs meet the Jaccard threshold, given intersection and summed sizes."""
        return 100 * intersection_sizes >= self.min_percent * (
            size_sums - intersection_sizes
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
        ``shingle_words`` words produces a single shingle.
        """
        words = EncodedWords.split(pc.ascii_lower(texts))
        hashes = word_hashes(words.distinct)[words.codes]
        windows = window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(shingles[run_start_mask(shingles)])
            else:
                sets.append(window_hashes(hashes[start:end], max(1, end - start)))
        return sets

    @property
    def _minima(self) -> int:
        return self.bands * self.rows

    @property
    def _chance(self) -> float:
        return 2.0**-self.bits

    @property
    def _signature_words(self) -> int:
        return ceil(self._minima * self.bits / _WORD_BITS)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        min_hashes = mix64(self._least_hashes(sets))
        band_hashes = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            band_hashes = mix64(band_hashes + min_hashes[:, row :: self.rows])
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            "signature": _matrix_to_list_array(self._packed(min_hashes)),
            "bands": _matrix_to_list_array(band_hashes),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _least_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum shingle hash under each of the 32-bit permutations."""
        shingles = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
        set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        multipliers, increments = (
            mix64(np.arange(2 * self._minima)).astype(np.uint32).reshape(2, -1)
        )
        min_hashes = np.full((len(sets), self._minima), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            chunk = slice(start, start + _SHINGLES_PER_PASS)
            set_starts = np.flatnonzero(run_start_mask(set_indices[chunk]))
            permuted = shingles[chunk].copy()
            chunk_minima = np.empty((self._minima, len(set_starts)), np.uint32)
            for multiplier, increment, row in zip(
                multipliers | 1, increments, chunk_minima
            ):
                np.multiply(shingles[chunk], multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, set_starts, out=row)
            chunk_set_indices = set_indices[chunk][set_starts]
            min_hashes[chunk_set_indices] = np.minimum(
                min_hashes[chunk_set_indices], chunk_minima.T
            )
        return min_hashes

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        low_bits = np.zeros(
            (len(min_hashes), self._signature_words * len(shifts)), np.uint64
        )
        low_bits[:, : self._minima] = min_hashes & (2**self.bits - 1)
        return (low_bits.reshape(len(min_hashes), -1, len(shifts)) << shifts).sum(
            axis=2
        )

    def _confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)
        is_match = []
        for left_index, right_index in (
            texts.indices.to_numpy().reshape(2, -1).T.tolist()
        ):
            combined = np.concatenate([sets[left_index], sets[right_index]])
            combined.sort(kind="stable")
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            is_match.append(
                bool(self.reaches_threshold(intersection_size, len(combined)))
            )
        return pa.array(is_match, pa.bool_())


class ShingleSetIndex:
    """Index of non-empty shingle sets for repeated intersection size queries."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        self._starts = sizes_to_offsets(self.sizes)[:-1]
        self._shingles, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )

    def shared_with(self, query: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``query``."""
        positions = np.searchsorted(self._shingles, query)
        is_shared = np.zeros(len(self._shingles), bool)
        is_shared[positions[self._shingles.take(positions, mode="clip") == query]] = (
            True
        )
        return np.add.reduceat(is_shared[self._codes], self._starts, dtype=np.int64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(np.full(len(matrix), matrix.shape[1]))
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
