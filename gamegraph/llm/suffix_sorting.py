"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), for one task's block of text.

Only the suffixes at the cover's positions are ranked up front. For any two suffixes, some shift of
less than `PERIOD` bytes moves both to such a position, so `PERIOD` bytes and one pair of ranks
determine their order, however long their common prefix is. The remaining suffixes can then be
sorted one small bucket at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from gamegraph.llm.batches import run_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

KEY_BYTES = 4

_IS_COVERED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SLOTS = np.cumsum(_IS_COVERED) - 1
_COVERED_AFTER = _IS_COVERED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COVER_SHIFTS = (_COVERED_AFTER[:, None] & _COVERED_AFTER[None]).argmax(axis=2)


class SuffixSorter:
    """Sorts any subset of the suffixes of ``data``, which must be under 2 GB."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        padded = np.append(data, np.zeros(PERIOD + KEY_BYTES, np.uint8))
        self._keys = np.ndarray(len(data) + PERIOD, ">u4", padded, strides=1).astype(
            np.uint32
        )
        self._rank_sample()

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start offsets, in buckets of about ``bucket_size``.

        Suffixes that share their first `KEY_BYTES` bytes are in the same bucket.
        """
        packed_keys = np.sort(
            self._keys[starts].astype(np.uint64) << 32 | starts.astype(np.uint64)
        )
        splitters = packed_keys[bucket_size::bucket_size] >> 32 << 32
        for bucket in np.split(
            packed_keys, np.unique(np.searchsorted(packed_keys, splitters))
        ):
            if len(bucket):
                ties = _TieGroups(
                    bucket.astype(np.uint32).astype(np.int64),
                    run_start_mask(bucket >> 32),
                )
                self._split_by_bytes(ties, KEY_BYTES)
                while ties.remain:
                    ties.split(partial(self._compare, ties.middles()))
                yield ties.order

    def agree(
        self, left_starts: np.ndarray, right_starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each suffix pair shares a ``length``-byte prefix. None may be shorter."""
        candidates = np.arange(len(left_starts))
        for offset in [length - KEY_BYTES, *range(0, length - KEY_BYTES, KEY_BYTES)]:
            candidates = candidates[
                self._keys[left_starts[candidates] + offset]
                == self._keys[right_starts[candidates] + offset]
            ]
        is_match = np.zeros(len(left_starts), bool)
        is_match[candidates] = True
        return is_match

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling, which works because its positions are periodic."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < self._size]
        sample = sample[np.argsort(self._keys[sample])]
        ties = _TieGroups(sample, run_start_mask(self._keys[sample]))
        self._split_by_bytes(ties, KEY_BYTES)
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        active_indices = np.arange(len(sample))
        prefix_length = PERIOD
        while len(active_indices):
            ranks = np.maximum.accumulate(
                np.where(ties.opens[active_indices], active_indices, 0)
            )
            self._ranks[self._slot(ties.order[active_indices])] = ranks
            active_indices = ties.places
            ties.split(partial(self._rank, skip=prefix_length))
            prefix_length *= 2

    def _split_by_bytes(self, ties: _TieGroups, start_offset: int) -> None:
        for offset in range(start_offset, PERIOD, KEY_BYTES):
            ties.split(self._keys[offset:].take)

    def _compare(self, pivots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compare suffixes to pivots that share their first `PERIOD` bytes; return -1, 0 or 1."""
        shifts = _COVER_SHIFTS[starts % PERIOD, pivots % PERIOD]
        return np.sign(self._rank(starts, shifts) - self._rank(pivots, shifts))

    def _rank(self, starts: np.ndarray, skip: np.ndarray | int) -> np.ndarray:
        """Return sampled suffix ranks, negative past the end so shorter suffixes sort first."""
        starts = starts + skip
        ranks = self._ranks.take(self._slot(starts), mode="clip")
        return np.where(starts < self._size, ranks, self._size - 1 - starts)

    @staticmethod
    def _slot(starts: np.ndarray) -> np.ndarray:
        return starts // PERIOD * len(DIFFERENCE_COVER) + _SLOTS[starts % PERIOD]


class _TieGroups:
    """Suffixes in an ``order`` that is sorted up to ties; ``opens`` marks each tie group's start.

    ``places`` holds the indices in groups of more than one suffix. Only those are sorted further.
    """

    def __init__(self, order: np.ndarray, is_group_start: np.ndarray):
        self.order = order
        self.opens = np.append(is_group_start, True)
        self.places = np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))

    @property
    def remain(self) -> bool:
        return len(self.places) > 0

    def middles(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle element of its group."""
        group_starts = np.flatnonzero(self.opens[self.places])
        sizes = np.diff(group_starts, append=len(self.places))
        return np.repeat(self.order[self.places[group_starts] + sizes // 2], sizes)

    def split(self, key: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each group's suffixes by a 32-bit key, and split the group where keys differ."""
        tied_indices = self.places
        starts = self.order[self.places]
        keys = (np.cumsum(self.opens[tied_indices]) << 32) + key(starts)
        sort_order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[sort_order])
        self.order[tied_indices], self.opens[tied_indices] = (
            starts[sort_order],
            is_group_start,
        )
        self.places = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
