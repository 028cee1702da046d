"""Partition suffixes by content so that adjacent suffixes usually share a bucket.

A suffix's anchor is its minimizer: the fixed-width substring with the smallest hash in its first
``length`` bytes (Roberts et al. 2004). Suffixes with a common prefix of that length have the same
anchor, and a run of adjacent suffixes sharing an anchor needs only one copy of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gamegraph.llm.batches import GOLDEN_RATIO_64, run_start_mask

_WORD_BYTES = 8
_BLOCK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)

MAX_LENGTH = 2**23


class SuffixRuns(NamedTuple):
    """Runs of ``count`` consecutive suffixes beginning at ``start``.

    ``bucket`` is the run's anchor hash and ``anchors`` is its number of anchor positions.
    """

    start: np.ndarray
    count: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> SuffixRuns:
    """Find suffix runs in concatenated texts.

    Suffixes with fewer than ``length`` bytes left in their own text are skipped.
    """
    text_sizes = np.diff(offsets)
    valid_counts = np.maximum(text_sizes - length + 1, 0)
    segment_sizes = np.column_stack([valid_counts, text_sizes - valid_counts]).ravel()
    is_short = np.repeat(np.tile([False, True], len(text_sizes)), segment_sizes)
    blocks = [
        [np.zeros(0, np.int64)] * len(SuffixRuns._fields),
        *_blocks(data, is_short, length, width),
    ]
    return SuffixRuns(*map(np.concatenate, zip(*blocks)))


def _blocks(
    data: np.ndarray, is_short: np.ndarray, length: int, width: int
) -> Iterator[SuffixRuns]:
    """Yield suffix runs block by block, to stay within the CPU cache and bound run length."""
    for offset in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = _string_hashes(data[offset : offset + _BLOCK_SIZE + length - 1], width)
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        positions = _sliding_minimum(packed_keys, length - width + 1) & _POSITION_MASK
        positions[is_short[offset : offset + len(positions)]] = _POSITION_MASK

        starts = np.flatnonzero(run_start_mask(positions))
        ends = np.append(starts[1:], len(positions))
        is_valid = positions[starts] != _POSITION_MASK
        starts, ends = starts[is_valid], ends[is_valid]
        buckets = hashes[positions[starts]].view(np.int64)
        first_indices = np.flatnonzero(
            run_start_mask(buckets) | (starts != np.roll(ends, 1))
        )
        anchor_counts = np.diff(first_indices, append=len(starts))
        suffix_counts = ends[first_indices + anchor_counts - 1] - starts[first_indices]
        yield SuffixRuns(
            offset + starts[first_indices],
            suffix_counts,
            buckets[first_indices],
            anchor_counts,
        )


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring using prefix doubling; ``width`` must be at least 8."""
    hashes = (
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
        * GOLDEN_RATIO_64
    )
    for step in _doubling_steps(_WORD_BYTES, width):
        left = hashes[:-step]
        hashes = (
            (left ^ (left >> 32)) * GOLDEN_RATIO_64 + hashes[step:]
        ) * GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        yield step
        current_width += step
