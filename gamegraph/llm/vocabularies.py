"""Tokenizer file paths and a per-worker cache of tokenized words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamegraph.llm.batches import word_hashes

_CACHE_MAX_BYTES = 2**26
_CACHE_SLOTS = 2**22


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file. Its content is sent to the executors with the tasks.
    """
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class WordCache:
    """Caches the result of ``compute`` for each word, and resets when it exceeds its size limit.

    Words and values are stored in Arrow arrays, which fit four times as many entries as a dict. A
    hash table gives each word's candidate index, which is verified by comparing the word's bytes.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], value_type: pa.DataType
    ):
        self._compute = compute
        self._value_type = value_type
        self._forget()

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each of the given distinct UTF-8 words, computing cache misses."""
        if self._words.nbytes + self._values.nbytes > _CACHE_MAX_BYTES:
            self._forget()
        slots = word_hashes(words) % _CACHE_SLOTS
        indices = self._places[slots]
        is_miss = np.asarray(pc.not_equal(self._words.take(indices), words))
        new_words = words.filter(is_miss)
        indices[is_miss] = self._places[slots[is_miss]] = len(self._words) + np.arange(
            len(new_words)
        )
        self._values = pa.concat_arrays([self._values, self._computed(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(indices)

    def _forget(self) -> None:
        self._places = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([b""], pa.large_binary())
        self._values = self._computed(self._words)

    def _computed(self, words: pa.Array) -> pa.Array:
        texts = np.asarray(words.cast(pa.large_string())).tolist()
        return pa.array(list(self._compute(texts)), self._value_type)
