"""Word, line and repetition metrics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gamegraph.llm.batches import EncodedWords, apply_in_chunks, mix64, window_hashes
from gamegraph.llm.corpus import text_or_empty

TEXT_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_lettered_words": "words with a letter",
    "n_plain_words": "words or numbers with no more than the usual punctuation around them",
    "n_short_words": "plain words of up to three characters, which in prose are function words",
    "n_capital_words": "words of several characters with capitals and no small letter",
    "n_stutters": "words equal to the one before",
    "n_repeat_words": "words in a window of eight that the text has twice or more, first included",
    "n_lines": "lines with a word; only line feeds end a line",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_ended_lines": "such lines that end like a sentence",
}

_REPEAT_WINDOW = 8
_SYMBOL = r"[#*$%&|<>]"
_PLAIN_WORD = (
    r"""^["'(¿¡«“„]?[\pL\pM\pN]+([-'’.,][\pL\pM\pN]+)*["')»”“]?[.,;:!?]?["')»”“]?$"""
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。！？')


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the `TEXT_METRICS` for a text. All are 0 for null or empty text."""
    fields = ", ".join(f"{name}: long" for name in TEXT_METRICS)
    return apply_in_chunks(
        _compute_batch_metrics, f"struct<{fields}>", text_or_empty(text)
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words = EncodedWords.split(texts)
    vocabulary = words.distinct
    row_indices = words.owners
    lengths = pc.utf8_length(vocabulary)
    is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD)
    word_metrics = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, _SYMBOL),
        "n_lettered_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_plain_words": is_plain,
        "n_short_words": pc.and_(is_plain, pc.less_equal(lengths, 3)),
        "n_capital_words": pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1)
        ),
    }
    metrics = {
        name: words.total_of_distinct(values) for name, values in word_metrics.items()
    }
    # Include the row index in each word's hash so that repeats are never detected across texts.
    hashes = mix64(row_indices << 32 | words.codes)
    metrics["n_words"] = np.diff(words.offsets)
    metrics["n_stutters"] = words.total(np.append(hashes[1:] == hashes[:-1], False))
    metrics["n_repeat_words"] = words.total(_repeated_window_mask(hashes))
    line_counts = np.array(
        [_count_lines(raw) for raw in texts.cast(pa.large_binary()).to_pylist()]
    )
    metrics["n_lines"], metrics["n_dup_lines"], metrics["n_ended_lines"] = line_counts.T
    return pa.StructArray.from_arrays(
        [metrics[name] for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _repeated_window_mask(hashes: np.ndarray) -> np.ndarray:
    ngram_hashes = window_hashes(hashes, _REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_sentence_ends = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), num_sentence_ends
