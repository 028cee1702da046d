"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gamegraph.llm.batches import EncodedWords, apply_in_chunks
from gamegraph.llm.corpus import text_or_empty
from gamegraph.llm.tokenizing import get_special_tokens, splits_at_spaces
from gamegraph.llm.vocabularies import WordCache
from gamegraph.llm.workers import kept_between_tasks

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count under a byte-level BPE tokenizer.

    The file uses the JSON format of ``tokenizers``, which only normalizes and pre-tokenizes the
    text here; `count_bpe_tokens` applies the merges. No tokens are prepended or appended, and a
    special token in the text counts as one token. Null and empty texts count as 0. Every row is
    counted, including duplicates, with no shuffle. Workers cache the count of each distinct word.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_bpe(config):
        raise ValueError(
            f"{tokenizer_file} is no plain byte-level BPE that splits at spaces"
        )
    count_batch = partial(
        _count_tokens_per_text, definition, "".join(get_special_tokens(config))
    )
    return docs.withColumn(
        "n_tokens", apply_in_chunks(count_batch, "long", text_or_empty(text_col))
    )


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left after applying all possible BPE merges.

    Symbols are stored in a linked list and adjacent pairs in a heap, ordered by rank and then by
    position. A heap entry is stale if the pair now at its position has a different rank.
    """
    num_symbols = len(symbols)
    nodes: list[str | None] = [*symbols, None]
    prev_index = list(range(-1, num_symbols))
    next_index = list(range(1, num_symbols + 2))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        nodes[left], nodes[right] = nodes[left] + nodes[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        num_merges += 1
        for first, second in (prev_index[left], left), (left, next_index[left]):
            new_rank = ranks.get((nodes[first], nodes[second]))
            if new_rank is not None:
                heappush(heap, (new_rank, first))
    return num_symbols - num_merges


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and splits_at_spaces(config)
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


def _count_tokens_per_text(definition: str, specials: str, texts: pa.Array) -> pa.Array:
    words = EncodedWords.spaced(texts, specials)
    return pa.array(
        words.total_of_distinct(
            _build_token_count_cache(definition).lookup(words.distinct)
        )
    )


@kept_between_tasks
def _build_token_count_cache(definition: str) -> WordCache:
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    special_token_regex = re.compile(
        "|".join(map(re.escape, get_special_tokens(config))) or "(?!)"
    )
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_word_tokens(word: str) -> int:
        segments = special_token_regex.split(word)
        pieces = (
            piece
            for segment in segments
            for piece, _ in pre_tokenize(normalize(segment))
        )
        token_counts = (
            count_bpe_tokens([*piece[:-1], piece[-1] + word_suffix], ranks)
            for piece in pieces
        )
        return len(segments) - 1 + sum(token_counts)

    return WordCache(partial(map, count_word_tokens), pa.int64())
