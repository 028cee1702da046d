"""Tests for token counts against the tokenizers library and a naive BPE implementation."""

import random
from itertools import pairwise, product

import pytest
from tokenizers import Tokenizer

from gamegraph.llm import queries
from gamegraph.llm.token_counts import count_tokens, count_bpe_tokens
from gamegraph.llm.vocabularies import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_counts_match_tokenizers_library(spark, sample_texts, name):
    rng = random.Random(0)
    fragments = [*"".join(EDGE_CASE_TEXTS[2:14]), "<|endoftext|>", "'s", "'ll"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ab" * 100_000,
        prose(1, 50_000),
        *sample_texts,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    counts_df = count_tokens(documents(spark, texts), tokenizer_path(name))
    assert collect_by_id(counts_df, "n_tokens") == list(map(len, expected))


def test_heap_based_bpe_matches_naive_merging():
    rng = random.Random(0)
    subwords = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    for _ in range(500):
        merges = rng.sample(list(product(subwords, subwords)), 120)
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        symbols = rng.choices("ab", k=rng.randrange(30))
        actual = count_bpe_tokens(symbols, ranks)
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(symbols)) if p in ranks
        ]:
            i = min(candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert actual == len(symbols)


def test_flags_documents_exceeding_context_length(spark, folder_with):
    data_dir = folder_with(
        documents=documents(spark, [None, "é", "a " * 2048, "a " * 2049])
    )
    actual = collect_by_id(
        queries.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == [
        (0, 0, False),
        (2, 1, False),
        (4096, 2048, False),
        (4098, 2049, True),
    ]


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.model.dropout = 0.1
    tokenizer.save(str(tmp_path / "dropout.json"))
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), str(tmp_path / "dropout.json"))
