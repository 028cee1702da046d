"""Operator contract tests for nulls, duplicate rows, column name collisions and empty tables."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from gamegraph.llm import queries
from gamegraph.llm.corpus import read_documents
from gamegraph.llm.line_templates import drop_recurring_lines
from gamegraph.llm.near_duplicates import mark_near_duplicates
from gamegraph.llm.piece_sampling import sample_pieces
from gamegraph.llm.quality import judge_quality
from gamegraph.llm.repeated_passages import remove_repeated_passages
from gamegraph.llm.secret_scan import find_secrets
from gamegraph.llm.token_counts import count_tokens
from gamegraph.llm.vocabularies import tokenizer_path
from gamegraph.llm.winnowing import with_fingerprints
from tests.llm.support import documents, prose

# Maps an output column to the operator that adds it and its expected value for null text.
OPERATORS = {
    "secrets": (find_secrets, []),
    "kept": (judge_quality, False),
    "fingerprint": (with_fingerprints, []),
    "n_tokens": (
        partial(count_tokens, tokenizer_file=tokenizer_path("word_bpe_49k.json")),
        0,
    ),
    "dropped_lines": (drop_recurring_lines, []),
    "piece_ids": (
        partial(sample_pieces, model_file=tokenizer_path(queries.SAMPLING_MODEL)),
        None,
    ),
    "kept_bytes": (remove_repeated_passages, b""),
    "n_shingles": (mark_near_duplicates, 0),
}
INTERNAL_COLUMN_NAMES = [
    "doc",
    "variant",
    "_result",
    "_RESULT_",
    "bucket",
    "node",
    "row",
    "odd `name.x",
]


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_unrelated_columns(spark, added):
    operator, expected_for_null = OPERATORS[added]
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(3)),
        (None, None),
        (2, None),
    ]
    extra_columns = {name: lit("own") for name in [*INTERNAL_COLUMN_NAMES, added]}
    actual = operator(
        documents(spark, rows, partitions=6).withColumns(extra_columns)
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        rows, key=repr
    )
    assert {row[name] for row in actual for name in INTERNAL_COLUMN_NAMES} == {"own"}
    assert [row[added] for row in actual if row.text is None] == [expected_for_null] * 2
    first, duplicate = (row for row in actual if row.text == prose(1))
    assert first == duplicate


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, folder_with, added):
    empty_df = read_documents(spark, folder_with(documents=documents(spark, [])))
    result_df = OPERATORS[added][0](empty_df)
    assert added in result_df.columns and result_df.collect() == []
