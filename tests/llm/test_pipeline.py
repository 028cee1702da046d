"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gamegraph.llm.corpus import stored
from gamegraph.llm.queries import PACKING_TOKENIZER
from gamegraph.llm.vocabularies import tokenizer_path
from tests.llm.support import prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nPage {} of the monthly letter."
# Fake credential for testing redaction.
TEXT_WITH_SECRET = prose(50) + " Use password=hunter2hunter2 to log in."

TEXTS = [
    *((i, prose(i) + FOOTER.format(i)) for i in range(12)),
    *((20 + i, prose(20 + i).replace(" ", "### ") + "###") for i in range(4)),
    (30, prose(30, 300)),
    (31, prose(30, 300) + " A few more words."),
    (40, prose(40)),
    (40, prose(40)),
    (50, TEXT_WITH_SECRET),
    (60, None),
    (61, ""),
    (70, prose(70, 20_000)),
    *((100 + i, prose(100)) for i in range(15)),
    (None, prose(80)),
]
EXPECTED = {
    0: prose(0) + FOOTER.format(0),
    **{i: prose(i) for i in [*range(1, 12), 40, 100]},
    30: prose(30, 300),
    50: prose(50) + " Use password=<SECRET> to log in.",
    70: prose(70, 20_000),
    None: prose(80),
}


def test_packed_sequences_decode_to_cleaned_documents(spark, folder_with):
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in TEXTS], DOCUMENT_SCHEMA
    )
    pieces_df = corpus_pipeline.run(spark, folder_with(documents=docs_df))
    tokens = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()
    } == EXPECTED


def test_stages_preserve_schema_and_update_character_counts(spark):
    colliding_columns = ["kept", "quality", "secrets", "dropped_lines", "row"]
    rows = [
        (i, text, None, "web", len(text or ""), *colliding_columns) for i, text in TEXTS
    ]
    docs_df = spark.createDataFrame(
        rows, ", ".join([DOCUMENT_SCHEMA, *(f"{c} string" for c in colliding_columns)])
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
    expected = [
        (i, text, None, "web", len(text), *colliding_columns)
        for i, text in EXPECTED.items()
    ]
    assert sorted(map(tuple, docs_df.collect()), key=repr) == sorted(expected, key=repr)


def test_all_stages_handle_null_text(spark):
    docs_df = spark.createDataFrame(
        [(None,) * 5, (1, None, None, None, None)], DOCUMENT_SCHEMA
    )
    counts = [stage(spark, docs_df, "").count() for _, stage in corpus_pipeline.STAGES]
    assert counts == [0, 2, 2, 2, 2]


def test_empty_input_returns_no_sequences(spark, folder_with):
    data_dir = folder_with(documents=spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert corpus_pipeline.run(spark, data_dir).count() == 0
