"""Tests for text metrics against a Python reference and the label model against ground truth."""

import re
from collections import Counter

import numpy as np
import pytest

from gamegraph.llm import queries
from gamegraph.llm.quality import (
    BAD,
    PROSE_RULES,
    estimate_accuracies,
    fit_label_model,
    judge_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^ \t-\r]+")


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated = len({start + k for start in repeat_starts for k in range(8)})
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_reference(spark, sample_texts):
    phrase = "a b c d e f g h i"
    boundary_texts = [f"{phrase} {prose(1, n_words)} {phrase}" for n_words in (41, 42)]
    lines = [
        "x\n\nx\n \n \nx\r\nx ",
        phrase,
        phrase,
        "x " * 8,
        "x " * 9,
        prose(2, 19),
        prose(2, 20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *lines,
        prose(3, 400_000),
        *sample_texts,
    ]
    scored_df = judge_quality(documents(spark, texts))
    assert collect_by_id(scored_df, *METRIC_COLUMNS) == [
        reference_metrics(text or "") for text in texts
    ]
    assert scored_df.filter("base_failed AND kept").count() == 0


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(0)
    tpr = np.array([0.95, 0.9, 0.7, 0.99, 0.55])
    tnr = np.array([0.9, 0.6, 0.85, 0.5, 0.55])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(is_good, tpr, tnr)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    class_prior, *accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_prior == pytest.approx(0.7, abs=0.02)
    assert np.array(accuracies) == pytest.approx(np.array([tpr, tnr]), abs=0.02)


def test_predictions_match_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
    scored_df = (
        queries.quality_verdicts(spark, large_dir)
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    rows = scored_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.05


def test_single_failing_rule_does_not_reject_document(spark):
    unpunctuated, low_quality = (
        prose(0).replace(".", ""),
        prose(1).replace(" ", "### ") + "###",
    )
    texts = [unpunctuated, *[low_quality] * 10, *map(prose, range(2, 60))]
    (votes, kept), *others = collect_by_id(
        judge_quality(documents(spark, texts)), "votes", "kept"
    )
    assert BAD in votes and kept
    assert [kept for _, kept in others] == [False] * 10 + [True] * 58


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [prose(i, 20 + i) for i in range(100)]
    assert all(collect_by_id(judge_quality(documents(spark, texts)), "kept"))


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        fit_label_model(documents(spark, []), PROSE_RULES * 2)
