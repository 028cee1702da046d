"""Tests for line template mining and recurring line removal."""

from collections import Counter

from gamegraph.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose

TREE = TemplateTree(min_docs=3)
NAMES = ["ana", "bo", "cy", "dee"]


def test_replaces_numbers_emails_urls_and_variable_tokens_with_wildcards(spark):
    def make_lines(i, name):
        return [
            f"Page {i} of {40 + i}",
            f"Write to {name}@example.com or see https://example.com/{name}",
            f"Posted by {name} in the section on {name}ology with no replies",
            f"Signed by {name} {name}son",
            f"{i} {i * 7}",
            "-----",
            "",
            "Only twice" if i < 2 else "Just here" + "!" * i,
        ]

    docs_df = documents(
        spark, ["\n".join(make_lines(*args)) for args in enumerate(NAMES)]
    )
    recurring_lines = find_recurring_lines(docs_df, TREE).collect()
    assert Counter(
        (row.line_no, row.template, row.n_docs) for row in recurring_lines
    ) == {
        (0, "Page <*> of <*>", 4): 4,
        (1, "Write to <*> or see <*>", 4): 4,
        (2, "Posted by <*> in the section on <*> with no replies", 4): 4,
        (5, "-----", 4): 4,
    }
    assert {row.doc for row in recurring_lines if row.is_first} == {0}


def test_finds_templates_in_leaf_with_many_unrelated_lines(spark):
    def make_words(seed, count):
        return " ".join(
            f"{word}{chr(97 + i)}" for i, word in enumerate(prose(seed, count).split())
        )

    unrelated = [f"In the {make_words(seed, 8)}" for seed in range(600)]
    mails = [f"In the inbox of {name} there is no new mail" for name in NAMES]
    carts = [f"In the cart we have saved one item for {name}" for name in NAMES]
    cleaned_df = drop_recurring_lines(
        documents(spark, [*mails, *carts, *unrelated]), TREE, False
    )
    assert collect_by_id(cleaned_df, "text") == [""] * 8 + unrelated


def test_preserves_first_document_and_non_recurring_lines(spark):
    def make_page(i):
        return f"Accept  all cookies\r\n\n{prose(i, 30)}\r\nAccept all cookies\n"

    texts = [*map(make_page, range(4)), *EDGE_CASE_TEXTS, prose(9, 100_000)]
    actual = collect_by_id(
        drop_recurring_lines(documents(spark, texts), TREE), "text", "dropped_lines"
    )
    assert actual[1:4] == [(f"\n{prose(i, 30)}\r\n", [0, 4]) for i in (1, 2, 3)]
    assert actual[:1] + actual[4:] == [(text, []) for text in texts[:1] + texts[4:]]


def test_document_frequency_counts_duplicate_lines_and_rows_once(spark):
    menu_rows = [
        (1, "menu\nmenu\nfooter"),
        (1, "menu\nmenu\nfooter"),
        (2, "menu\nfooter"),
    ]
    rows = [*menu_rows, (3, "footer\na"), (3, "footer\na"), (None, "b\nfooter")]
    cleaned_df = drop_recurring_lines(documents(spark, rows), TREE)
    assert collect_by_id(cleaned_df, "text") == ["menu\nmenu\nfooter"] * 2 + [
        "menu",
        "a",
        "a",
        "b",
    ]


def test_drops_frequent_lines_and_keeps_unique_lines_in_sample(spark, sample_texts):
    def count_docs_per_line(texts):
        return Counter(
            line for text in texts for line in set(text.split("\n")) if line.strip()
        )

    before = count_docs_per_line(sample_texts)
    after = count_docs_per_line(
        collect_by_id(drop_recurring_lines(documents(spark, sample_texts)), "text")
    )
    frequent_lines = [line for line in before if before[line] >= 10]
    removed_lines = before - after
    assert frequent_lines and all(after[line] <= 1 for line in frequent_lines)
    assert sum(before[line] == 1 for line in removed_lines) <= 0.01 * len(before)
