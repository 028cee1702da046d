"""Small synthetic corpora and helpers for testing the training-data operators."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading and trailing  ",
    "tabs\tand\r\nbreaks\n\nand   runs",
    "no\xa0 break  em　 wide\x85 next  line \x1c \x1f ",
    "nul\0byte \0 alone",
    "İstanbul ΟΔΟΣ STRAẞE é ́x ǅ",
    "it's they'RE we 'll 'd",
    "😀 astral 𝔘𝔫𝔦 ﻿mark ▁low▁",
    "漢字だけの文で空白がない" * 20,
    "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|>",
    "12345 3.14 1e-9",
    "a" * 3000,
    "ab " * 1000,
]


def prose(seed, words=80, per_line=16):
    """Generate sentences of random pseudo-words. Texts with different seeds share no passages."""
    rng = random.Random(seed)

    def make_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "a"])
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in syllables
        )

    word_counts = [
        min(per_line, words - offset) for offset in range(0, words, per_line)
    ]
    return "\n".join(
        " ".join(make_word() for _ in range(n)).capitalize() + "." for n in word_counts
    )


def documents(spark, texts, partitions=3):
    """Build a repartitioned DataFrame from (doc_id, text) pairs or texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )


def collect_by_id(df, *columns):
    """Collect column values (tuples for multiple columns), ordered by doc_id with nulls last."""
    rows = df.select("doc_id", *columns).collect()
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, repr(row)))
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
