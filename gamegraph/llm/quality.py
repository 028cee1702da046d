"""Score document quality using weak supervision, without labeled data.

Each rule is a labeling function that votes good, votes bad or abstains. Rule accuracies are
estimated from their agreement across the corpus (Dawid and Skene 1979). Documents are then filtered
on their posterior probability of being good, so no single rule acts as a hard filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from gamegraph.llm.corpus import with_derived
from gamegraph.llm.text_measures import TEXT_METRICS, compute_text_metrics

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Fitting collects one count per vote pattern, so at most 3 ** 12 rows reach the driver.
_MAX_RULES = 12
# The prior assumes that a good document passes nearly every rule and a bad one fails only some. Its
# weight is a pseudo-count of a few documents.
_PRIOR_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 4.0
_TOLERANCE, _MAX_STEPS = 1e-7, 100_000


@dataclass(frozen=True)
class QualityRule:
    """A labeling function on the metric ``measure``, or its ratio to ``per``; see `TEXT_METRICS`.

    Votes good within the ``good`` range and bad outside the wider ``tolerable`` range. Abstains in
    between, or when the denominator metric ``per`` is less than ``needs``.
    """

    measure: str
    per: str | None
    good: tuple[float, float]
    tolerable: tuple[float, float]
    needs: int = 10

    def vote(self, metrics: Column) -> Column:
        """Return `GOOD`, `BAD` or `ABSTAIN` for a struct of text metrics."""
        value = metrics[self.measure]
        if self.per:
            value = when(metrics[self.per] >= self.needs, value / metrics[self.per])
        vote = when(value.between(*self.good), GOOD).when(
            ~value.between(*self.tolerable), BAD
        )
        return vote.otherwise(ABSTAIN)


# Heuristics for prose in languages with space-delimited words.
PROSE_RULES = (
    QualityRule("n_words", None, good=(50, inf), tolerable=(MIN_WORDS, inf)),
    QualityRule("word_chars", "n_words", good=(3, 10), tolerable=(2, 14)),
    QualityRule("n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.15)),
    QualityRule("n_lettered_words", "n_words", good=(0.9, 1), tolerable=(0.7, 1)),
    QualityRule("n_plain_words", "n_words", good=(0.9, 1), tolerable=(0.75, 1)),
    QualityRule(
        "n_short_words", "n_words", good=(0.15, 0.7), tolerable=(0.08, 0.9), needs=30
    ),
    QualityRule("n_capital_words", "n_words", good=(0, 0.1), tolerable=(0, 0.4)),
    QualityRule("n_stutters", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
    QualityRule("n_repeat_words", "n_words", good=(0, 0.1), tolerable=(0, 0.3)),
    QualityRule("n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.4), needs=3),
    QualityRule("n_ended_lines", "n_lines", good=(0.7, 1), tolerable=(0.2, 1), needs=1),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given an array of rule votes."""
        log_odds = lit(log(self.good_share / (1 - self.good_share)))
        weights = _log_odds_weights(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        for i, (pos_weight, neg_weight) in enumerate(weights.T.tolist()):
            log_odds += (
                when(votes[i] == GOOD, pos_weight)
                .when(votes[i] == BAD, neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES, text_col: str = "text"
) -> LabelModel:
    """Estimate the accuracies of up to twelve rules from all rows, including duplicates.

    Fitting only needs the row count per vote pattern, computed in a single pass. With few or no
    rows, the model stays close to its prior, which rejects a document at about three bad votes.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"a label model takes 1 to {_MAX_RULES} rules, not {len(rules)}"
        )
    votes_df = with_derived(
        docs, compute_text_metrics(text_col), lambda m: {"votes": _votes(rules, m)}
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    return LabelModel(
        rules,
        *estimate_accuracies(votes, np.array([count for _, count in pattern_counts])),
    )


def judge_quality(
    docs: DataFrame,
    model: LabelModel | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the `TEXT_METRICS`, the rule ``votes``, the posterior ``quality`` and a ``kept`` flag.

    If ``model`` is omitted, one is fitted on ``docs``. ``base_failed`` flags texts that are rejected
    regardless of the votes: those with under 20 words (including null and empty texts) or with over
    30% of their words in repeated passages. The rest are kept if their quality is at least
    ``threshold``, so identical texts get the same result. The text column is never shuffled.
    """
    model = model or fit_label_model(docs, text_col=text_col)

    def build_quality_columns(metrics: Column) -> dict[str, Column]:
        num_words = metrics["n_words"]
        num_repeated = metrics["n_repeat_words"]
        return {
            **{name: metrics[name] for name in TEXT_METRICS},
            "votes": _votes(model.rules, metrics),
            "base_failed": (num_words < MIN_WORDS)
            | (100 * num_repeated > MAX_REPEATED_PERCENT * num_words),
        }

    votes_df = with_derived(docs, compute_text_metrics(text_col), build_quality_columns)
    scored_df = votes_df.withColumn("quality", model.posterior(col("votes")))
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, list[float], list[float]]:
    """Estimate `LabelModel` parameters from vote pattern counts using expectation-maximization.

    Parameters are initialized from a weak prior, which determines which latent class is "good".
    """
    pos_votes = (votes == GOOD).astype(float)
    neg_votes = (votes == BAD).astype(float)

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    good_share = _PRIOR_SHARE
    accuracies = np.outer([_PRIOR_ON_GOOD, _PRIOR_ON_BAD], np.ones(votes.shape[1]))
    for _ in range(_MAX_STEPS):
        prev_params = np.append(accuracies, good_share)
        pos_weights, neg_weights = _log_odds_weights(*accuracies)
        log_odds = (
            log(good_share / (1 - good_share))
            + pos_votes @ pos_weights
            + neg_votes @ neg_weights
        )
        good_counts = counts / (1 + np.exp(-log_odds))
        bad_counts = counts - good_counts
        good_share = smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_SHARE)
        accuracy_on_good = smoothed_rate(
            good_counts @ pos_votes,
            good_counts @ (pos_votes + neg_votes),
            _PRIOR_ON_GOOD,
        )
        accuracies = np.array(
            [
                accuracy_on_good,
                smoothed_rate(
                    bad_counts @ neg_votes,
                    bad_counts @ (pos_votes + neg_votes),
                    _PRIOR_ON_BAD,
                ),
            ]
        )
        if np.abs(np.append(accuracies, good_share) - prev_params).max() < _TOLERANCE:
            return float(good_share), *accuracies.tolist()
    raise RuntimeError(
        f"the accuracies of the rules did not settle in {_MAX_STEPS} steps"
    )


def _log_odds_weights(
    accuracy_on_good: np.ndarray, accuracy_on_bad: np.ndarray
) -> np.ndarray:
    """Return each rule's contribution to the log-odds of being good, for a good and a bad vote."""
    return np.log(
        [
            accuracy_on_good / (1 - accuracy_on_bad),
            (1 - accuracy_on_good) / accuracy_on_bad,
        ]
    )


def _votes(rules: Sequence[QualityRule], metrics: Column) -> Column:
    return array(*(rule.vote(metrics) for rule in rules))
