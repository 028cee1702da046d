"""Shared aggregate expressions for scored games."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if


def tally(points: Column, wins_alias: str, losses_alias: str) -> list[Column]:
    """Count wins, ``draws`` and losses from one side's points, using the given aliases."""
    outcomes = (wins_alias, 1.0), ("draws", 0.5), (losses_alias, 0.0)
    return [count_if(points == value).alias(label) for label, value in outcomes]


def outcome_aggregates(points: Column) -> list[Column]:
    """Aggregate White's points into game, win and draw counts and a mean score, ignoring nulls."""
    return [
        count(points).alias("games"),
        *tally(points, "white_wins", "black_wins"),
        avg(points).alias("white_score"),
    ]


def expected_points(rating_gap: Column) -> Column:
    """Return the Elo expected score for a player rated ``rating_gap`` above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_gap / 400))
