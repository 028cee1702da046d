"""Audit stored records for late arrivals and integrity problems that distort the player graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lower,
    when,
)

from gamegraph.functions import games as game
from gamegraph.functions import utc
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import materialize

_DELAY_THRESHOLDS = {
    "hour": utc.HOUR,
    "day": utc.DAY,
    "week": 7 * utc.DAY,
    "30_days": 30 * utc.DAY,
}


def find_integrity_problems(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return the ``row_count`` of affected games or profiles per ``problem`` and ``name``.

    Names in games are checked for ``no_profile``, ``case_mismatch`` (a profile matches only when
    ignoring case) and ``self_play``. Stored usernames are checked for ``repeated_profile`` and
    ``no_games``.
    """
    white = game.name("white")
    black = game.name("black")
    player_name = explode(array_distinct(array(white, black))).alias("name")
    game_counts = materialize(
        games.select(player_name, (white == black).alias("loop"))
        .dropna(subset="name")
        .groupBy("name")
        .agg(count("*").alias("games"), count_if("loop").alias("loops"))
    )
    username_counts = players.dropna(subset="username").groupBy("username").count()
    username_counts = username_counts.withColumn("name", lower("username"))
    profile_names = username_counts.groupBy("name").agg(
        bool_or(col("username") == col("name")).alias("exact")
    )
    game_problems = _unpivot_problem_counts(
        game_counts.join(profile_names, "name", "left"),
        "name",
        no_profile=when(col("exact").isNull(), col("games")),
        case_mismatch=when(~col("exact"), col("games")),
        self_play=when(col("loops") > 0, col("loops")),
    )
    profile_problems = _unpivot_problem_counts(
        lookup(username_counts, game_counts, "name", "left"),
        "username",
        repeated_profile=when(col("count") > 1, col("count")),
        no_games=when(col("games").isNull(), col("count")),
    )
    return game_problems.union(profile_problems)


def arrival_delays(games: DataFrame) -> DataFrame:
    """Count ``games`` per ``month`` played that landed within an hour, a day, a week and 30 days.

    This shows how much data a streaming job would exclude at each lateness threshold.
    """
    month = utc.month_label(utc.month_number("ended_at")).alias("month")
    on_time_counts = [
        count_if(game.arrived_within(delay)).alias(f"within_{label}")
        for label, delay in _DELAY_THRESHOLDS.items()
    ]
    max_delay_hours = F.max(
        utc.micros_between("ended_at", "landed_at")
    ) / utc.to_micros(utc.HOUR)
    return (
        games.dropna(subset="ended_at")
        .groupBy(month)
        .agg(
            count("*").alias("games"),
            *on_time_counts,
            max_delay_hours.alias("longest_hours"),
        )
    )


def _unpivot_problem_counts(
    df: DataFrame, name_col: str, **row_counts: Column
) -> DataFrame:
    """Unpivot the counts to one row per name and problem, dropping null counts."""
    wide = df.select(
        col(name_col).alias("name"), *[c.alias(p) for p, c in row_counts.items()]
    )
    problems = wide.unpivot("name", list(row_counts), "problem", "row_count").dropna()
    return problems.select("problem", "name", "row_count")
