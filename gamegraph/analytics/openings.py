"""Opening statistics: scores, player repertoires, monthly trends and the opening tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from gamegraph.analytics.lines import joined_moves, expand_lines
from gamegraph.analytics.outcomes import outcome_aggregates
from gamegraph.functions import games as game
from gamegraph.functions import utc
from gamegraph.functions.text import opening_family
from gamegraph.operators.games import (
    appearances,
    to_player_perspectives,
    drop_duplicate_games,
    get_scored_games,
)
from gamegraph.operators.ranking import top_per_group
from gamegraph.plans.scratch import materialize


def scores(games: DataFrame) -> DataFrame:
    """Aggregate White's results and count distinct ``players`` per opening ``family``."""
    scored_games = get_scored_games(games, opening_family().alias("family"))
    white_points = when(col("side") == "white", col("points"))
    return (
        to_player_perspectives(scored_games, "family")
        .groupBy("family")
        .agg(*outcome_aggregates(white_points), count_distinct("name").alias("players"))
    )


def monthly_trends(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's most played families, with their current and previous-month share."""
    counts = materialize(
        games.groupBy(
            utc.month_number("ended_at").alias("month"),
            opening_family().alias("family"),
        )
        .agg(count("*").alias("games"))
        .filter("month IS NOT NULL AND family != ''")
    )
    totals = counts.groupBy("month").agg(F.sum("games").alias("total"))
    next_month = (col("month") + 1).alias("month")
    previous_totals = totals.select(next_month, col("total").alias("total_before"))
    previous_counts = counts.select(
        next_month, "family", col("games").alias("games_before")
    )
    return (
        top_per_group(counts, ["month"], [desc("games"), "family"], top_n)
        .join(totals, "month")
        .join(previous_totals, "month", "left")
        .join(previous_counts, ["month", "family"], "left")
        .select(
            utc.month_label(col("month")).alias("month"),
            "place",
            "family",
            "games",
            (col("games") / col("total")).alias("share"),
            (coalesce("games_before", lit(0)) / col("total_before")).alias(
                "previous_share"
            ),
        )
    )


def repertoires(games: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each player's most played families per ``side``, with ``share`` and ``wins``."""
    group_keys = ["name", "side"]
    counts = materialize(
        appearances(games, opening_family().alias("family"))
        .filter("name IS NOT NULL AND family != ''")
        .groupBy(*group_keys, "family")
        .agg(
            count("*").alias("games"), count_if(col("result") == game.WIN).alias("wins")
        )
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("games").alias("total"))
    share = (col("games") / col("total")).alias("share")
    top_families = top_per_group(counts, group_keys, [desc("games"), "family"], top_n)
    columns = *group_keys, "place", "family", "games", share, "wins"
    return top_families.join(totals, group_keys).select(*columns)


def build_opening_tree(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Return every opening ``line``, at any ``depth``, with at least ``min_games`` distinct games."""
    distinct_games = drop_duplicate_games(
        games, joined_moves(), *[game.won(side).alias(side) for side in game.SIDES]
    )
    win_counts = [count_if(side).alias(f"{side}_wins") for side in game.SIDES]

    def aggregate_frequent_lines(prefixes: DataFrame) -> DataFrame:
        lines = prefixes.groupBy("line", "depth").agg(
            count("*").alias("games"), *win_counts
        )
        return lines.filter(col("games") >= min_games).withColumn("follow", lit(True))

    depth_ranges = expand_lines(
        distinct_games.drop("game_seq"), aggregate_frequent_lines
    )
    return reduce(DataFrame.union, [depth_range.lines for depth_range in depth_ranges])
