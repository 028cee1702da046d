"""Common views of the games and players tables, shared across analyses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    inline_outer,
    lit,
    lower,
    struct,
)

from gamegraph.functions import games as game
from gamegraph.functions.text import last_segment
from gamegraph.operators.ranking import latest_per_key, top_per_group


def appearances(
    games: DataFrame, *shared_cols: Column | str, **side_cols: Callable[[str], Column]
) -> DataFrame:
    """Explode each game into one row per ``side``, with ``username``, ``name`` and ``result``.

    ``shared_cols`` are repeated on both rows. Each function in ``side_cols`` builds an additional
    column from the name of the side.
    """
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}.username").alias("username"),
            game.result(side).alias("result"),
            *[
                build_col(side).alias(col_name)
                for col_name, build_col in side_cols.items()
            ],
        )
        for side in game.SIDES
    ]
    nested_df = games.select(*shared_cols, array(*side_structs).alias("_sides"))
    # inline_outer stops Spark from evaluating both structs again to check for an empty array.
    exploded_df = nested_df.select(*nested_df.columns[:-1], inline_outer("_sides"))
    return exploded_df.withColumn("name", lower("username"))


def distinct_player_names(games: DataFrame) -> DataFrame:
    """Return each distinct non-null player ``name`` in the games."""
    names = games.select(explode(array(*map(game.name, game.SIDES))).alias("name"))
    return names.dropna().distinct()


def drop_duplicate_games(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate games, returning ``game_seq`` and the given columns of each first occurrence."""
    projected_df = games.select(game.fingerprint().alias("_game"), "game_seq", *columns)
    return top_per_group(projected_df, ["_game"], ["game_seq"], 1).drop(
        "_game", "place"
    )


def get_scored_games(
    games: DataFrame, *columns: Column | str, once: bool = False
) -> DataFrame:
    """Select ``white_name``, ``black_name``, ``white_points`` and ``columns`` from scored games.

    If ``once`` is set, keep only the first occurrence of each game and include its ``game_seq``.
    """
    outcome_cols = (
        game.name("white").alias("white_name"),
        game.name("black").alias("black_name"),
        game.white_points().alias("white_points"),
    )
    scored_games = games.filter(game.is_scored())
    return (
        drop_duplicate_games(scored_games, *outcome_cols, *columns)
        if once
        else scored_games.select(*outcome_cols, *columns)
    )


def to_player_perspectives(
    scored_games: DataFrame, *shared_cols: Column | str
) -> DataFrame:
    """Explode `get_scored_games` rows into one per side, with ``name``, ``opponent``, ``points``."""

    def build_perspective(side: str, opponent_side: str, points: Column) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{side}_name").alias("name"),
            col(f"{opponent_side}_name").alias("opponent"),
            points.alias("points"),
        )

    points = col("white_points")
    perspectives = array(
        build_perspective("white", "black", points),
        build_perspective("black", "white", 1 - points),
    )
    return scored_games.select(*shared_cols, inline(perspectives))


def get_current_profiles(players: DataFrame) -> DataFrame:
    """Return each stored username's latest profile, keyed by ``name``, with ``country_code``."""
    latest_df = latest_per_key(
        players.dropna(subset="username"), ["username"], "profile_seq"
    )
    profiles = latest_df.withColumnRenamed("username", "name")
    return profiles.withColumn("country_code", last_segment("country"))
