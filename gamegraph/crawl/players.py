"""Find each player's first appearance and the profiles that still need to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lower,
    when,
)

from gamegraph.functions import games as game
from gamegraph.operators.games import appearances
from gamegraph.operators.joins import lookup


def first_appearances(games: DataFrame, order_col: str) -> DataFrame:
    """Return the ``order_col`` and ``side`` of the first game per case-sensitive ``username``."""
    first_seen = F.min(order_col)
    first_as_white = F.min(when(col("side") == "white", col(order_col)))
    side = when(first_seen == first_as_white, "white").otherwise("black")
    player_appearances = appearances(games, order_col).dropna(subset="username")
    return player_appearances.groupBy("username").agg(
        first_seen.alias(order_col), side.alias("side")
    )


def with_profiles(usernames: DataFrame, profiles: DataFrame, *fields: str) -> DataFrame:
    """Left join profile fields, matching the lowercased ``username`` to the profile's ``name``."""
    with_join_key = usernames.withColumn("name", lower("username"))
    return lookup(with_join_key, profiles.select("name", *fields), "name", "left").drop(
        "name"
    )


def players_to_fetch(incoming_games: DataFrame, known_profiles: DataFrame) -> DataFrame:
    """Return incoming players with no profile, with their ``lines`` count and ``first_line_no``."""
    player_names = array_distinct(array(*map(game.name, game.SIDES)))
    player_stats = (
        incoming_games.select("line_no", explode(player_names).alias("name"))
        .groupBy("name")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )
    known_names = known_profiles.select(lower("username").alias("name")).distinct()
    return player_stats.join(known_names, "name", "left_anti")
