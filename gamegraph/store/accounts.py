"""Attribute games to accounts by resolving their players' usernames to player IDs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    when,
)

from gamegraph.functions import games as game
from gamegraph.operators.games import appearances
from gamegraph.operators.sliced import SlicedWindow


def get_name_sightings(*tables: DataFrame) -> DataFrame:
    """Return each ``name`` and ``player_id`` pair in these tables, with its ``fetched_at``."""
    columns = lower("username").alias("name"), "fetched_at", "player_id"
    return reduce(
        DataFrame.union, [table.select(*columns) for table in tables]
    ).dropna()


def resolve_name_owners(sightings: DataFrame) -> DataFrame:
    """Keep the highest ``player_id`` per name and timestamp from `get_name_sightings`."""
    return sightings.groupBy("name", "fetched_at").agg(
        F.max("player_id").alias("player_id")
    )


def attribute_games_to_accounts(games: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return both sides' name, result and ``player_id`` for each (``source``, ``game_seq``).

    This is an as-of join: each side maps to the account last seen under its name when the game
    ended, falling back to the first account ever seen under it. ``player_id`` is null if there is
    no end time or no sighting. Sightings and games are unioned into one timeline per name, so no
    game is paired with more than one sighting.
    """
    owners = resolve_name_owners(sightings).withColumnRenamed("fetched_at", "moment")
    # A null timestamp sorts a name's first owner before all of its games.
    first_owners = owners.groupBy("name").agg(
        min_by("player_id", "moment").alias("player_id")
    )
    sides = appearances(games, "source", "game_seq", col("ended_at").alias("moment"))
    events = sides.drop("username")
    for owner_events in owners, first_owners:
        events = events.unionByName(owner_events, allowMissingColumns=True)

    # Sightings have a null side, so they sort before games with the same timestamp.
    window = SlicedWindow(["timeline"], ["moment", "side", "source", "game_seq"])
    events = events.withColumn("timeline", coalesce("name", lit("")))
    resolved = window.fill_forward(events, "player_id").dropna(subset="side")
    is_resolvable = col("name").isNotNull() & col("moment").isNotNull()
    resolved = resolved.withColumn("player_id", when(is_resolvable, col("player_id")))
    side_columns = [
        F.max(when(col("side") == side, col(field))).alias(f"{side}_{field}")
        for side in game.SIDES
        for field in ("player_id", "name", "result")
    ]
    return resolved.groupBy("source", "game_seq").agg(*side_columns)


def aggregate_account_stats(
    attributed_games: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Count games, wins and losses per account across its ``names``, and add its ``current_name``.

    Sides left unresolved by `attribute_games_to_accounts` form one row with a null ``player_id``.
    """
    side_structs = [
        struct(
            lit(side).alias("side"),
            *(col(f"{side}_{field}").alias(field) for field in ("player_id", "name")),
            col(f"{side}_result").eqNullSafe(game.WIN).alias("won"),
            col(f"{opponent}_result").eqNullSafe(game.WIN).alias("beaten"),
        )
        for side, opponent in (game.SIDES, game.SIDES[::-1])
    ]
    sides = attributed_games.select(inline(array(*side_structs)))
    stats = sides.groupBy("player_id").agg(
        count_distinct("name").alias("names"),
        *(count_if(col("side") == side).alias(f"{side}_games") for side in game.SIDES),
        count_if("won").alias("wins"),
        count_if(col("beaten") & ~col("won")).alias("losses"),
    )
    latest_name = F.min(struct(-unix_micros("fetched_at"), "name"))["name"]
    current_names = sightings.groupBy("player_id").agg(
        latest_name.alias("current_name")
    )
    return current_names.join(stats, "player_id", "right")
