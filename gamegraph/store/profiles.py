"""Maintain current account profiles, their change history, and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gamegraph.functions import games as game
from gamegraph.operators.games import appearances
from gamegraph.operators.ranking import latest_per_key
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.schemas import PROFILE_COLUMNS, PROFILE_FIELDS
from gamegraph.store.accounts import resolve_name_owners, get_name_sightings

CURRENT_SCHEMA = f"{PROFILE_COLUMNS}, action string"
TRACKED_FIELDS = ("username", "title", "status", "country")


def get_latest_account_profiles(players: DataFrame) -> DataFrame:
    """Return the latest profile for each ``player_id`` in the players table."""
    return latest_per_key(
        players.dropna(subset="player_id"), ["player_id"], "profile_seq"
    )


def upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the last incoming profile for each account, returning one row per account.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    profile = struct(*PROFILE_FIELDS)
    source = latest_per_key(incoming, ["player_id"], "line_no")
    joined = current.select("player_id", profile.alias("old")).join(
        source.select("player_id", profile.alias("new")), "player_id", "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(coalesce(new, old).alias("profile"), action.alias("action"))
    return merged.select("profile.*", "action")


def history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's username, title, status and country.

    Fetches are ordered by ``fetched_at`` regardless of arrival time; on a tie, the last to arrive
    is kept. A version is valid from its first fetch until the first fetch of the next version.
    """
    account_updates = updates.dropna(subset="player_id").select(
        "player_id",
        "fetched_at",
        "update_seq",
        struct(*TRACKED_FIELDS).alias("tracked"),
    )
    fetches = latest_per_key(account_updates, ["player_id", "fetched_at"], "update_seq")
    window = SlicedWindow(["player_id"], ["fetched_at"])
    return window.runs(fetches, "tracked").select(
        "player_id",
        col("run").cast("int").alias("version"),
        "tracked.*",
        col("start.fetched_at").alias("valid_from"),
        col("next_start.fetched_at").alias("valid_to"),
        col("length").alias("fetches"),
    )


def find_username_transfers(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each successive ``holder`` of every ``name`` transferred between accounts.

    Games identify players by username, so statistics for such a name mix several people. Ownership
    lasts from an account's first fetch under the name, in either table, until the next owner's
    first fetch. If accounts are fetched at the same timestamp, the highest id is kept.
    """
    fetches = resolve_name_owners(get_name_sightings(players, updates))
    ownership_periods = SlicedWindow(["name"], ["fetched_at"]).runs(
        fetches, "player_id"
    )
    return ownership_periods.filter("run > 1 OR next_start IS NOT NULL").select(
        "name",
        col("run").cast("int").alias("holder"),
        "player_id",
        col("start.fetched_at").alias("held_from"),
        col("next_start.fetched_at").alias("held_to"),
    )


def join_profiles_as_of_game_end(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Return both players' latest ``update_seq``, title and status as of each game's end.

    This as-of join unions updates and game ends into one timeline per name and forward-fills the
    latest update, so each side of a game matches at most one update.
    """
    fields = "update_seq", "title", "status"
    update_events = updates.dropna(subset="username").select(
        col("username").alias("name"),
        col("fetched_at").alias("moment"),
        col("update_seq").alias("seq"),
        struct(*fields).alias("known"),
    )
    # A side with a null name or end time sorts before all updates, so it matches no profile.
    game_events = appearances(games, "game_seq", "ended_at").select(
        coalesce("name", lit("")).alias("name"),
        when(col("name").isNotNull(), col("ended_at")).alias("moment"),
        col("game_seq").alias("seq"),
        "side",
    )
    # Updates have a null side, so they sort before games that end at the same timestamp.
    window = SlicedWindow(["name"], ["moment", "side", "seq"])
    events = game_events.unionByName(update_events.distinct(), allowMissingColumns=True)
    enriched_sides = window.fill_forward(events, "known").dropna(subset="side")
    profile_columns = [
        F.max(when(col("side") == side, col(f"known.{field}"))).alias(
            f"{side[0]}_{field}"
        )
        for side in game.SIDES
        for field in fields
    ]
    return enriched_sides.groupBy(col("seq").alias("game_seq")).agg(*profile_columns)
