"""Batch jobs that maintain the stored tables, using the tables in a data directory as input.

Jobs write to ``output``, or to a scratch directory if it is omitted. The data directory itself is
never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gamegraph.functions import records
from gamegraph.functions.games import FLAT_GAME_FIELDS, flatten_fields
from gamegraph.plans.scratch import output_path, scratch_path
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA, PROFILE_FIELDS
from gamegraph.sources import json_lines
from gamegraph.sources.tables import load, load_all_games, table_path, write_table
from gamegraph.store import accounts, audit, delivery, games, merging, profiles


def read_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered game lines into flat rows, with nulls for malformed values.

    Blank lines are skipped. A line that is not a single JSON object produces a row of nulls.
    """
    parsed = json_lines.read_games(spark, table_path(data_dir, "game_lines"))
    return parsed.select("line_no", *flatten_fields(*FLAT_GAME_FIELDS))


def read_player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered profile lines into typed rows, with nulls for malformed values.

    Blank lines are skipped. ``joined`` is parsed as epoch seconds.
    """
    parsed = json_lines.read_profiles(spark, table_path(data_dir, "player_lines"))
    return parsed.select("line_no", *PROFILE_FIELDS)


def validate_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a delivery's valid lines to typed tables and return quarantined lines with reasons.

    A line is valid if every required field in its schema is present with the correct JSON type.
    Only ``eco`` and ``title`` are optional.
    """
    lines = load(spark, data_dir, "game_lines"), load(spark, data_dir, "player_lines")
    quarantine = delivery.validate(*lines, output or scratch_path(spark, "delivery"))
    return quarantine.select("source", "line_no", "reason", "bad_field")


def export_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export games and players as JSON Lines for the report job and return the exported lines.

    Rows missing a required field are skipped, and their count is logged.
    """
    output = output or scratch_path(spark, "export")
    exports = []
    for table, seq_col, schema in (
        ("games", "game_seq", GAME_SCHEMA),
        ("players", "profile_seq", PROFILE_SCHEMA),
    ):
        df = load(spark, data_dir, table)
        delivery.export(df, schema, f"{output}/{table}")
        complete = df.filter(records.is_complete(schema))
        exports.append(complete.select(lit(table), seq_col, records.json_line(schema)))
    return DataFrame.union(*exports).toDF("source", "seq", "json_line")


def dedup_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated games and return them with their occurrence counts and arrival times.

    Duplicates occur when a crawl reaches the same game through several players.
    """
    deduplicated = games.deduplicate(load(spark, data_dir, "games"))
    stored = write_table(deduplicated, output_path(spark, output, "distinct_games"))
    arrival_columns = "copies", "first_landed_at", "last_landed_at"
    return stored.select(
        "game_seq", "white_username", "black_username", "eco", *arrival_columns
    )


def merge_new_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered games into the stored games and return the action taken for each row.

    New games are inserted with a null ``game_seq``. Matched games have their opening updated.
    """
    stored = load(spark, data_dir, "games")
    lines = load(spark, data_dir, "game_lines")
    merged = merging.merge_games(stored, lines, output or scratch_path(spark, "merged"))
    usernames = flatten_fields("white.username", "black.username")
    return merged.select("game_seq", "line_no", *usernames, "eco", "action")


def upsert_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered profiles into a table with one current row per account.

    The merge key is ``player_id``. An update overwrites all fields, so it can clear a title.
    """
    stored = load(spark, data_dir, "players")
    lines = load(spark, data_dir, "player_lines")
    return merging.upsert_profiles(
        stored, lines, output or scratch_path(spark, "upserted")
    )


def profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's username, title, status and country.

    The current version has a null ``valid_to``. Reverting to earlier values creates a new version.
    """
    versions = profiles.history(load(spark, data_dir, "profile_updates"))
    return write_table(versions, output_path(spark, output, "history"))


def username_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership history of usernames transferred between accounts."""
    updates = load(spark, data_dir, "profile_updates")
    return profiles.find_username_transfers(load(spark, data_dir, "players"), updates)


def games_by_account(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accounts for both sides of every game and return per-account statistics.

    Each side is attributed to the known owner of its username as of the game's end, so statistics
    follow an account across renames and successive owners of a name are counted separately. Both
    site and league games are counted, including duplicates.
    """
    tables = "players", "profile_updates", "name_sightings"
    sightings = accounts.get_name_sightings(
        *(load(spark, data_dir, table) for table in tables)
    )
    attributed = accounts.attribute_games_to_accounts(
        load_all_games(spark, data_dir), sightings
    )
    stored = write_table(attributed, output_path(spark, output, "game_accounts"))
    return accounts.aggregate_account_stats(stored, sightings)


def profiles_at_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with its players' last known title and status as of the game's end.

    Later fetches never affect a game's row, so models can train on the result without leakage.
    """
    updates = load(spark, data_dir, "profile_updates")
    return profiles.join_profiles_as_of_game_end(
        load(spark, data_dir, "games"), updates
    )


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose records cause dropped games, duplicated games or self-loops in the graph.

    This explains count differences between reports that join games to profiles and those that don't.
    """
    players = load(spark, data_dir, "players")
    return audit.find_integrity_problems(load(spark, data_dir, "games"), players)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between game end and arrival for each month's games."""
    return audit.arrival_delays(load(spark, data_dir, "games"))
