"""Streaming ingestion of games and players with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline_outer, struct, when
from pyspark.sql.streaming import StreamingQuery

from gamegraph.crawl.payloads import GROUP, decode
from gamegraph.crawl.players import with_profiles
from gamegraph.functions.games import IDENTITY_FIELDS, fingerprint, flatten_fields
from gamegraph.graph.model import build_edges
from gamegraph.operators.games import appearances, get_current_profiles
from gamegraph.plans.scratch import materialize
from gamegraph.schemas import GAME_SCHEMA
from gamegraph.sources.json_lines import (
    REJECTED_SCHEMA,
    filter_accepted,
    validate_lines,
    filter_rejected,
)
from gamegraph.sources.versioned import VersionedTable
from gamegraph.streaming.dedup import deduplicate_stream, emit_new_keys
from gamegraph.streaming.target import Target


def landed_games(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of valid games written by `land_games`."""
    schema = (
        "line_no bigint, src string, w_result string, dst string, b_result string,"
        " eco string, pgn string, landed_at timestamp"
    )
    return VersionedTable(spark, f"{output}/games", schema)


def rejected_lines(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of lines quarantined by `land_games`."""
    return VersionedTable(spark, f"{output}/quarantine", REJECTED_SCHEMA)


def land_games(game_lines: DataFrame, target: Target) -> StreamingQuery:
    """Append valid game lines as graph edges and quarantine all other lines."""
    games_table = landed_games(game_lines.sparkSession, target.output)
    quarantine_table = rejected_lines(game_lines.sparkSession, target.output)

    def write_batch(batch: DataFrame, label: str) -> None:
        games_table.append(
            build_edges(filter_accepted(batch)).drop("final_result"), label
        )
        quarantine_table.append(filter_rejected(batch, GAME_SCHEMA), label)

    return target.start(
        validate_lines(game_lines, GAME_SCHEMA), write_batch, unit="game lines"
    )


def seen_players(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of usernames written by `announce_players`."""
    schema = "username string, player_id bigint, title string, joined timestamp"
    return VersionedTable(spark, f"{output}/players", schema)


def announce_players(
    games: DataFrame, players: DataFrame, target: Target
) -> StreamingQuery:
    """Append each case-sensitive username with its profile, in the batch where it first appears."""
    players_table = seen_players(games.sparkSession, target.output)
    fields = "player_id", "title", "joined"
    profiles = materialize(get_current_profiles(players).select("name", *fields))

    def write_batch(batch: DataFrame, label: str) -> None:
        players_table.append(with_profiles(batch, profiles, *fields), label)

    usernames = emit_new_keys(appearances(games).dropna(subset="username"), "username")
    return target.start(usernames, write_batch, mode="update", unit="new usernames")


def group_games(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of deduplicated games written by `unpack_groups`."""
    schema = ", ".join(f"{path.replace('.', '_')} string" for path in IDENTITY_FIELDS)
    return VersionedTable(spark, f"{output}/games", schema)


def rejected_groups(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of group fetches quarantined by `unpack_groups`."""
    schema = "fetch_id bigint, entity_key string, body string, reason string"
    return VersionedTable(spark, f"{output}/quarantine", schema)


def unpack_groups(payloads: DataFrame, target: Target) -> StreamingQuery:
    """Append the games in group responses, deduplicating across repeated fetches."""
    games_table = group_games(payloads.sparkSession, target.output)
    quarantine_table = rejected_groups(payloads.sparkSession, target.output)

    # Keep a failed fetch in the stream as one row with no game, so each body is parsed only once.
    is_failed = col("reason").isNotNull()
    failure = when(is_failed, struct("fetch_id", "entity_key", "body", "reason")).alias(
        "failure"
    )
    groups = decode(payloads.filter(col("entity") == GROUP), [GROUP]).select(
        failure, "games"
    )
    dedup_key = coalesce(
        col("failure.fetch_id").cast("string").cast("binary"), fingerprint()
    )
    entries = groups.select("failure", inline_outer("games")).withColumn(
        "identity", dedup_key
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        games_table.append(
            batch.dropna(subset="pgn").select(*flatten_fields(*IDENTITY_FIELDS)), label
        )
        quarantine_table.append(
            batch.dropna(subset="failure").select("failure.*"), label
        )

    return target.start(
        deduplicate_stream(entries, "identity"), write_batch, unit="new entries"
    )
