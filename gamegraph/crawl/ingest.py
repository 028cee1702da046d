"""Full and incremental ingestion jobs that write a crawl's games and profiles as JSON lines."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, floor, lit, lower
from pyspark.sql.types import StringType, StructType

from gamegraph.crawl import walk
from gamegraph.crawl.payloads import Fetches
from gamegraph.crawl.players import first_appearances
from gamegraph.functions.games import fingerprint, flatten_fields
from gamegraph.operators.games import distinct_player_names
from gamegraph.operators.joins import lookup
from gamegraph.operators.ranking import latest_per_key
from gamegraph.plans.progress import reporting
from gamegraph.plans.scratch import materialize
from gamegraph.plans.shaping import run_concurrently
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA
from gamegraph.sources import files
from gamegraph.sources.json_lines import decode_lines, read_lines, write_records
from gamegraph.sources.tables import count_committed_tasks, write_table

log = logging.getLogger(__name__)

DEFAULT_MAX_GAMES = 100

# Appended profiles also store the name used to fetch them, because accounts can be renamed.
_APPENDED_PROFILE = StructType(list(PROFILE_SCHEMA)).add("name", StringType())


def ingest(
    payloads: DataFrame,
    games_path: str,
    profiles_path: str,
    max_games: int | None = DEFAULT_MAX_GAMES,
    rejects_path: str | None = None,
) -> DataFrame:
    """Overwrite the game and profile files using the first ``max_games`` games of a crawl.

    Games are written in crawl order, once per path that reaches them. A profile is written at the
    first appearance of each case variant of its username. All payloads that fail to decode,
    reachable or not, are counted in the log and quarantined to ``rejects_path`` if it is set.
    Progress is logged as game partitions are committed. Returns the written games with their
    ``crawl_pos``, crawl path and ``new_profiles`` count.
    """
    fetches = Fetches.of(payloads).stored()
    visits = walk.group_visits(fetches, max_games)
    games = walk.visited_games(fetches, visits)
    log.info("the crawl reaches %s games", visits.total)

    def write_profiles() -> DataFrame:
        first_seen = materialize(_first_seen_profiles(fetches, visits))
        sorted_profiles = first_seen.orderBy("crawl_pos", col("side") != "white")
        written_count = write_records(
            sorted_profiles, PROFILE_SCHEMA, profiles_path, "overwrite"
        )
        log.info("wrote %s first-seen profiles to %s", written_count, profiles_path)
        return first_seen

    write_games = partial(_write_games, games, visits, games_path)
    write_jobs = (
        write_profiles,
        write_games,
        partial(_quarantine_failures, fetches, rejects_path),
    )
    profiles, *_ = run_concurrently(payloads.sparkSession, write_jobs)
    profile_counts = profiles.groupBy("crawl_pos").agg(
        count("*").cast("int").alias("new_profiles")
    )
    return games.join(profile_counts, "crawl_pos", "left").fillna(0, "new_profiles")


def resume(
    payloads: DataFrame,
    existing_games: DataFrame,
    existing_profiles: DataFrame,
    games_path: str,
    profiles_path: str,
) -> None:
    """Append a crawl's new games, deduplicated, and the missing profiles of their players.

    Both writes are idempotent: they derive the expected records from the inputs alone, then exclude
    those already in the output. After an interruption, a rerun writes only the missing records.
    """
    spark = payloads.sparkSession
    fetches = Fetches.of(payloads).stored()
    reachable_games = walk.reachable_games(fetches).withColumn("game", fingerprint())
    new_games = materialize(
        _exclude_known_games(
            latest_per_key(reachable_games, ["game"], "eco"), existing_games
        )
    )

    missing = _exclude_known_games(
        new_games, _read_appended(spark, games_path, GAME_SCHEMA)
    )
    log.info(
        "appended %s games", write_records(missing, GAME_SCHEMA, games_path, "append")
    )

    appended_profiles = _read_appended(spark, profiles_path, _APPENDED_PROFILE)
    name = lower("username").alias("name")
    known_names = (
        existing_profiles.select(name)
        .union(appended_profiles.select(coalesce("name", name)))
        .distinct()
    )
    new_names = distinct_player_names(new_games).join(known_names, "name", "left_anti")
    missing = walk.profiles(fetches).join(new_names, "name", "left_semi")
    appended_count = write_records(missing, _APPENDED_PROFILE, profiles_path, "append")
    log.info("appended %s profiles", appended_count)


def read_appended_records(
    spark: SparkSession, games_path: str, profiles_path: str
) -> DataFrame:
    """Return one row per record appended by `resume`, with ``kind`` set to game or profile."""
    games = _read_appended(spark, games_path, GAME_SCHEMA).select(
        lit("game").alias("kind"),
        *flatten_fields("white.username", "black.username", "pgn"),
    )
    profiles = _read_appended(spark, profiles_path, _APPENDED_PROFILE).select(
        lit("profile").alias("kind"), "name", "player_id"
    )
    return games.unionByName(profiles, allowMissingColumns=True)


def _write_games(games: DataFrame, visits: walk.Visits, path: str) -> None:
    """Write games in crawl order. Positions span 1..total, so range bounds need no sampling."""
    rows_per_partition = visits.total // visits.tasks + 1
    partition_id = floor((col("crawl_pos") - 1) / rows_per_partition).cast("int")
    sorted_games = games.repartitionById(
        visits.tasks, partition_id
    ).sortWithinPartitions("crawl_pos")

    def log_progress() -> None:
        processed_count = min(
            rows_per_partition * count_committed_tasks(games.sparkSession, path),
            visits.total,
        )
        log.info("handled %s of %s games so far", processed_count, visits.total)

    with reporting(log_progress):
        written_count = write_records(sorted_games, GAME_SCHEMA, path, "overwrite")
    log.info("handled %s games, now in %s", written_count, path)


def _quarantine_failures(fetches: Fetches, rejects_path: str | None) -> None:
    failures = fetches.failures()
    if rejects_path:
        failures = write_table(failures, rejects_path)
    log.info("skipping %s payloads that don't decode", failures.count())


def _first_seen_profiles(fetches: Fetches, visits: walk.Visits) -> DataFrame:
    """Return first-seen profiles, skipping repeat group visits as they can't add new usernames."""
    first_seen = first_appearances(
        walk.first_visited_games(fetches, visits), "crawl_pos"
    )
    with_join_key = first_seen.select(
        "crawl_pos", "side", lower("username").alias("name")
    )
    return lookup(with_join_key, walk.profiles(fetches), "name")


def _exclude_known_games(games: DataFrame, known_games: DataFrame) -> DataFrame:
    return games.join(
        known_games.select(fingerprint().alias("game")).distinct(), "game", "left_anti"
    )


def _read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return decode_lines(read_lines(spark, path), schema)
