"""Crawl jobs that run on the tables in a data directory.

Jobs that write files use ``output``, which defaults to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamegraph.crawl import end_to_end, gaps, ingest, payloads, players, walk
from gamegraph.crawl.payloads import Fetches
from gamegraph.crawl.standings import standings
from gamegraph.functions.games import FLAT_GAME_FIELDS, flatten_fields
from gamegraph.operators.games import get_current_profiles
from gamegraph.plans.scratch import materialize, output_path, scratch_path
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA
from gamegraph.sources.json_lines import decode_valid_records
from gamegraph.sources.tables import load, table_path, write_table

_TOURNAMENT_LEVELS = (payloads.TOURNAMENT, payloads.ROUND, payloads.GROUP)


def crawl_to_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a full crawl and return its games with their crawl position and new profile count.

    A game appears once per path that reaches it. Games are written to ``matches.json``, profiles
    to ``players.json`` and payloads that fail to decode to ``rejects``.
    """
    games = _ingest(spark, data_dir, output, max_games=None)
    return games.select("crawl_pos", *flatten_fields(*FLAT_GAME_FIELDS), "new_profiles")


def crawl_first_games(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_games: int = ingest.DEFAULT_MAX_GAMES,
) -> DataFrame:
    """Ingest the first games of a crawl and return each with its crawl path.

    Useful for quickly sampling a large crawl. The result for a smaller limit is a prefix of the
    result for a larger one.
    """
    path_columns = "title", "listed_username", "tournament_url", "group_url"
    game_columns = flatten_fields("white.username", "black.username", "pgn")
    return _ingest(spark, data_dir, output, max_games).select(
        "crawl_pos", *path_columns, *game_columns
    )


def crawl_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append games and profiles missing from earlier crawls and return the appended records.

    The games and players tables represent the earlier crawls. New games are deduplicated across
    crawl paths, and a rerun appends nothing.
    """
    output = output or scratch_path(spark, "crawl")
    paths = f"{output}/matches.json", f"{output}/players.json"
    tables = [
        load(spark, data_dir, table) for table in ("payloads", "games", "players")
    ]
    ingest.resume(*tables, *paths)
    return ingest.read_appended_records(spark, *paths)


def crawl_to_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ingestion, reports and charts end to end and return the chart points.

    A rerun with the same ``output`` skips completed stages.
    """
    output = output or scratch_path(spark, "crawl")
    return end_to_end.crawl_to_charts(spark, table_path(data_dir, "payloads"), output)


def titled_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled players that seed the crawl.

    One row per entry on each page, so a player with two titles appears twice.
    """
    return walk.titled_players(_load_fetches(spark, data_dir, payloads.TITLED))


def player_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournaments in the first list of each player's response.

    One row per entry, whether or not the player holds a title. Other lists in the response are
    ignored.
    """
    return walk.player_tournaments(
        _load_fetches(spark, data_dir, payloads.PLAYER_TOURNAMENTS)
    )


def tournament_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tournaments into rounds and groups, including incomplete branches.

    ``games`` is the number of games in the group's response, or null without a valid response.
    """
    fetches = (
        _load_fetches(spark, data_dir, *_TOURNAMENT_LEVELS).without("games").stored()
    )
    return walk.tournament_groups(fetches, dead_ends=True)


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final standings of each tournament.

    A win scores 1 point and a draw 0.5. Self-play and games with two winners are excluded.
    """
    return standings(_load_fetches(spark, data_dir, *_TOURNAMENT_LEVELS).stored())


def decode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw profile responses into typed rows.

    One row per fetched ``name``, from its latest valid response, even if a later fetch failed.
    """
    return walk.profiles(_load_fetches(spark, data_dir, payloads.PLAYER_PROFILE))


def payload_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine fetches that fail to decode and return their failure reason and recovery status.

    ``reason`` is blank, malformed (invalid JSON) or schema (schema mismatch or unknown entity).
    ``recovered`` means another fetch of the key succeeded. The quarantine also stores the bodies.
    """
    fetches = (
        _load_fetches(spark, data_dir).without("links", "games", "profile").stored()
    )
    quarantined = write_table(
        gaps.rejects(fetches), output_path(spark, output, "rejected_fetches")
    )
    return quarantined.select("fetch_id", *payloads.KEY, "reason", "recovered")


def salvage_group_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid games that cause a group to be rejected and return its valid games.

    Only each group's latest game list is checked. List positions include invalid entries.
    """
    entries = materialize(gaps.invalid_group_entries(load(spark, data_dir, "payloads")))
    invalid_games = entries.dropna(subset="bad_field").select(
        "group_url", "list_pos", "bad_field", "entry"
    )
    write_table(invalid_games, output_path(spark, output, "rejected_games"))
    valid_games = entries.filter(col("bad_field").isNull())
    return valid_games.select(
        "group_url", "list_pos", *flatten_fields(*FLAT_GAME_FIELDS), "bad_games"
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys to fetch next: those the crawl links to that have no valid response.

    One row per entity and key, with its failure count and last attempt time.
    """
    return gaps.frontier(_load_fetches(spark, data_dir).without("profile").stored())


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness per entity, including the count of fetched but unlinked keys."""
    return gaps.coverage(_load_fetches(spark, data_dir).without("profile").stored())


def first_seen_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each username's first appearance, joined to its profile.

    Appearances are ordered by ``game_seq``, White before Black. Usernames are case-sensitive.
    """
    first_seen = players.first_appearances(load(spark, data_dir, "games"), "game_seq")
    profiles = get_current_profiles(load(spark, data_dir, "players"))
    return players.with_profiles(first_seen, profiles, "player_id", "title", "country")


def players_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in a delivery who have no existing or incoming profile.

    Only valid lines are used, and usernames are matched case-insensitively. Fetching only these
    players avoids unnecessary API calls.
    """
    existing_names = load(spark, data_dir, "players").select("username")
    incoming_names = decode_valid_records(
        load(spark, data_dir, "player_lines"), PROFILE_SCHEMA
    ).select("username")
    games = decode_valid_records(load(spark, data_dir, "game_lines"), GAME_SCHEMA)
    return players.players_to_fetch(games, existing_names.union(incoming_names))


def _load_fetches(spark: SparkSession, data_dir: str, *entities: str) -> Fetches:
    """Load fetches with hashed PGNs, for jobs that don't need the PGN text."""
    return Fetches.of(load(spark, data_dir, "payloads"), *entities, texts=False)


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, max_games: int | None
) -> DataFrame:
    output = output or scratch_path(spark, "crawl")
    paths = f"{output}/matches.json", f"{output}/players.json"
    return ingest.ingest(
        load(spark, data_dir, "payloads"), *paths, max_games, f"{output}/rejects"
    )
