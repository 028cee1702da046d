"""Run the streaming jobs over all data currently available in a data directory.

Each job writes its tables and checkpoint to ``output``, or to a scratch directory if it is omitted,
and returns its main table. Rerunning with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamegraph.plans.scratch import scratch_path
from gamegraph.sources.tables import table_path
from gamegraph.streaming import jobs
from gamegraph.streaming.target import Target


def stream_land_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and validate incoming game lines, and ingest each exactly once.

    Valid games are written as graph edges. All other lines are quarantined.
    """
    return _run_available_now(jobs.LAND_GAMES, spark, data_dir, output)


def stream_first_seen_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each username once, with its profile, when it first appears in a game.

    Usernames are case-sensitive, and their state never expires. The players table is read once,
    at startup.
    """
    return _run_available_now(jobs.FIRST_SEEN, spark, data_dir, output)


def stream_group_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and deduplicate the games in incoming group responses.

    Groups are refetched as games are added, so superseded responses are included too.
    """
    return _run_available_now(jobs.GROUP_GAMES, spark, data_dir, output)


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor a running crawl by counting fetches, failures and games per hour and entity.

    Each fetch is counted once, even if a duplicate arrives in a later batch.
    """
    return _run_available_now(jobs.PROGRESS, spark, data_dir, output)


def stream_result_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the game results report as game lines arrive.

    Only valid lines are counted. The full report is overwritten after each batch.
    """
    return _run_available_now(jobs.RESULTS, spark, data_dir, output)


def stream_daily_openings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count games per day and opening family, routing late arrivals to a separate table.

    A game is late if it arrived more than a day after it ended. Undated games are treated as late.
    """
    return _run_available_now(jobs.OPENINGS, spark, data_dir, output)


def stream_games_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit incoming games that match the country report's filter.

    Unlike that report, this joins only each player's latest profile, so no game is duplicated.
    """
    return _run_available_now(jobs.COUNTRIES, spark, data_dir, output)


def stream_current_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert fetched profiles into one current row per account.

    The latest ``fetched_at`` is kept, in any arrival order. ``max_followers`` covers all fetches.
    """
    return _run_available_now(jobs.PROFILES, spark, data_dir, output)


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each player's games.

    A gap of over an hour ends a session. Games that arrived more than a day late are ignored.
    """
    return _run_available_now(jobs.SESSIONS, spark, data_dir, output)


def stream_losses_to_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find players who recently lost to an account that is now closed for cheating.

    Return one row per game and closure notice fetched within 30 days after it, for uses such as
    refunding rating points.
    """
    return _run_available_now(jobs.CLOSURES, spark, data_dir, output)


def _run_available_now(
    job: jobs.StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or scratch_path(spark, "stream")
    paths = {table: table_path(data_dir, table) for table in job.tables}
    job.start(spark, paths, Target(output, f"{output}/checkpoint")).awaitTermination()
    return job.result(spark, output).read()
