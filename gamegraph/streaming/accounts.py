"""Streaming jobs that track current profiles, play sessions and account closures."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gamegraph.functions import games as game
from gamegraph.functions import utc
from gamegraph.operators.games import (
    appearances,
    to_player_perspectives,
    get_scored_games,
)
from gamegraph.schemas import CLOSED_FOR_CHEATING, PROFILE_COLUMNS
from gamegraph.sources.versioned import SummaryTable, VersionedTable
from gamegraph.streaming.target import Target

_WINNER_SALT_BUCKETS = 32
_WIN_SCHEMA = (
    "winner string, period bigint, game_seq bigint, loser string, ended_at timestamp"
)
_NOTICE_SCHEMA = "winner string, period bigint, update_seq bigint, fetched_at timestamp"


def current_accounts(spark: SparkSession, output: str) -> SummaryTable:
    """Return the table maintained by `upsert_profiles`, with one row per account."""
    schema = f"{PROFILE_COLUMNS}, fetched_at timestamp, update_seq bigint, max_followers bigint"
    return SummaryTable(spark, f"{output}/profiles", schema, _aggregate_latest_fetches)


def upsert_profiles(updates: DataFrame, target: Target) -> StreamingQuery:
    """Upsert each account's latest profile by event time, and its maximum follower count."""
    accounts_table = current_accounts(updates.sparkSession, target.output)
    profiles = updates.dropna(subset="player_id").withColumn(
        "max_followers", col("followers")
    )
    return target.start(profiles, accounts_table.update, unit="profiles")


def play_sessions(
    spark: SparkSession, output: str, gap: timedelta = utc.HOUR
) -> SummaryTable:
    """Return the sessions table maintained by `track_sessions`; ``gap`` must match the job's."""
    schema = "name string, first_ended_at timestamp, last_ended_at timestamp, games bigint, wins bigint"
    return SummaryTable(
        spark, f"{output}/sessions", schema, partial(join_sessions, gap=gap)
    )


def track_sessions(
    games: DataFrame,
    target: Target,
    gap: timedelta = utc.HOUR,
    max_delay: timedelta = utc.DAY,
) -> StreamingQuery:
    """Sessionize each player's games, splitting where consecutive end times are over ``gap`` apart.

    Each game starts as its own session, so an out-of-order game can still merge two stored
    sessions. Games that arrived more than ``max_delay`` late are ignored.
    """
    events = appearances(games.filter(game.arrived_within(max_delay)), "ended_at")
    single_game_sessions = events.dropna(subset="username").select(
        "name",
        col("ended_at").alias("first_ended_at"),
        col("ended_at").alias("last_ended_at"),
        lit(1).alias("games"),
        when(col("result") == game.WIN, 1).otherwise(0).alias("wins"),
    )
    sessions_table = play_sessions(games.sparkSession, target.output, gap)
    return target.start(single_game_sessions, sessions_table.update, unit="appearances")


def join_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each player's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same period of length ``gap`` always merge. They are pre-aggregated,
    so the window processes at most one row per period, even for a continuously active player.
    """
    aggregations = (
        F.min("first_ended_at").alias("first_ended_at"),
        F.max("last_ended_at").alias("last_ended_at"),
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
    )
    period_sessions = sessions.groupBy("name", utc.period("first_ended_at", gap)).agg(
        *aggregations
    )
    window = Window.partitionBy("name").orderBy("first_ended_at")
    max_prior_end = F.max("last_ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = utc.micros_between(
        max_prior_end, "first_ended_at"
    ) > utc.to_micros(gap)
    return (
        period_sessions.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("name", "session")
        .agg(*aggregations)
        .drop("session")
    )


def unfair_losses(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of (game, closure notice) matches written by `match_closures`."""
    schema = (
        "game_seq bigint, update_seq bigint, winner string, loser string,"
        " ended_at timestamp, fetched_at timestamp"
    )
    return VersionedTable(spark, f"{output}/losses", schema)


def match_closures(
    games: DataFrame,
    updates: DataFrame,
    target: Target,
    within: timedelta = 30 * utc.DAY,
) -> StreamingQuery:
    """Join each decisive game to its winner's cheating closure notices up to ``within`` later.

    Either side may arrive first and arbitrarily late. Past wins and notices are therefore stored in
    tables partitioned by periods of length ``within`` instead of in streaming state, and each batch
    reads only the relevant partitions. ``within`` must not change for an existing output.
    """
    spark = games.sparkSession
    losses_table = unfair_losses(spark, target.output)
    wins_table = VersionedTable(spark, f"{target.output}/wins", _WIN_SCHEMA, "period")
    notices_table = VersionedTable(
        spark, f"{target.output}/notices", _NOTICE_SCHEMA, "period"
    )

    perspectives = to_player_perspectives(
        get_scored_games(games, "game_seq", "ended_at"), "game_seq", "ended_at"
    )
    win_stream = perspectives.filter("points = 1 AND ended_at IS NOT NULL").select(
        col("name").alias("winner"),
        utc.period("ended_at", within).alias("period"),
        "game_seq",
        col("opponent").alias("loser"),
        "ended_at",
    )
    fetch_period = utc.period("fetched_at", within)
    notice_stream = updates.filter(col("status") == CLOSED_FOR_CHEATING).select(
        col("username").alias("winner"),
        explode(array(fetch_period - 1, fetch_period)).alias("period"),
        "update_seq",
        "fetched_at",
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        wins = batch.dropna(subset="game_seq").select(*win_stream.columns)
        notices = batch.dropna(subset="update_seq").select(*notice_stream.columns)
        stored_notices = notices_table.read(_collect_periods(batch))
        notices = notices.distinct().join(stored_notices, "update_seq", "left_anti")
        stored_wins = wins_table.read(_collect_periods(notices))
        matches = _join_wins_to_notices(
            wins, notices.unionByName(stored_notices), within
        )
        # Commit matches first, so a replayed batch never writes matches against its own stored rows.
        losses_table.append(
            matches.unionByName(_join_wins_to_notices(stored_wins, notices, within)),
            label,
        )
        wins_table.append(wins, label)
        notices_table.append(notices, label)

    events = win_stream.unionByName(notice_stream, allowMissingColumns=True)
    return target.start(events, write_batch, unit="wins and notices")


def _collect_periods(events: DataFrame) -> list[int]:
    return [row.period for row in events.select("period").distinct().collect()]


def _join_wins_to_notices(
    wins: DataFrame, notices: DataFrame, within: timedelta
) -> DataFrame:
    """Join on a salted key to reduce skew by winner, replicating the few notices to each bucket."""
    salted_wins = wins.withColumn(
        "lane", pmod(F.hash("game_seq"), lit(_WINNER_SALT_BUCKETS))
    )
    replicated_notices = notices.withColumn(
        "lane", explode(sequence(lit(0), lit(_WINNER_SALT_BUCKETS - 1)))
    )
    in_time_range = utc.micros_between("ended_at", "fetched_at").between(
        0, utc.to_micros(within)
    )
    return salted_wins.join(replicated_notices, ["winner", "period", "lane"]).filter(
        in_time_range
    )


def _aggregate_latest_fetches(fetches: DataFrame) -> DataFrame:
    fetch = struct(*fetches.drop("player_id", "max_followers").columns)
    return (
        fetches.groupBy("player_id")
        .agg(
            max_by(fetch, struct("fetched_at", "update_seq")).alias("latest"),
            F.max("max_followers").alias("max_followers"),
        )
        .select("player_id", "latest.*", "max_followers")
    )
