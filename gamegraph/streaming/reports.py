"""Streaming jobs that update reports as games and payloads arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from gamegraph.crawl.payloads import decode
from gamegraph.functions import games as game
from gamegraph.functions import utc
from gamegraph.functions.text import opening_family
from gamegraph.graph.model import PropertyGraph, build_edges
from gamegraph.operators.games import get_current_profiles
from gamegraph.plans.scratch import materialize
from gamegraph.reports import folders, standard
from gamegraph.schemas import GAME_SCHEMA, TABLE_SCHEMAS
from gamegraph.sources.json_lines import decode_valid_records
from gamegraph.sources.versioned import SummaryTable, VersionedTable
from gamegraph.streaming.dedup import deduplicate_stream
from gamegraph.streaming.target import Target


def crawl_progress(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of hourly metrics maintained by `watch_crawl`."""
    schema = "hour_start timestamp, entity string, fetches bigint, failed bigint, games bigint"
    return VersionedTable(spark, f"{output}/progress", schema)


def watch_crawl(payloads: DataFrame, target: Target) -> StreamingQuery:
    """Count fetches, failures and games per hour and entity, deduplicating on ``fetch_id``."""
    outcomes = decode(payloads).select(
        "fetch_id",
        utc.hour_start("fetched_at").alias("hour_start"),
        "entity",
        "reason",
        coalesce(array_size("games"), lit(0)).alias("games"),
    )
    hourly_metrics = (
        deduplicate_stream(outcomes, "fetch_id")
        .groupBy("hour_start", "entity")
        .agg(
            count("*").alias("fetches"),
            count("reason").alias("failed"),
            F.sum("games").alias("games"),
        )
    )
    progress_table = crawl_progress(payloads.sparkSession, target.output)
    return target.start(hourly_metrics, progress_table.replace, mode="complete")


def result_shares(spark: SparkSession, output: str) -> VersionedTable:
    """Return the report table maintained by `track_results`."""
    return VersionedTable(spark, f"{output}/results", folders.RESULTS.schema)


def track_results(game_lines: DataFrame, target: Target) -> StreamingQuery:
    """Overwrite the full game results report after each batch of game lines."""
    report_table = result_shares(game_lines.sparkSession, target.output)

    def write_batch(counts: DataFrame, label: str) -> None:
        report_table.replace(standard.with_shares(counts), label)

    edges = build_edges(decode_valid_records(game_lines, GAME_SCHEMA))
    return target.start(
        edges.groupBy("w_result", "b_result").count(), write_batch, mode="complete"
    )


def daily_openings(spark: SparkSession, output: str) -> SummaryTable:
    """Return the table of daily counts maintained by `count_openings`."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in ("games", "white_wins")]
        return counts.groupBy("day", "family").agg(*sums)

    schema = "day date, family string, games bigint, white_wins bigint"
    return SummaryTable(spark, f"{output}/openings", schema, sum_counts)


def late_games(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of late and undated games excluded by `count_openings`."""
    return VersionedTable(spark, f"{output}/late", TABLE_SCHEMAS["games"])


def count_openings(
    games: DataFrame, target: Target, max_delay: timedelta = utc.DAY
) -> StreamingQuery:
    """Count games per day and opening family, excluding those more than ``max_delay`` late."""
    counts_table = daily_openings(games.sparkSession, target.output)
    late_games_table = late_games(games.sparkSession, target.output)
    # Only late games keep their full record, including the text columns, in the batch.
    increments = games.select(
        utc.day("ended_at").alias("day"),
        opening_family().alias("family"),
        lit(1).alias("games"),
        when(game.won("white"), 1).otherwise(0).alias("white_wins"),
        when(~game.arrived_within(max_delay), struct(*games.columns)).alias("late"),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        counts_table.update(batch.filter("late IS NULL").drop("late"), label)
        late_games_table.append(
            batch.filter("late IS NOT NULL").select("late.*"), label
        )

    return target.start(increments, write_batch, unit="games")


def country_games(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of matching games written by `filter_by_country`."""
    return VersionedTable(
        spark, f"{output}/games", f"game_seq bigint, {folders.COUNTRIES.schema}"
    )


def filter_by_country(
    games: DataFrame,
    players: DataFrame,
    target: Target,
    white_country: str = standard.WHITE_COUNTRY,
    black_country: str = standard.BLACK_COUNTRY,
) -> StreamingQuery:
    """Append games that match the country report's filter, using each player's latest profile."""
    games_table = country_games(games.sparkSession, target.output)
    countries = (
        get_current_profiles(players)
        .select("name", "country_code")
        .toDF("id", "country")
    )
    vertices = materialize(countries)

    def write_batch(edges: DataFrame, label: str) -> None:
        graph = PropertyGraph(vertices, edges)
        matches = standard.games_by_country(
            graph, white_country, black_country, keep=("game_seq",)
        )
        games_table.append(matches, label)

    return target.start(
        build_edges(games).select("game_seq", "src", "dst"), write_batch, unit="games"
    )
