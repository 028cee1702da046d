"""Deduplicate stored games and archive them by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from gamegraph.functions import utc
from gamegraph.functions.games import IDENTITY_FIELDS, fingerprint, flatten_fields
from gamegraph.schemas import TABLE_SCHEMAS
from gamegraph.sources import files
from gamegraph.sources.tables import create_writer

UNDATED = "unknown"


def deduplicate(games: DataFrame) -> DataFrame:
    """Return one row per game with its first ``game_seq``, latest non-null ``eco`` and ``copies``.

    Duplicates are identified by fingerprint. The first row's text is joined back after aggregation.
    """
    has_eco = col("eco").isNotNull()
    deduplicated = games.groupBy(fingerprint().alias("game")).agg(
        F.min("game_seq").alias("game_seq"),
        max_by("eco", when(has_eco, col("game_seq"))).alias("eco"),
        count("*").alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return games.select("game_seq", *flatten_fields(*IDENTITY_FIELDS)).join(
        deduplicated.drop("game"), "game_seq"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived games, including the ``month`` partition column."""
    return spark.read.schema(f"{TABLE_SCHEMAS['games']}, month string").parquet(path)


def archive(games: DataFrame, path: str) -> None:
    """Append games to an archive partitioned by the month in which they ended.

    Loads are append-only and skip rows whose ``game_seq`` is already in their partition. Late games
    therefore overwrite nothing, and a repeated or interrupted load creates no duplicates. Only the
    ``game_seq`` column of the affected partitions is read, and only month labels are collected.
    """
    month = coalesce(utc.month_label(utc.month_number("ended_at")), lit(UNDATED))
    new_games = games.withColumn("month", month)
    if files.exists(games.sparkSession, path):
        months = [row.month for row in new_games.select("month").distinct().collect()]
        archived = read_archive(games.sparkSession, path).filter(
            col("month").isin(months)
        )
        new_games = new_games.join(archived, "game_seq", "left_anti").select(
            *new_games.columns
        )
    # Rebalance to write few files per month while still spreading large months across tasks.
    rebalanced = new_games.hint("rebalance", "month")
    create_writer(rebalanced, path, "append").save(
        format="parquet", partitionBy="month"
    )
