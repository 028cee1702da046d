"""The seven standard reports and the leaderboards, computed from the player graph."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit

from gamegraph.functions import utc
from gamegraph.graph.model import PropertyGraph
from gamegraph.graph.pagerank import RESET_PROBABILITY, TOLERANCE, pagerank
from gamegraph.operators.joins import lookup, salted_lookup
from gamegraph.operators.ranking import top_per_group
from gamegraph.schemas import PROFILE_FIELDS

# Default filter values for the standard reports.
OPENING = "Sicilian"
WHITE_COUNTRY = "US"
BLACK_COUNTRY = "ES"
JOINED_BEFORE = datetime(2015, 9, 12, tzinfo=timezone.utc)


def opening_counts(graph: PropertyGraph, containing: str = OPENING) -> DataFrame:
    """Count games per opening family whose name contains the given substring."""
    return graph.edges.filter(col("eco").contains(containing)).groupBy("eco").count()


def popularity(graph: PropertyGraph) -> DataFrame:
    """Return the highest follower count recorded for each player."""
    return graph.vertices.groupBy("id").agg(F.max("followers").alias("max_followers"))


def games_by_country(
    graph: PropertyGraph,
    white_country: str = WHITE_COUNTRY,
    black_country: str = BLACK_COUNTRY,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return games where White is from ``white_country`` or Black is from ``black_country``.

    Self-play is excluded. ``keep`` lists additional edge columns to return.
    """
    without_self_play = replace(
        graph, edges=graph.edges.filter(col("src") != col("dst"))
    )
    country_filter = (col("w.country") == white_country) | (
        col("b.country") == black_country
    )
    player_cols = [
        col(f"{side}.{field}").alias(f"{side}_{suffix}")
        for side in ("w", "b")
        for field, suffix in (("id", "player"), ("country", "country"))
    ]
    return (
        without_self_play.triplets()
        .filter(country_filter)
        .select(*[f"e.{name}" for name in keep], *player_cols)
    )


def early_players(graph: PropertyGraph, before: datetime = JOINED_BEFORE) -> DataFrame:
    """Count players who registered before the cutoff, by registration year.

    Only includes players who have played as White against an opponent with a profile.
    """
    known_players = graph.vertices.select(col("id").alias("dst")).distinct()
    matched_games = salted_lookup(graph.edges, "left_semi", dst=known_players)
    white_players = matched_games.select(col("src").alias("id")).distinct()
    early_profiles = graph.vertices.filter(
        col("joined") < utc.timestamp_literal(before)
    )
    registrations = lookup(
        early_profiles.select("id", "joined").distinct(),
        white_players,
        "id",
        "left_semi",
    )
    return registrations.groupBy(utc.year("joined").alias("date")).count()


def play_counts(graph: PropertyGraph) -> DataFrame:
    """Count each player's games as Black (``inDegree``) and White (``outDegree``), one row each."""
    return graph.in_degrees().unionByName(graph.out_degrees(), allowMissingColumns=True)


def importance(
    graph: PropertyGraph, reset: float = RESET_PROBABILITY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return every distinct profile with its player's ``pagerank``."""
    fields = ["id" if field == "username" else field for field in PROFILE_FIELDS]
    profiles = graph.vertices.select(*fields).distinct()
    return lookup(profiles, pagerank(graph, reset, tolerance), "id").select(
        *fields, "pagerank"
    )


def result_shares(graph: PropertyGraph) -> DataFrame:
    """Return the count and share of games for each pair of White and Black results."""
    return with_shares(graph.edges.groupBy("w_result", "b_result").count())


def with_shares(result_counts: DataFrame) -> DataFrame:
    """Add each result pair's label, and its ``percentage`` as a fraction from 0 to 1."""
    total = result_counts.select(F.sum("count")).scalar()
    label = concat("w_result", lit("-"), "b_result")
    return result_counts.withColumns(
        {"percentage": col("count") / total, "result": label}
    )


def leaderboards(graph: PropertyGraph, top_n: int = 10) -> DataFrame:
    """Return the top players by follower count, by games as White and by games as Black."""
    followers, white, black = (
        metric_df.toDF("id", "amount").dropna().withColumn("board", lit(board))
        for board, metric_df in (
            ("followers", popularity(graph)),
            ("white", graph.out_degrees()),
            ("black", graph.in_degrees()),
        )
    )
    entries = followers.union(white).union(black)
    leaders = top_per_group(entries, ["board"], [desc("amount"), "id"], top_n)
    return leaders.select("board", "place", "id", "amount")
