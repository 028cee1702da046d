"""Graphs derived from games, with one edge per player pair weighted by its ``games`` count.

Repeat games are partially aggregated before the shuffle, so even a frequent pair is a single row
downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from gamegraph.functions import games as game
from gamegraph.operators.games import get_scored_games
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import materialize


def opponent_pairs(games: DataFrame) -> DataFrame:
    """Return one edge per pair of distinct opponents, with the smaller name as ``src``."""
    white = game.name("white")
    black = game.name("black")
    pair = least(white, black).alias("src"), greatest(white, black).alias("dst")
    return games.filter(white != black).groupBy(*pair).agg(count("*").alias("games"))


def loser_to_winner_edges(games: DataFrame) -> DataFrame:
    """Return an edge from each loser (``src``) to each player who beat them (``dst``)."""
    decisive_games = get_scored_games(games).filter(col("white_points") != 0.5)
    white_won = col("white_points") == 1
    white = col("white_name")
    black = col("black_name")
    loser = when(white_won, black).otherwise(white).alias("src")
    winner = when(white_won, white).otherwise(black).alias("dst")
    return decisive_games.groupBy(loser, winner).agg(count("*").alias("games"))


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse; ``forward`` is true for the original direction."""
    directions = [
        struct(
            col(src).alias("src"), col(dst).alias("dst"), lit(forward).alias("forward")
        )
        for src, dst, forward in (("src", "dst", True), ("dst", "src", False))
    ]
    return edges.select(inline(array(*directions)), *edges.drop("src", "dst").columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return each endpoint's ``name`` and its degree as ``opponents``."""
    endpoints = edges.select(explode(array("src", "dst")).alias("name"))
    return endpoints.groupBy("name").agg(count("*").alias("opponents"))


def degree_histogram(games: DataFrame) -> DataFrame:
    """Count ``players`` per degree bucket (1, 2-3, 4-7, ...), with its share of total degree."""
    bucket = expr("shiftleft(1L, length(bin(opponents)) - 1)").alias("opponents_from")
    histogram = materialize(
        degrees(opponent_pairs(games))
        .groupBy(bucket)
        .agg(count("*").alias("players"), F.sum("opponents").alias("links"))
    )
    return histogram.withColumn(
        "link_share", col("links") / histogram.select(F.sum("links")).scalar()
    )


def with_endpoint_values(
    edges: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each column ``x`` of a table keyed by ``name`` to edges as ``src_x`` and ``dst_x``."""
    for endpoint in ("src", "dst"):
        column_names = [
            endpoint if column == "name" else f"{endpoint}_{column}"
            for column in values.columns
        ]
        edges = lookup(edges, values.toDF(*column_names), endpoint, how)
    return edges
