"""Statistics on ratings recorded in PGN headers, and Elo ratings computed from results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from gamegraph.analytics.outcomes import expected_points, outcome_aggregates
from gamegraph.functions import pgn, utc
from gamegraph.graph.network import network, own_value, sum_received
from gamegraph.operators.games import (
    appearances,
    to_player_perspectives,
    get_scored_games,
)
from gamegraph.operators.ranking import top_per_group
from gamegraph.plans.loops import chain
from gamegraph.plans.shaping import with_pushdown_barrier

INITIAL_RATING = 1500.0


def outcomes_by_rating_gap(games: DataFrame, bucket_width: int = 50) -> DataFrame:
    """Aggregate White's results and Elo ``expected_score``, bucketed by White's rating lead."""
    with_gap = with_pushdown_barrier(
        get_scored_games(games, "pgn"), gap=pgn.rating("white") - pgn.rating("black")
    )
    gap = col("gap")
    expected_score = avg(expected_points(gap)).alias("expected_score")
    return (
        with_gap.dropna(subset="gap")
        .groupBy((gap - pmod(gap, lit(bucket_width))).alias("gap_from"))
        .agg(*outcome_aggregates(col("white_points")), expected_score)
    )


def upsets(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's wins with the largest rating ``deficit``, after deduplicating games."""
    month = utc.month_label(utc.month_number("ended_at")).alias("month")
    white_lead = (pgn.rating("white") - pgn.rating("black")).alias("lead")
    player_games = to_player_perspectives(
        get_scored_games(games, month, white_lead, once=True),
        "month",
        "game_seq",
        "lead",
    )
    deficit = when(col("side") == "white", -col("lead")).otherwise(col("lead"))
    upset_wins = (
        player_games.withColumn("deficit", deficit)
        .filter("points = 1 AND deficit > 0")
        .dropna()
    )
    top_upsets = top_per_group(
        upset_wins, ["month"], [desc("deficit"), "game_seq"], top_n
    )
    player_cols = col("name").alias("winner"), col("opponent").alias("loser")
    return top_upsets.select("month", "place", "game_seq", *player_cols, "deficit")


def monthly_series(games: DataFrame) -> DataFrame:
    """Return each player's last ``rating`` per month, forward-filling months without games."""
    sort_key = struct("ended_at", "game_seq", col("side") == "black")
    monthly_ratings = (
        appearances(games, "ended_at", "game_seq", rating=pgn.rating)
        .dropna(subset=["username", "rating", "ended_at"])
        .groupBy("name", utc.month_number("ended_at").alias("seen_in"))
        .agg(
            max_by("rating", sort_key).alias("rating"), count("*").alias("observations")
        )
    )
    player_window = Window.partitionBy("name").orderBy("seen_in")
    valid_until = coalesce(lead("seen_in").over(player_window) - 1, "seen_in")
    series = monthly_ratings.withColumns(
        {
            "held_until": valid_until,
            "change": col("rating") - lag("rating").over(player_window),
        }
    ).withColumn("month", explode(sequence("seen_in", "held_until")))
    is_filled = col("month") > col("seen_in")
    return series.select(
        "name",
        utc.month_label(col("month")).alias("month"),
        "rating",
        when(is_filled, 0).otherwise(col("observations")).alias("observations"),
        when(is_filled, 0).otherwise(col("change")).alias("rating_change"),
    )


def monthly_elo(
    games: DataFrame, k_factor: float = 20, max_monthly_k: float = 700
) -> DataFrame:
    """Compute each player's Elo ``rating`` and ``peak_rating``, using monthly rating periods.

    Expected scores use the ratings at the start of the month. With n games that month, a rating
    changes by ``min(k_factor, max_monthly_k / n)`` times actual minus expected points. Months must
    be processed sequentially, but each reads only its own pairings.
    """
    dated_games = get_scored_games(
        games, utc.month_number("ended_at").alias("period"), once=True
    ).dropna()
    pairings = (
        to_player_perspectives(dated_games, "period")
        .groupBy("period", col("opponent").alias("src"), col("name").alias("dst"))
        .agg(count("*").alias("met"), F.sum("points").alias("points"))
    )
    expected_score = col("met") * expected_points(
        col("receiver_rating") - col("rating")
    )
    k = least(lit(k_factor), max_monthly_k / F.sum("met"))
    new_rating = own_value("rating") + k * sum_received(col("points") - expected_score)
    update_exprs = (
        (own_value("games") + coalesce(F.sum("met"), lit(0))).alias("games"),
        new_rating.alias("rating"),
        greatest(own_value("peak_rating"), new_rating).alias("peak_rating"),
    )

    with network(pairings) as graph:

        def update_ratings(month: int, ratings: DataFrame) -> DataFrame:
            return (
                graph.during(month)
                .meet(ratings, "rating")
                .groupBy("name")
                .agg(*update_exprs)
            )

        initial_rating = lit(INITIAL_RATING)
        initial_state = graph.vertices.withColumns(
            {
                "games": lit(0).cast("long"),
                "rating": initial_rating,
                "peak_rating": initial_rating,
            }
        )
        months = sorted(graph.edges.agg(collect_set("period")).first()[0])
        ratings = chain(
            initial_state.drop("degree"),
            [partial(update_ratings, month) for month in months],
        )
        return graph.result(ratings)
