"""Player statistics: records, head-to-head, country and title matchups, streaks and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    max_by,
    sequence,
    struct,
    upper,
    when,
)

from gamegraph.analytics.outcomes import tally, outcome_aggregates
from gamegraph.functions import games as game
from gamegraph.functions import utc
from gamegraph.functions.text import null_if_empty
from gamegraph.operators.games import (
    appearances,
    to_player_perspectives,
    get_current_profiles,
    get_scored_games,
)
from gamegraph.operators.joins import salted_lookup
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.plans.scratch import materialize


def records(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return each player's games by colour, wins, draws, losses, ``score``, title and country."""
    is_white = col("side") == "white"
    white_points = col("white_points")
    points = when(is_white, white_points).otherwise(1 - white_points)
    totals = (
        appearances(
            games, when(game.is_scored(), game.white_points()).alias("white_points")
        )
        .dropna(subset="username")
        .groupBy("name")
        .agg(
            count_if(is_white).alias("white_games"),
            count_if(~is_white).alias("black_games"),
            *tally(points, "wins", "losses"),
            avg(points).alias("score"),
        )
    )
    profiles = get_current_profiles(players).select("name", "title", "country_code")
    return totals.join(profiles, "name", "left").select(
        "name", "title", col("country_code").alias("country"), *totals.columns[1:]
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate results per pair of opponents, where ``player_a`` is the name that sorts first."""
    return (
        to_player_perspectives(get_scored_games(games, "ended_at"), "ended_at")
        .filter("name < opponent")
        .groupBy(col("name").alias("player_a"), col("opponent").alias("player_b"))
        .agg(
            count("*").alias("games"),
            count_if(col("side") == "white").alias("a_white_games"),
            *tally(col("points"), "a_wins", "b_wins"),
            F.min("ended_at").alias("first_ended_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )


def country_matchups(games: DataFrame, players: DataFrame) -> DataFrame:
    """Count games and wins per country pair, with subtotals for each side and a grand total."""
    countries = materialize(
        get_current_profiles(players).select("name", "country_code")
    )
    results = games.select(
        *[game.name(side).alias(side) for side in game.SIDES],
        *[game.won(side).alias(f"{side}_won") for side in game.SIDES],
    ).filter("white != black")
    white = countries.toDF("white", "w_country")
    black = countries.toDF("black", "b_country")
    with_countries = salted_lookup(results, white=white, black=black)
    # Pre-aggregate by country pair, since a cube over the games would replicate each row four times.
    pairs = with_countries.groupBy("w_country", "b_country").agg(
        count("*").alias("games"),
        *[count_if(f"{side}_won").alias(f"{side}_wins") for side in game.SIDES],
    )
    level = lit(["pair", "white", "black", "all"])[grouping_id().cast("int")]
    sums = [
        F.sum(measure).alias(measure)
        for measure in ("games", "white_wins", "black_wins")
    ]
    cube = pairs.cube("w_country", "b_country").agg(level.alias("level"), *sums)
    return cube.select("level", *pairs.columns)


def title_matchups(games: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate White's results per pair of current titles; null means no title or no profile."""
    title = null_if_empty(upper("title")).alias("title")
    titles = materialize(get_current_profiles(players).select("name", title).dropna())
    white = titles.toDF("white_name", "w_title")
    black = titles.toDF("black_name", "b_title")
    with_titles = salted_lookup(
        get_scored_games(games), "left", white_name=white, black_name=black
    )
    return with_titles.groupBy("w_title", "b_title").agg(
        *outcome_aggregates(col("white_points"))
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Return each player's longest win streak, its first game, and their current streak."""
    dated_games = materialize(
        get_scored_games(games, "ended_at", once=True).dropna(subset="ended_at")
    )
    results = to_player_perspectives(dated_games, "ended_at", "game_seq").withColumn(
        "won", col("points") == 1
    )
    player_window = SlicedWindow(["name"], ["ended_at", "game_seq"])
    streak = when(col("won"), col("length")).otherwise(0)
    longest_then_earliest = when(col("won"), struct("length", -col("run")))
    return (
        player_window.runs(results, "won")
        .groupBy("name")
        .agg(
            F.sum("length").alias("games"),
            F.max(streak).alias("longest_streak"),
            max_by("start.game_seq", longest_then_earliest).alias("streak_start_seq"),
            max_by(streak, "run").alias("current_streak"),
        )
    )


def cohort_retention(games: DataFrame) -> DataFrame:
    """Compute monthly ``active`` players and retention, with cohorts by month of first game."""
    activity = appearances(games, utc.month_number("ended_at").alias("month"))
    player_months = activity.select("name", "month").dropna().distinct()
    cohort = F.min("month").over(Window.partitionBy("name"))
    counts = materialize(
        player_months.withColumn("cohort", cohort).groupBy("cohort", "month").count()
    )
    last_month = counts.select(F.max("month")).scalar()
    month_spine = counts.filter("month = cohort").select(
        "cohort",
        col("count").alias("cohort_size"),
        explode(sequence("cohort", last_month)).alias("month"),
    )
    active_count = coalesce("count", lit(0))
    return month_spine.join(counts, ["cohort", "month"], "left").select(
        utc.month_label(col("cohort")).alias("cohort"),
        (col("month") - col("cohort")).alias("months_later"),
        "cohort_size",
        active_count.alias("active"),
        (active_count / col("cohort_size")).alias("retention"),
    )
