"""PGN analytics: headers, moves, clock times and results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    posexplode_outer,
    when,
)

from gamegraph.functions import games as game
from gamegraph.functions import pgn
from gamegraph.operators.games import appearances
from gamegraph.plans.shaping import with_pushdown_barrier


def headers(games: DataFrame) -> DataFrame:
    """Parse each game's PGN tags into typed columns and count its ``plies``."""
    time_control = col("time_control")
    return games.withColumn("time_control", pgn.extract_tag("TimeControl")).select(
        "game_seq",
        pgn.extract_tag("Event").alias("event"),
        pgn.started_at().alias("started_at"),
        *[pgn.rating(side).alias(f"{side}_rating") for side in game.SIDES],
        pgn.base_seconds(time_control).alias("base_seconds"),
        pgn.increment_seconds(time_control).alias("increment_seconds"),
        pgn.extract_tag("Termination").alias("termination"),
        pgn.extract_tag("Link").alias("link"),
        coalesce(array_size(pgn.plies()), lit(0)).alias("plies"),
    )


def moves(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``ply`` with ``side``, ``move``, ``clock_seconds`` and ``columns``."""
    per_game = games.select(*columns, pgn.timed_plies().alias("timed"))
    game_columns = per_game.columns[:-1]
    timed_col = col("timed")
    # Use posexplode_outer so Spark doesn't parse each PGN again to filter out empty arrays.
    exploded = per_game.select(
        *game_columns, posexplode_outer(timed_col).alias("offset", "timed")
    )
    return exploded.dropna(subset="offset").select(
        *game_columns,
        (col("offset") + 1).alias("ply"),
        when(col("offset") % 2 == 0, "white").otherwise("black").alias("side"),
        pgn.extract_move(timed_col).alias("move"),
        pgn.clock_of(timed_col).alias("clock_seconds"),
    )


def result_mismatches(games: DataFrame) -> DataFrame:
    """Return games whose player results, Result tag and movetext disagree on the outcome."""
    white_won = game.won("white")
    black_won = game.won("black")
    player_result = (
        when(white_won & ~black_won, pgn.WHITE_WINS)
        .when(black_won & ~white_won, pgn.BLACK_WINS)
        .when(~white_won & ~black_won, pgn.DRAWN)
    )
    results = with_pushdown_barrier(
        games.filter(
            col("pgn").isNotNull() & white_won.isNotNull() & black_won.isNotNull()
        ),
        by_players=player_result,
        by_tag=pgn.extract_tag("Result"),
        by_moves=pgn.final_result(),
    )
    results_match = (col("by_players") == col("by_tag")) & (
        col("by_tag") == col("by_moves")
    )
    mismatches = results.filter(~results_match.eqNullSafe(True))
    return mismatches.select("game_seq", "by_players", "by_tag", "by_moves")


def appearances_with_clocks(games: DataFrame, *game_columns: Column | str) -> DataFrame:
    """Return the `appearances` in games with clock data, adding each side's ``clocks`` array."""
    timed_games = games.filter(col("pgn").contains("%clk")).withColumn(
        "timed", pgn.timed_plies()
    )
    return appearances(
        timed_games, *game_columns, clocks=partial(pgn.side_clocks, "timed")
    )


def time_trouble(games: DataFrame, threshold_seconds: float = 10) -> DataFrame:
    """Aggregate outcomes by time control and whether a side's clock fell below the threshold."""
    return (
        appearances_with_clocks(
            games, pgn.extract_tag("TimeControl").alias("time_control")
        )
        .withColumn("in_trouble", array_min("clocks") < threshold_seconds)
        .dropna(subset=["result", "in_trouble"])
        .groupBy("time_control", "in_trouble")
        .agg(
            count("*").alias("sides"),
            count_if(col("result") == game.WIN).alias("wins"),
            count_if(col("result") == "timeout").alias("timeouts"),
            avg(element_at(array_compact("clocks"), -1)).alias("mean_last_clock"),
        )
    )
