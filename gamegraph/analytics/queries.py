"""Query entry points that run the analytics on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamegraph.analytics import openings, players, positions, ratings, sketches, texts
from gamegraph.plans.scratch import output_path
from gamegraph.sources.tables import load, load_all_games, write_table


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's PGN header into typed columns.

    Returns one row per input row. Missing or malformed values are null.
    """
    return texts.headers(load(spark, data_dir, "games", parsed=True))


def game_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every move of every game, with the mover's clock.

    Moves are not checked for legality. Move numbers, annotations and comments are skipped.
    """
    return texts.moves(load(spark, data_dir, "games", parsed=True), "game_seq")


def result_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose results, Result tag and move text disagree.

    A game is also listed if one of the three is missing, or if both players are marked as winners.
    """
    return texts.result_mismatches(load(spark, data_dir, "games", parsed=True))


def time_trouble_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and outcomes of time trouble per time control.

    A side is in time trouble if its clock ever drops below ten seconds. Sides without clock data
    are excluded.
    """
    return texts.time_trouble(load(spark, data_dir, "games", parsed=True))


def opening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate White's results per opening family.

    Includes every scored row. Games without an opening are grouped as a separate family.
    """
    return openings.scores(load(spark, data_dir, "games"))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tree of the opening lines played in at least five games, with their outcomes.

    Games are deduplicated. Different move orders are treated as different lines.
    """
    return openings.build_opening_tree(load(spark, data_dir, "games", parsed=True))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played opening families per month.

    ``previous_share`` is the family's share in the previous month, or null if it had no games at all.
    """
    return openings.monthly_trends(load(spark, data_dir, "games"))


def player_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three most played opening families per colour."""
    return openings.repertoires(load(spark, data_dir, "games"))


def position_transpositions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find board positions reached by more than one move order.

    Games with an illegal move are truncated at that move and listed in ``stopped_replays``.
    """
    return positions.transpositions(load(spark, data_dir, "games", parsed=True), output)


def opening_novelties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's first move to an unseen position, and count later games that reach it.

    Positions are compared, so the move order doesn't matter. Includes site and league games
    without deduplication, each up to its first illegal move.
    """
    return positions.novelties(load_all_games(spark, data_dir, parsed=True))


def endgame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and outcomes of each endgame type.

    Includes site and league games. A game counts once for each type that it reaches, however
    briefly, before its first illegal move.
    """
    return positions.endgames(load_all_games(spark, data_dir, parsed=True))


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's games, wins, draws and losses.

    Game counts by colour include all rows; wins, draws, losses and ``score`` use only scored rows.
    """
    return players.records(
        load(spark, data_dir, "games"), load(spark, data_dir, "players")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of opponents.

    Includes every scored row. ``player_a`` is the name that sorts first.
    """
    return players.head_to_head(load(spark, data_dir, "games"))


def country_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and wins per country pair, with subtotals.

    Both players must have a profile, and the country comes from the latest one. ``level``
    distinguishes a subtotal from an unknown country.
    """
    games = load(spark, data_dir, "games")
    return players.country_matchups(games, load(spark, data_dir, "players"))


def title_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results for each pair of player titles."""
    return players.title_matchups(
        load(spark, data_dir, "games"), load(spark, data_dir, "players")
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streak.

    Scored games are deduplicated and ordered by end time. A draw also ends a streak.
    """
    return players.win_streaks(load(spark, data_dir, "games"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new players.

    Returns one row per ``cohort`` and month since it began, including months with no activity.
    """
    return players.cohort_retention(load(spark, data_dir, "games"))


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected results by rating difference.

    Buckets are 50 points wide and labelled by lower bound. Includes scored rows with both ratings.
    """
    return ratings.outcomes_by_rating_gap(load(spark, data_dir, "games"))


def monthly_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten biggest upsets by rating deficit."""
    return ratings.upsets(load(spark, data_dir, "games"))


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled monthly series of each player's recorded rating.

    The series runs from the month of the player's first rated game to the month of their last.
    """
    return ratings.monthly_series(load(spark, data_dir, "games"))


def monthly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings from results alone, using monthly rating periods.

    All players start at 1500. Uses deduplicated, scored games that have an end time.
    """
    return ratings.monthly_elo(load(spark, data_dir, "games"))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents per player.

    The standard error is about 1%, and player pairs are never shuffled.
    """
    return sketches.distinct_opponents(load(spark, data_dir, "games"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles per time control.

    Each rated side of a game row is one observation. The rank error is at most 0.1%.
    """
    return sketches.rating_quantiles(load(spark, data_dir, "games"))


def approx_frequent_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent three-ply sequences at any point in a game.

    Every sequence that accounts for at least 0.01% of all occurrences is found.
    """
    return sketches.frequent_sequences(load(spark, data_dir, "games", parsed=True))


def approx_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one small sketch per day, and use them to estimate daily and 30-day active players.

    The standard error is under 1%. The same sketches can be merged for any other date range.
    """
    daily_sketches = sketches.daily_activity(load(spark, data_dir, "games"))
    saved_sketches = write_table(
        daily_sketches, output_path(spark, output, "daily_activity")
    )
    return sketches.active_players(saved_sketches)
