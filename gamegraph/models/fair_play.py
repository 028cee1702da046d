"""Score how much each player's games resemble those of accounts closed for cheating."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    pmod,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gamegraph.analytics.outcomes import expected_points
from gamegraph.analytics.texts import appearances_with_clocks
from gamegraph.functions import games as game
from gamegraph.functions import pgn
from gamegraph.functions.vectors import dot, total
from gamegraph.models.logistic import fit_probabilities
from gamegraph.operators.games import appearances, get_current_profiles
from gamegraph.plans.scratch import materialize
from gamegraph.plans.shaping import with_pushdown_barrier, run_concurrently
from gamegraph.schemas import CLOSED_FOR_CHEATING

# Averages are shrunk towards 0 as if each player had this many additional neutral games.
_RESULT_PRIOR_WEIGHT = 10
_CLOCK_PRIOR_WEIGHT = 0.5
_MIN_TIMED_MOVES = 5


def compute_risk_scores(
    games: DataFrame, players: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each player's ``risk`` from 0 to 1 and whether the account is ``closed`` for cheating.

    The features measure performance above the rating-based expectation and low variation in move
    times. Players are hashed into folds by name, and each fold is scored by a logistic regression
    fitted on the other folds, so a player's own label never leaks into their risk.
    """
    is_closed = (col("status") == CLOSED_FOR_CHEATING).alias("closed")
    features = (
        _compute_result_features(games)
        .join(_compute_clock_features(games), "name", "left")
        .fillna(0.0)
    )
    feature_cols = features.drop("name").columns
    examples = materialize(
        features.join(
            get_current_profiles(players).select("name", is_closed), "name", "left"
        )
    )
    fold = pmod(xxhash64("name"), lit(num_folds))

    def score_fold(held_out: int) -> Column:
        train_df = examples.filter(col("closed").isNotNull() & (fold != held_out))
        return when(
            fold == held_out,
            fit_probabilities(train_df, col("closed"), feature_cols, 2)[1],
        )

    fold_risks = run_concurrently(
        games.sparkSession, [partial(score_fold, i) for i in range(num_folds)]
    )
    return examples.select("name", "closed", coalesce(*fold_risks).alias("risk"))


def _smoothed_mean(value: Column, prior_weight: float) -> Column:
    return F.sum(value) / (count(value) + prior_weight)


def _compute_result_features(games: DataFrame) -> DataFrame:
    points = when(game.is_scored(), game.white_points())
    expected = expected_points(pgn.rating("white") - pgn.rating("black"))
    margin = (points - 0.5).alias("margin")
    residual = (points - expected).alias("surprise")
    player_games = appearances(games, margin, residual)
    sign = when(col("side") == "white", 1).otherwise(-1)
    averages = [
        _smoothed_mean(sign * col(feature), _RESULT_PRIOR_WEIGHT).alias(feature)
        for feature in ("margin", "surprise")
    ]
    return player_games.dropna(subset="username").groupBy("name").agg(*averages)


def _compute_clock_features(games: DataFrame) -> DataFrame:
    """Compute per-player ``evenness``: 0 for exponentially distributed move times, 1 if constant."""
    increment = coalesce(pgn.increment_seconds(pgn.extract_tag("TimeControl")), lit(0))
    clocks = col("clocks")
    move_times = transform(
        clocks, lambda remaining, i: get(clocks, i - 1) + col("increment") - remaining
    )
    player_games = appearances_with_clocks(games, increment.alias("increment"))
    move_times_df = with_pushdown_barrier(player_games, spent=array_compact(move_times))

    num_moves = size("spent")
    variance = (dot("spent", "spent") - total("spent") ** 2 / num_moves) / (
        num_moves - 1
    )
    mean_abs_time = total(transform("spent", F.abs)) / num_moves
    evenness = 1 - try_divide(sqrt(greatest(variance, lit(0.0))), mean_abs_time)
    evenness_df = with_pushdown_barrier(
        move_times_df.filter(num_moves >= _MIN_TIMED_MOVES), evenness=evenness
    )
    mean_evenness = _smoothed_mean(col("evenness"), _CLOCK_PRIOR_WEIGHT)
    return evenness_df.groupBy("name").agg(mean_evenness.alias("evenness"))
