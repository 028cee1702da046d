"""Predict outcome probabilities for later games with a model trained on earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log, struct, when

from gamegraph.analytics.outcomes import expected_points
from gamegraph.analytics.ratings import INITIAL_RATING
from gamegraph.functions import pgn, utc
from gamegraph.functions.games import SIDES
from gamegraph.models import TRAINING_END
from gamegraph.models.logistic import fit_probabilities
from gamegraph.operators.games import to_player_perspectives, get_scored_games
from gamegraph.operators.joins import salted_lookup
from gamegraph.plans.scratch import materialize

OUTCOMES = ("white", "draw", "black")

# A player's form is shrunk towards 0 as if they had this many additional games with zero residual.
_PRIOR_GAMES = 15
_TYPICAL_BASE_SECONDS = 300


def predict_results(
    games: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the actual ``outcome`` and predicted probabilities for games from ``training_end`` on.

    A multinomial logistic regression is fitted on the earlier games. Its features are the ratings,
    the time control and each player's form: their smoothed mean residual (actual minus expected
    points) in earlier games. Missing ratings are imputed with the player's training-set average.
    """
    scored_games = get_scored_games(
        games,
        (col("ended_at") < utc.timestamp_literal(training_end)).alias("training"),
        *[pgn.rating(side).alias(f"{side}_rating") for side in SIDES],
        pgn.base_seconds(pgn.extract_tag("TimeControl")).alias("base_seconds"),
        once=True,
    ).dropna(subset="training")
    expected = expected_points(col("white_rating") - col("black_rating"))
    residual = when(col("training"), col("white_points") - expected)
    features = _build_features()
    examples = materialize(
        _with_player_history(materialize(scored_games.withColumn("surprise", residual)))
        .withColumns(features)
        .select("game_seq", "training", "white_points", *features)
    )
    label = (2 - 2 * col("white_points")).cast("int")
    probabilities = fit_probabilities(
        examples.filter("training"), label, list(features), len(OUTCOMES)
    )
    return examples.filter(~col("training")).select(
        "game_seq",
        lit(list(OUTCOMES))[label].alias("outcome"),
        *[prob.alias(f"p_{outcome}") for outcome, prob in zip(OUTCOMES, probabilities)],
    )


def _with_player_history(games: DataFrame) -> DataFrame:
    """Add each player's training-set statistics as the ``white`` and ``black`` struct columns."""
    is_white = col("side") == "white"
    residual = when(is_white, col("surprise")).otherwise(-col("surprise"))
    rating = when(is_white, col("white_rating")).otherwise(col("black_rating"))
    stats = struct(
        avg(rating).alias("rating"),
        F.sum(residual).alias("surprise"),
        F.count(residual).alias("games"),
    )
    player_games = to_player_perspectives(
        games.filter("training"), "surprise", "white_rating", "black_rating"
    )
    player_stats = player_games.groupBy("name").agg(stats)
    white_stats, black_stats = (
        player_stats.toDF(f"{side}_name", side) for side in SIDES
    )
    return salted_lookup(games, "left", white_name=white_stats, black_name=black_stats)


def _build_features() -> dict[str, Column]:
    def compute_form(side: str, sign: int) -> Column:
        # Exclude a training game from its own players' form, as for test games, to avoid leakage.
        residual = col("surprise")
        total = col(f"{side}.surprise") - coalesce(sign * residual, lit(0.0))
        count = col(f"{side}.games") - residual.isNotNull().cast("int")
        return coalesce(total / (count + _PRIOR_GAMES), lit(0.0))

    white_rating, black_rating = (
        coalesce(f"{side}_rating", f"{side}.rating") for side in SIDES
    )
    features = {
        "lead": (white_rating - black_rating) / 400,
        "mismatch": F.abs(white_rating - black_rating) / 400,
        "level": ((white_rating + black_rating) / 2 - INITIAL_RATING) / 400,
        "form": compute_form("white", 1) - compute_form("black", -1),
        "pace": log(col("base_seconds") / _TYPICAL_BASE_SECONDS),
    }
    return {name: coalesce(value, lit(0.0)) for name, value in features.items()}
