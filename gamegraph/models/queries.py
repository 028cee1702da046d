"""Queries that fit and apply the models to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamegraph.models import embeddings, fair_play, openings, results, strengths, styles
from gamegraph.sources.tables import load


def predict_game_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win, draw and loss probabilities for games from July 2024 onwards.

    Trains on earlier games. Only names, ratings and time control of the predicted games are used.
    """
    return results.predict_results(load(spark, data_dir, "games"))


def fit_player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one rating per player jointly over all results.

    Unlike Elo, the fit doesn't depend on the order of the games. Ratings average 1500.
    """
    return strengths.fit_strengths(load(spark, data_dir, "games"))


def infer_missing_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the opening family from the moves for held-out and unlabelled games.

    Trains on games before July 2024, so later games' recorded ``family`` can measure accuracy.
    """
    return openings.infer_families(load(spark, data_dir, "games", parsed=True))


def recommend_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed opening families per player, based on similar players.

    Trains on games before July 2024, so later games can be used to evaluate the recommendations.
    """
    return styles.recommend_openings(load(spark, data_dir, "games"))


def cluster_player_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six styles by their distribution of openings.

    Only includes players with at least ten games with a known opening. Cluster IDs are arbitrary.
    """
    return styles.cluster_styles(load(spark, data_dir, "games"))


def fair_play_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player's cheating risk, using accounts closed for cheating as labels.

    ``risk`` prioritises players for manual review; it is not proof of cheating.
    """
    games = load(spark, data_dir, "games", parsed=True)
    return fair_play.compute_risk_scores(games, load(spark, data_dir, "players"))


def player_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player embeddings from the game graph for similarity search."""
    return embeddings.embed_players(load(spark, data_dir, "games"))
