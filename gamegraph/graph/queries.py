"""Graph queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamegraph.functions.games import flatten_fields
from gamegraph.graph import (
    betweenness,
    cohesion,
    components,
    distances,
    model,
    pagerank,
    relations,
    suggestions,
    triads,
)
from gamegraph.plans.scratch import output_path
from gamegraph.sources.tables import load, write_table


def game_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table: one flattened row per game, with opening family and final result.

    No rows are dropped. ``final_result`` is empty if the move text has no result.
    """
    edges = model.build_edges(
        load(spark, data_dir, "games").drop("ended_at", "landed_at")
    )
    return write_table(edges, output_path(spark, output, "edges"))


def player_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a vertex table with one row per player, so that joins to games don't fan out.

    Usernames are lower-cased, and all values come from the latest row for each username.
    """
    vertices = model.build_vertices(load(spark, data_dir, "players"), fold_case=True)
    latest = model.deduplicate_vertices(
        vertices.drop("fetched_at"), latest_by="profile_seq"
    )
    return write_table(
        latest.drop("profile_seq"), output_path(spark, output, "vertices")
    )


def games_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to the profiles of its White and Black players.

    Games missing either profile are dropped, and duplicate profiles yield multiple rows per game.
    """
    graph = model.PropertyGraph.of(
        load(spark, data_dir, "games"), load(spark, data_dir, "players")
    )
    return graph.triplets().select(
        "e.game_seq",
        *flatten_fields("w.profile_seq", "b.profile_seq"),
        *flatten_fields("w.id", "w.title", "w.country", "b.id", "b.title", "b.country"),
        "e.eco",
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of opponent counts per player, in power-of-two buckets."""
    return relations.degree_histogram(load(spark, data_dir, "games"))


def player_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the opponent graph.

    Ratings are comparable only within a component. A player without opponents is a singleton.
    """
    return components.connected_components(load(spark, data_dir, "games"))


def win_graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the win graph.

    Results alone determine players' relative strength only within such a component.
    """
    return components.strong_components(load(spark, data_dir, "games"))


def wins_to_grandmaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path of wins from each player to a grandmaster.

    ``hops`` is 0 for a grandmaster and null if no path exists.
    """
    games = load(spark, data_dir, "games")
    players = load(spark, data_dir, "players")
    return distances.wins_to_title(games, players, "GM").withColumnRenamed(
        "holder", "grandmaster"
    )


def opponent_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient.

    ``clustering`` is the fraction of pairs of a player's opponents who have also played each other.
    """
    return triads.clustering(load(spark, data_dir, "games"))


def win_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-player cycles in which each player has a winning margin over the next.

    A margin is wins minus losses between two players. Each cycle is returned once.
    """
    return triads.win_cycles(load(spark, data_dir, "games"))


def suggest_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new opponents for each player, ranked by number of shared opponents.

    Accounts with over 1,000 opponents play indiscriminately, so they don't count as shared.
    """
    return suggestions.suggest_opponents(load(spark, data_dir, "games"))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly play each other.

    Runs exactly five iterations of label propagation, whether or not the labels have converged.
    """
    return cohesion.detect_communities(load(spark, data_dir, "games"))


def player_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's k-core number, which separates core players from peripheral ones."""
    return cohesion.core_numbers(load(spark, data_dir, "games"))


def win_prestige_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the loser-to-winner graph.

    Each loss passes a share of the loser's ``prestige`` to the winner. Mean prestige is 1.
    """
    return pagerank.win_prestige(load(spark, data_dir, "games"))


def approx_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of players within two, three and four hops of each player.

    The counts include the player, and have a standard error of about 3%.
    """
    return distances.approx_reach(load(spark, data_dir, "games"))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's betweenness centrality.

    Extrapolates from the shortest paths between 256 randomly sampled players and all others.
    """
    return betweenness.approx_betweenness(load(spark, data_dir, "games"))
