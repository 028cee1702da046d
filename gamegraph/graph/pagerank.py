"""Two kinds of PageRank: importance in the game graph, and prestige from wins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from gamegraph.graph.model import PropertyGraph
from gamegraph.graph.network import Network, network, own_value, sum_received
from gamegraph.graph.relations import with_reverse_edges, loser_to_winner_edges
from gamegraph.graph.spreading import aggregate_messages, propagate
from gamegraph.plans.fixed_point import solve_fixed_point
from gamegraph.plans.loops import chain
from gamegraph.plans.scratch import save_with_metrics

RESET_PROBABILITY = 0.15
TOLERANCE = 0.05

# Prevents floating-point summation order from affecting whether a vertex is active.
_ROUNDING_EPSILON = 1e-12
_STEPS_PER_PASS = 6


def pagerank(
    graph: PropertyGraph, reset: float = RESET_PROBABILITY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the ``pagerank`` of each vertex ``id``; ranks sum to the number of vertices.

    A vertex propagates its latest rank delta while that delta exceeds ``tolerance``. Parallel
    edges and self-loops are included; dangling edges are ignored.
    """
    _check_parameters(reset, tolerance)
    vertex_ids = graph.vertices.select("id").dropna()
    is_active = col("gain") - tolerance > _ROUNDING_EPSILON
    delta = _sum_contributions("gain", reset)
    aggregates = (
        (own_value("value") + delta).alias("value"),
        delta.alias("gain"),
        own_value("total").alias("total"),
    )

    with network(graph.links(), vertex_ids, total_of="games") as net:
        initial_state = net.vertices.withColumns(
            {"value": lit(reset), "gain": lit(reset)}
        )
        ranks = propagate(
            net, initial_state, is_active, aggregate_messages(*aggregates)
        )
        return _normalise_ranks(net, ranks).toDF("id", "pagerank")


def win_prestige(
    games: DataFrame, reset: float = RESET_PROBABILITY, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each player's ``wins``, ``losses`` and ``prestige``.

    Prestige is converged PageRank on the loser-to-winner graph. Undefeated players are sinks whose
    rank is redistributed uniformly. That only scales the solution, so it is omitted from the
    iteration and accounted for by normalising prestige to a mean of 1.
    """
    _check_parameters(reset, tolerance)
    aggregates = (reset + _sum_contributions("value", reset)).alias("value"), own_value(
        "total"
    ).alias("total")

    with network(loser_to_winner_edges(games), total_of="games") as net:

        def update_ranks(state: DataFrame) -> DataFrame:
            return net.deliver(state).groupBy("name").agg(*aggregates)

        initial_state = net.vertices.select("name", "total", lit(1.0).alias("value"))
        run_pass = partial(chain, steps=[update_ranks] * _STEPS_PER_PASS)
        ranks = _normalise_ranks(
            net, solve_fixed_point(initial_state, run_pass, tolerance)
        )

    loss_flag = col("forward").cast("int")
    win_loss_counts = (
        with_reverse_edges(net.edges)
        .groupBy(col("src").alias("name"))
        .agg(
            F.sum(col("games") * (1 - loss_flag)).alias("wins"),
            F.sum(col("games") * loss_flag).alias("losses"),
        )
    )
    return win_loss_counts.join(ranks.toDF("name", "prestige"), "name")


def _sum_contributions(column: str, reset: float) -> Column:
    """Return the damped sum of ``column``, weighted by each edge's share of its sender's games."""
    return (1 - reset) * sum_received(col(column) * col("games") / col("total"))


def _normalise_ranks(net: Network, ranks: DataFrame) -> DataFrame:
    ranks, metrics = save_with_metrics(
        net.result, ranks.select("name", "value"), mean=avg("value")
    )
    return ranks.select("name", col("value") / (metrics["mean"] or 1.0))


def _check_parameters(reset: float, tolerance: float) -> None:
    if not tolerance >= 0:
        raise ValueError(f"the tolerance must be at least 0, not {tolerance}")
    if not 0 < reset <= 1:
        raise ValueError(
            f"the reset probability must be above 0 and at most 1, not {reset}"
        )
