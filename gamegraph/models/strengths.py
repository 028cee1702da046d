"""Fit player strengths jointly over all results with the Bradley-Terry model.

The strengths are maximum a posteriori estimates under a standard normal prior. They are found by
preconditioned conjugate gradients (Daniel 1967), with one pass over the opponent pairs per
iteration. All vectors stay distributed, and each pass collects only six scalars to the driver.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, tanh

from gamegraph.analytics.ratings import INITIAL_RATING
from gamegraph.graph.network import Network, network, own_value, sum_received
from gamegraph.operators.games import to_player_perspectives, get_scored_games
from gamegraph.plans.scratch import checkpoint, save_with_metrics

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 2000
# Trust region radius: the curvature estimate is only reliable within this distance.
_MAX_STEP = 1.0
# Floating-point precision of a gradient, relative to its curvature.
_ROUNDING_TOLERANCE = 1e-14


def fit_strengths(games: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return each player's ``games``, ``points`` and fitted strength as an Elo-scale ``rating``.

    The solver stops when no player's gradient exceeds the tolerance. The prior then guarantees
    that every strength is within that tolerance of the optimum.
    """
    edges = (
        to_player_perspectives(get_scored_games(games, once=True))
        .groupBy(col("opponent").alias("src"), col("name").alias("dst"))
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
    )
    with network(edges) as net:
        rating = INITIAL_RATING + col("strength") * (400 / math.log(10))
        ratings = net.result(
            _run_conjugate_gradient(net, tolerance).select(
                "name", rating.alias("rating")
            )
        )

    player_totals = net.edges.groupBy(col("dst").alias("name")).agg(
        F.sum("games").alias("games"), F.sum("points").alias("points")
    )
    return player_totals.join(ratings, "name")


def _run_conjugate_gradient(net: Network, tolerance: float) -> DataFrame:
    """Update each player's ``strength`` and search ``direction`` until convergence."""
    direction = col("direction")
    gradient = col("gradient")
    curvature = col("curvature")
    hessian_product = col("fade")
    derivatives = _derivatives()
    metric_exprs = {
        "error": F.max(F.abs(gradient) - _ROUNDING_TOLERANCE * curvature),
        "reach": F.max(F.abs(direction)),
        "slope": F.sum(direction * gradient),
        "bend": F.sum(direction * hessian_product),
        "overlap": F.sum(hessian_product * gradient / curvature),
        "overlap_fade": F.sum(hessian_product * hessian_product / curvature),
    }
    state = net.vertices.withColumns({"strength": lit(0.0), "direction": lit(0.0)})
    for iteration in range(1, _MAX_ITERATIONS + 1):
        grouped_messages = net.meet(state, "strength", "direction").groupBy("name")
        state, metrics = save_with_metrics(
            checkpoint, grouped_messages.agg(*derivatives), **metric_exprs
        )
        log.debug(
            "after %s passes the strengths are off by at most %s",
            iteration,
            metrics["error"],
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return state
        step, beta = _compute_step_sizes(metrics)
        state = state.select(
            "name",
            (col("strength") + step * direction).alias("strength"),
            ((gradient - step * hessian_product) / curvature + beta * direction).alias(
                "direction"
            ),
        )
    raise RuntimeError(
        f"the strengths are not within {tolerance} after {_MAX_ITERATIONS} passes"
    )


def _derivatives() -> list[Column]:
    """Build the per-player ``gradient``, ``curvature`` and Hessian-vector product (``fade``)."""
    advantage = tanh((col("receiver_strength") - col("strength")) / 2) / 2
    residual = col("points") - col("games") * (0.5 + advantage)
    variance = col("games") * (0.25 - advantage * advantage)
    direction_diff = col("receiver_direction") - col("direction")
    strength = own_value("strength")
    direction = own_value("direction")
    return [
        strength.alias("strength"),
        direction.alias("direction"),
        (sum_received(residual) - strength).alias("gradient"),
        (sum_received(variance) + 1).alias("curvature"),
        (sum_received(variance * direction_diff) + direction).alias("fade"),
    ]


def _compute_step_sizes(metrics: dict[str, float]) -> tuple[float, float]:
    """Return the clipped step size and the beta that keeps the next search direction conjugate."""
    if not metrics["bend"]:
        return 0.0, 0.0
    limit = _MAX_STEP / metrics["reach"]
    step = max(-limit, min(limit, metrics["slope"] / metrics["bend"]))
    return step, (step * metrics["overlap_fade"] - metrics["overlap"]) / metrics["bend"]
