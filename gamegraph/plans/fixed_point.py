"""Solve ``x = update(x)`` for a vector with one entry per player, stored in a DataFrame.

Plain fixed-point iteration needs hundreds of passes over the games when updates propagate slowly.
Anderson acceleration (Anderson 1965; Walker and Ni 2011) computes the next estimate as the linear
combination of recent estimates that minimizes the residual. The vectors stay distributed; only
their inner products, a few numbers per iteration, are collected to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    col,
    concat,
    first,
    greatest,
    lit,
)

from gamegraph.functions.vectors import dot, vector_sum
from gamegraph.plans.loops import Step
from gamegraph.plans.scratch import checkpoint, save_with_metrics

log = logging.getLogger(__name__)

_HISTORY_SIZE = 8
_RIDGE = 1e-10
_DIVERGENCE_FACTOR = 4.0


class _AndersonAccelerator:
    """Computes mixing weights for the history of estimates and residuals, ordered newest first."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))

    def weights(self, latest_products: list[float]) -> np.ndarray:
        """Return the estimate weights, then the residual weights, for the latest inner products."""
        size = min(len(self._products) + 1, _HISTORY_SIZE)
        gram_matrix = np.pad(self._products, (1, 0))[:size, :size]
        gram_matrix[0, :] = gram_matrix[:, 0] = latest_products[:size]
        squared_norms = np.diag(gram_matrix)
        weights = np.zeros(_HISTORY_SIZE)
        if squared_norms[0] > _DIVERGENCE_FACTOR * squared_norms.min():
            # Diverging: reset the history and take a damped step from the best estimate so far.
            self._products = np.zeros((0, 0))
            weights[squared_norms.argmin()] = 1.0
            return np.concatenate([weights, weights / 2])
        self._products = gram_matrix
        norms = np.sqrt(squared_norms)
        cosines = gram_matrix / np.outer(norms, norms) + _RIDGE * np.eye(size)
        coefficients = np.linalg.solve(cosines, 1 / norms) / norms
        weights[:size] = coefficients / coefficients.sum()
        return np.concatenate([weights, weights])


def solve_fixed_point(
    initial_df: DataFrame, update: Step, tolerance: float, max_passes: int = 1000
) -> DataFrame:
    """Iterate ``update`` until convergence and return the final ``name`` and ``value`` rows.

    ``update`` takes and returns ``name`` and ``value`` rows for the same set of names. It also
    receives any other columns of ``initial_df``, unchanged. Iteration stops when no value changes
    by more than ``tolerance``, which is relative for magnitudes above 1 and absolute otherwise.
    """
    static_cols = initial_df.drop("name", "value").columns
    state_cols = "guess", "value", "guesses", "residuals"
    estimate, value, estimates, residuals = map(col, state_cols)
    merge_exprs = [
        first(column, ignorenulls=True).alias(column)
        for column in (*static_cols, *state_cols)
    ]
    history_exprs = (
        F.slice(array_prepend(estimates, estimate), 1, _HISTORY_SIZE).alias("guesses"),
        F.slice(array_prepend(residuals, value - estimate), 1, _HISTORY_SIZE).alias(
            "residuals"
        ),
    )
    metric_exprs = {
        "products": vector_sum("residuals", _HISTORY_SIZE, weight="residuals[0]"),
        "change": F.max(F.abs(residuals[0]) / greatest(F.abs(estimates[0]), lit(1.0))),
    }
    next_estimate = dot(concat(estimates, residuals), "weights")
    zeros = array_repeat(lit(0.0), _HISTORY_SIZE)
    state = initial_df.withColumnRenamed("value", "guess").withColumns(
        {"guesses": zeros, "residuals": zeros}
    )
    accelerator = _AndersonAccelerator()
    for pass_number in range(1, max_passes + 1):
        updated = update(state.select("name", *static_cols, estimate.alias("value")))
        # Use a union, because a join would square Spark's size estimate for the state on each pass.
        grouped = state.unionByName(updated, allowMissingColumns=True).groupBy("name")
        state = grouped.agg(*merge_exprs).select("name", *static_cols, *history_exprs)
        state, metrics = save_with_metrics(checkpoint, state, **metric_exprs)
        log.debug(
            "pass %s changed the values by up to %s", pass_number, metrics["change"]
        )
        if (metrics["change"] or 0.0) <= tolerance:
            return state.select("name", (estimates[0] + residuals[0]).alias("value"))
        weights = lit(accelerator.weights(metrics["products"]).tolist())
        state = state.withColumn("weights", weights).withColumn("guess", next_estimate)
    raise RuntimeError(f"no fixed point within {tolerance} after {max_passes} passes")
