"""Estimate each player's betweenness centrality.

Runs Brandes' algorithm on the full graph from a random sample of source players simultaneously,
then extrapolates (Brandes and Pich 2007). Each row stores one player's values for a ``batch`` of
sources as an array, so each edge sends one message per batch instead of one per source.

A source's contribution to the sum of all estimates is the total length of its paths. This is zero
for an isolated pair and largest at the end of a long chain, so sources are sampled in proportion
to an upper bound on it, stratified by component and by distance from the component's centre.
"""

from __future__ import annotations

import json
from functools import reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    lit,
    signum,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gamegraph.functions.vectors import dot, vector_sum
from gamegraph.graph.network import Network, network, own_value
from gamegraph.graph.relations import with_reverse_edges, opponent_pairs
from gamegraph.graph.spreading import aggregate_messages, propagate
from gamegraph.operators.joins import salted_lookup
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.plans.scratch import checkpoint, materialize, save_with_metrics

_SOURCES_PER_BATCH = 32
_KEY = ["name", "batch"]


def approx_betweenness(
    games: DataFrame, sources: int = 256, sum_error: float = 0.02, seed: int = 0
) -> DataFrame:
    """Estimate each player's normalised betweenness centrality in the opponent graph.

    Initially samples about ``sources`` players, for a per-row standard error of at most roughly
    ``0.5 / sqrt(sources)``. The sample grows until the measured relative standard error of the sum
    of all rows is at most ``sum_error``. The result is exact if ``sources`` is at least the number
    of players.
    """
    edges = with_reverse_edges(opponent_pairs(games)).select("src", "dst")
    with network(edges, load=max(1, sources // 16)) as graph:
        num_vertices = graph.vertices.count()
        candidates = _source_candidates(graph)
        while True:
            source_names, inclusion_probs = _sample_sources(candidates, sources, seed)
            levels = _bfs_levels(graph, _start(graph, source_names))
            error = _relative_error(
                _path_lengths(levels, len(source_names)), inclusion_probs
            )
            if error <= sum_error:
                break
            sources = ceil(sources * max(2, min(error / max(sum_error, 1e-9), 4) ** 2))

        dependencies = _accumulate_path_counts(graph, levels, 1 / inclusion_probs)
        zero_scores = graph.vertices.select("name", lit(0.0).alias("carried"))
        by_player = reduce(DataFrame.union, dependencies, zero_scores).groupBy("name")
        num_pairs = float(max(1, (num_vertices - 1) * (num_vertices - 2)))
        return graph.result(
            by_player.agg((F.sum("carried") / num_pairs).alias("betweenness"))
        )


def _source_candidates(graph: Network) -> DataFrame:
    """Return the players in components of size three or more, each with a sampling ``weight``.

    ``before`` is the cumulative weight of the preceding rows. Weights use each player's distance
    from the highest-degree vertex in its component: by the triangle inequality, the shortest path
    between two players is at most the sum of their two distances.
    """
    next_label = col("mark").withField(
        "hops", col("mark.hops") + (~col("own")).cast("int")
    )
    agg_exprs = F.min(next_label).alias("mark"), (
        F.min(next_label) != own_value("mark")
    ).alias("changed")
    centre = struct((-col("degree")).alias("rank"), "name").alias("centre")
    initial_label = struct(centre, lit(0).alias("hops")).alias("mark")
    initial_state = graph.vertices.select(
        "name", initial_label, lit(True).alias("changed")
    )
    converged = propagate(
        graph, initial_state, col("changed"), aggregate_messages(*agg_exprs)
    )
    flattened = converged.select("name", "mark.centre.name", "mark.hops")
    distances = graph.result(flattened.toDF("name", "centre", "hops"))

    component_stats = distances.groupBy("centre").agg(
        count("*").alias("size"), avg("hops").alias("mean")
    )
    weight = (col("size") - 2) * (col("hops") + col("mean"))
    weighted = salted_lookup(
        distances, centre=component_stats.filter("size > 2")
    ).withColumn("weight", weight)
    sampling_window = SlicedWindow(
        [], ["size", "centre", "hops", xxhash64("name"), "name"]
    )
    return materialize(sampling_window.total_before(weighted, "weight", "before"))


def _sample_sources(
    candidates: DataFrame, sources: int, seed: int
) -> tuple[list[str], np.ndarray]:
    """Select sources by systematic sampling with probability proportional to weight.

    Returns at most ``sources`` names in sampling order, and their inclusion probabilities.
    """
    num_candidates, total_weight = candidates.agg(count("*"), F.sum("weight")).first()
    if num_candidates <= sources:
        return [row.name for row in candidates.collect()], np.ones(num_candidates)
    interval = total_weight / sources
    offset = np.random.default_rng(seed).random()
    lower_bound = col("before") / interval + offset
    is_sampled = floor(lower_bound + col("weight") / interval) > floor(lower_bound)
    sample = sorted(
        candidates.filter(is_sampled).select("before", "name", "weight").collect()
    )
    return [row.name for row in sample], np.minimum(
        [row.weight / interval for row in sample], 1
    )


def _start(graph: Network, source_names: list[str]) -> DataFrame:
    """Build BFS level 0, with a one-hot path count vector for each source."""
    one_hot = np.eye(_SOURCES_PER_BATCH).tolist()
    rows = [
        (name, i // _SOURCES_PER_BATCH, one_hot[i % _SOURCES_PER_BATCH])
        for i, name in enumerate(source_names)
    ]
    schema = "name string, batch int, paths array<double>"
    return graph.vertices.sparkSession.createDataFrame(rows, schema)


def _path_lengths(levels: list[DataFrame], sources: int) -> np.ndarray:
    """For each source, sum the number of intermediate vertices to every reachable player."""
    reached = transform("paths", signum).alias("reached")
    intermediate_counts = [
        level.select("batch", reached, lit(i).alias("inner"))
        for i, level in enumerate(levels[2:], 1)
    ]
    lengths = np.zeros((ceil(sources / _SOURCES_PER_BATCH), _SOURCES_PER_BATCH))
    if intermediate_counts:
        by_batch = reduce(DataFrame.union, intermediate_counts).groupBy("batch")
        for batch, totals in by_batch.agg(
            vector_sum("reached", _SOURCES_PER_BATCH, "inner")
        ).collect():
            lengths[batch] = totals
    return lengths.ravel()[:sources]


def _relative_error(lengths: np.ndarray, inclusion_probs: np.ndarray) -> float:
    """Estimate the relative standard error of the total using successive differences."""
    estimates = lengths / inclusion_probs
    is_random = inclusion_probs < 1
    variance = (
        np.sum(
            (1 - inclusion_probs[is_random][1:]) * np.diff(estimates[is_random]) ** 2
        )
        / 2
    )
    return float(np.sqrt(variance) / max(estimates.sum(), 1))


def _bfs_levels(graph: Network, initial_level: DataFrame) -> list[DataFrame]:
    """Run a multi-source BFS, returning each level's shortest path counts in ``paths``.

    A neighbour already visited from a source must be in one of the last two levels. Those levels
    contribute negative infinity at that source's index, so a single sum both counts paths and
    masks visited vertices.
    """
    visited_mask = transform(
        "paths", lambda n: when(n > 0, float("-inf")).otherwise(0.0)
    )
    path_counts = transform(
        vector_sum("paths", _SOURCES_PER_BATCH), lambda n: greatest(n, lit(0.0))
    )
    levels = [checkpoint(initial_level)]
    while True:
        messages = graph.deliver(levels[-1]).filter(~col("own")).select(*_KEY, "paths")
        with_masks = reduce(
            DataFrame.union,
            [prev.select(*_KEY, visited_mask) for prev in levels[-2:]],
            messages,
        )
        frontier = (
            with_masks.groupBy(*_KEY)
            .agg(path_counts.alias("paths"))
            .filter("array_max(paths) > 0")
        )
        level, metrics = save_with_metrics(checkpoint, frontier, rows=count("*"))
        if not metrics["rows"]:
            return levels
        levels.append(level)


def _accumulate_path_counts(
    graph: Network, levels: list[DataFrame], weights: np.ndarray
) -> list[DataFrame]:
    """Run Brandes' backward pass, returning each intermediate level's dependency scores.

    ``beyond`` is a player's dependency per shortest path arriving from a source. ``carried`` is
    the player's total dependency, with each source scaled by its weight.
    """
    zero, paths = lit(0.0), col("paths")
    zero_vector = array_repeat(zero, _SOURCES_PER_BATCH)
    message = zip_with(
        paths,
        "beyond",
        lambda n, dependency: when(n > 0, 1 / n + dependency).otherwise(zero),
    )
    weights_by_batch = (
        np.pad(weights, (0, -len(weights) % _SOURCES_PER_BATCH))
        .reshape(-1, _SOURCES_PER_BATCH)
        .tolist()
    )
    source_weights = from_json(
        lit(json.dumps(weights_by_batch)), "array<array<double>>"
    )[col("batch")]
    total_dependency = dot(
        zip_with(paths, source_weights, lambda n, weight: n * weight), "beyond"
    )
    frontier = levels[-1].withColumn("beyond", zero_vector)
    dependencies = []
    for level in reversed(levels[1:-1]):
        messages = graph.deliver(frontier.select(*_KEY, message.alias("offer"))).filter(
            ~col("own")
        )
        message_sums = messages.groupBy(*_KEY).agg(
            vector_sum("offer", _SOURCES_PER_BATCH).alias("beyond")
        )
        joined = level.join(message_sums, _KEY, "left")
        frontier = checkpoint(
            joined.withColumn("beyond", coalesce("beyond", zero_vector))
        )
        dependencies.append(frontier.select("name", total_dependency.alias("carried")))
    return dependencies
