"""Distances between players: shortest win paths and approximate neighbourhood sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    count,
    element_at,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from gamegraph.graph.network import Network, network
from gamegraph.graph.relations import (
    with_reverse_edges,
    loser_to_winner_edges,
    opponent_pairs,
)
from gamegraph.graph.spreading import aggregate_messages, propagate
from gamegraph.operators.games import distinct_player_names
from gamegraph.plans.loops import chain

_SKETCH_ROW_WEIGHT = 20


def wins_to_title(games: DataFrame, players: DataFrame, title: str = "GM") -> DataFrame:
    """Find the shortest path of wins from each player to a holder of ``title``.

    ``hops`` is the path length and ``holder`` is the nearest title holder, with ties broken by
    smallest name. Both are null if no path exists. Uses a multi-source breadth-first search.
    """
    holders = players.filter(col("title") == title).select(
        col("username").alias("name")
    )
    with network(loser_to_winner_edges(games).drop("games")) as net:
        reachable = net.result(_find_nearest_origins(net, holders.distinct()))
    # Add title holders separately, since those with no wins or losses are not in the graph.
    distances = _as_origins(holders.distinct()).unionByName(
        reachable.filter("hops > 0")
    )
    return distinct_player_names(games).join(
        distances.withColumnRenamed("origin", "holder"), "name", "left"
    )


def _find_nearest_origins(net: Network, origins: DataFrame) -> DataFrame:
    """Return each reachable ``name`` with its nearest ``origin`` and the distance in ``hops``."""
    is_own = col("own")
    hops = col("hops") + (~is_own).cast("int")
    aggregates = (
        F.min(hops).alias("hops"),
        min_by("origin", struct(hops, "origin")).alias("origin"),
        (~bool_or(is_own)).alias("fresh"),
    )
    initial_state = _as_origins(origins).withColumn("fresh", lit(True))
    return propagate(
        net, initial_state, col("fresh"), aggregate_messages(*aggregates)
    ).drop("fresh")


def approx_reach(
    games: DataFrame, max_distance: int = 4, precision: int = 10
) -> DataFrame:
    """Estimate each player's neighbourhood sizes as ``within_2``, ``within_3``, and so on.

    The ``opponents`` count is exact. Each player keeps a HyperLogLog sketch of reachable players,
    including itself, and merges its neighbours' sketches once per iteration (Boldi, Rosa and Vigna
    2011). The standard error is about ``1.04 / sqrt(2 ** precision)``, and sketch size is bounded
    regardless of degree.
    """
    distances = range(2, max_distance + 1)
    previous_counts = first(when(col("own"), col("counts")), ignorenulls=True)
    merged_sketch = hll_union_agg("ball")
    estimate = greatest(
        hll_sketch_estimate(merged_sketch), element_at(previous_counts, -1)
    )
    aggregates = merged_sketch.alias("ball"), array_append(
        previous_counts, estimate
    ).alias("counts")

    with network(
        with_reverse_edges(opponent_pairs(games)).select("src", "dst"),
        load=_SKETCH_ROW_WEIGHT,
    ) as net:
        members = net.deliver(net.vertices.withColumn("member", xxhash64("name")))
        sketches = members.groupBy("name").agg(
            hll_sketch_agg("member", precision).alias("ball"),
            array(count("*")).alias("counts"),
        )

        def merge_sketches(state: DataFrame) -> DataFrame:
            return net.deliver(state).groupBy("name").agg(*aggregates)

        reach = net.result(
            chain(sketches, [merge_sketches] * len(distances)).drop("ball")
        )
    counts = col("counts")
    within_columns = [
        counts[distance - 1].alias(f"within_{distance}") for distance in distances
    ]
    return reach.select("name", (counts[0] - 1).alias("opponents"), *within_columns)


def _as_origins(names: DataFrame) -> DataFrame:
    return names.withColumns({"hops": lit(0), "origin": col("name")})
