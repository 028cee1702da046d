"""Community detection by label propagation, and k-core decomposition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline_outer,
    least,
    lit,
    min_by,
    struct,
    when,
)

from gamegraph.graph.network import network, own_value
from gamegraph.graph.relations import with_reverse_edges, opponent_pairs
from gamegraph.graph.spreading import propagate
from gamegraph.operators.joins import salted_lookup
from gamegraph.plans.loops import chain


def detect_communities(games: DataFrame, iterations: int = 5) -> DataFrame:
    """Run label propagation and return each player's ``community`` and ``community_size``.

    Each player's initial label is their name. In each iteration, every game counts as a vote for
    the opponent's label, and players adopt the label with the most votes. Ties go to the smallest.
    """
    top_label = min_by("community", struct(-col("votes"), "community")).alias(
        "community"
    )

    with network(with_reverse_edges(opponent_pairs(games)).drop("forward")) as graph:

        def update_labels(labels: DataFrame) -> DataFrame:
            messages = graph.deliver(labels).filter(~col("own"))
            votes = messages.groupBy("name", "community").agg(
                F.sum("games").alias("votes")
            )
            return votes.groupBy("name").agg(top_label)

        initial_labels = graph.vertices.select("name", col("name").alias("community"))
        labels = graph.result(chain(initial_labels, [update_labels] * iterations))

    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return salted_lookup(labels, community=sizes).select(
        "name", "community", "community_size"
    )


def core_numbers(games: DataFrame) -> DataFrame:
    """Return each player's number of ``opponents`` and exact ``core_number``.

    The core number is the largest k such that the player belongs to a subgraph of minimum degree k.
    Each upper bound starts at the degree and is lowered to the h-index of the neighbours' bounds
    until convergence (Montresor, De Pellegrini and Miorandi 2013).

    Each player stores a histogram (``tally``) of neighbour counts per bound (``level``), so only
    deltas are sent. Even for a hub, the number of bins is at most about the square root of the
    edge count.
    """
    is_self = col("own")
    bound = col("bound")
    count = col("count")
    changed = ~bound.eqNullSafe(col("before"))
    deltas = array(
        _histogram_entry(bound, lit(1)), _histogram_entry(col("before"), lit(-1))
    )
    entries = inline_outer(when(is_self, col("tally")).otherwise(deltas))
    # Cap stored levels at the player's own bound, since all higher levels are equivalent.
    level = when(is_self, least("level", bound)).otherwise(col("level")).alias("level")
    level_aggs = F.sum(count).alias("count"), own_value("bound").alias("before")
    cumulative_count = F.sum(count).over(
        Window.partitionBy("name").orderBy(desc("level"))
    )
    vertex_aggs = (
        F.sum(count).alias("opponents"),
        F.max(when(count != 0, least("level", "support"))).alias("bound"),
        F.max("before").alias("before"),
        collect_list(when(count != 0, _histogram_entry(col("level"), count))).alias(
            "tally"
        ),
    )

    def update_bounds(messages: DataFrame) -> DataFrame:
        by_level = messages.select("name", is_self, bound, entries).groupBy(
            "name", level
        )
        histogram = by_level.agg(*level_aggs).filter("level IS NOT NULL")
        return (
            histogram.withColumn("support", cumulative_count)
            .groupBy("name")
            .agg(*vertex_aggs)
        )

    with network(
        with_reverse_edges(opponent_pairs(games)).select("src", "dst")
    ) as graph:
        initial_state = graph.vertices.withColumns(
            {"bound": col("degree"), "before": lit(None), "tally": lit(None)}
        )
        converged = propagate(graph, initial_state, changed, update_bounds)
        core_number = bound.cast("int").alias("core_number")
        return graph.result(converged.select("name", "opponents", core_number))


def _histogram_entry(level: Column, count: Column) -> Column:
    return struct(level.cast("long").alias("level"), count.cast("long").alias("count"))
