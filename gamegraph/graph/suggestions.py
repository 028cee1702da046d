"""Suggest new opponents from each player's two-hop neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from gamegraph.graph.relations import (
    with_reverse_edges,
    degrees,
    opponent_pairs,
    with_endpoint_values,
)
from gamegraph.operators.ranking import top_per_group
from gamegraph.plans.scratch import materialize, save_with_metrics
from gamegraph.plans.shaping import task_count
from gamegraph.session import get_shuffle_partitions


def suggest_opponents(
    games: DataFrame, places: int = 5, degree_threshold: int = 1000
) -> DataFrame:
    """Return each player's unplayed ``candidate``s with the most ``shared`` opponents.

    Accounts with more than ``degree_threshold`` opponents play indiscriminately, so they carry no
    similarity signal and don't count as shared. They can still receive and appear in suggestions.
    Every other player has a bounded adjacency list (``circle``), shuffled as a single array. Each
    list is replicated to all its members, so it stores numeric ids, and names are joined back only
    for the final suggestions.
    """
    pairs = materialize(opponent_pairs(games).drop("games"))
    players = _index_players(pairs, degree_threshold)
    edges = _index_edges(pairs, players)
    num_paths = F.sum(size("circle").cast("long") * size("circle"))
    adjacency, metrics = save_with_metrics(
        materialize, _adjacency_lists(edges), paths=num_paths
    )
    low_degree = _low_degree_candidates(adjacency, metrics["paths"] or 0)
    high_degree = _high_degree_candidates(adjacency, edges)
    return _resolve_player_names(
        _top_unplayed_candidates(low_degree, places).union(
            _top_unplayed_candidates(high_degree, places)
        ),
        players,
    )


def _index_players(pairs: DataFrame, degree_threshold: int) -> DataFrame:
    """Assign each ``name`` an order-preserving ``id`` and flag high-degree players as ``busy``."""
    is_high_degree = (col("opponents") > degree_threshold).alias("busy")
    sorted_players = degrees(pairs).select("name", is_high_degree).orderBy("name")
    return materialize(sorted_players.withColumn("id", monotonically_increasing_id()))


def _index_edges(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Return symmetric edges with ids ``src`` and ``dst``, plus ``src_busy`` and ``dst_busy``."""
    indexed_pairs = with_endpoint_values(
        pairs, players.select("name", struct("id", "busy").alias("player"))
    )
    edges = with_reverse_edges(
        materialize(indexed_pairs.select("src_player", "dst_player").toDF("src", "dst"))
    )
    return edges.select("src.*", "dst.*").toDF("src", "src_busy", "dst", "dst_busy")


def _adjacency_lists(edges: DataFrame) -> DataFrame:
    """Build an adjacency list for each low-degree player.

    Repartitions first, because map-side aggregation would save little and sort entire input splits.
    """
    by_source = edges.filter("NOT src_busy").repartition("src").groupBy("src")
    return by_source.agg(
        sort_array(collect_list("dst")).alias("circle"),
        collect_list(when(col("dst_busy"), col("dst"))).alias("exhibitions"),
    )


def _low_degree_candidates(adjacency: DataFrame, num_paths: int) -> DataFrame:
    """Generate candidates for low-degree players.

    Each appears in a bounded number of adjacency lists, which one task can explode and count. The
    lists are far smaller than the ``num_paths`` rows they explode to, so Spark must not coalesce
    their partitions.
    """
    num_tasks = max(
        get_shuffle_partitions(adjacency.sparkSession),
        task_count(adjacency.sparkSession, num_paths),
    )
    members = array_append(array_except("circle", "exhibitions"), col("src"))
    has_played = (col("player") == col("src")).alias("met")
    replicated = adjacency.withColumn("player", explode(members)).select(
        "player", "circle", has_played
    )
    partitioned = replicated.repartition(num_tasks, "player")
    return partitioned.select("player", explode("circle").alias("candidate"), "met")


def _high_degree_candidates(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Generate candidates for high-degree players.

    Each may appear in most adjacency lists, so its candidates are counted across multiple tasks.
    """
    candidates = adjacency.withColumn("player", explode("exhibitions")).select(
        "player", explode("circle").alias("candidate"), lit(False).alias("met")
    )
    return candidates.union(edges.filter("src_busy").select("src", "dst", lit(True)))


def _top_unplayed_candidates(candidate_pairs: DataFrame, places: int) -> DataFrame:
    candidates = (
        candidate_pairs.filter("player != candidate")
        .groupBy("player", "candidate")
        .agg(count("*").alias("shared"), bool_or("met").alias("met"))
        .filter("NOT met")
    )
    top_candidates = top_per_group(
        candidates, ["player"], [desc("shared"), "candidate"], places
    )
    return top_candidates.select("player", "place", "candidate", "shared")


def _resolve_player_names(suggestions: DataFrame, players: DataFrame) -> DataFrame:
    for key in ("candidate", "player"):
        suggestions = suggestions.join(
            players.select("id", "name").toDF(key, f"{key}_name"), key
        )
    return suggestions.selectExpr(
        "player_name AS name", "place", "candidate_name AS candidate", "shared"
    )
