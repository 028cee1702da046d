"""Three-player motifs: opponent triangles and win cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_divide,
    when,
)

from gamegraph.graph.relations import (
    with_reverse_edges,
    degrees,
    opponent_pairs,
    with_endpoint_values,
)
from gamegraph.operators.games import to_player_perspectives, get_scored_games
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import materialize


def triangles(pairs: DataFrame, weight: str) -> DataFrame:
    """Enumerate the triangles (``a``, ``b``, ``c``) of a graph with one edge per vertex pair.

    ``ab``, ``bc`` and ``ca`` are the edge weights, negated where the input edge has the opposite
    direction. Edges are oriented from lower to higher degree, which bounds each adjacency list at
    ``sqrt(2 * num_edges)`` entries and gives hubs the shortest lists. Triangles are found by
    intersecting two lists, so open wedges are never generated.
    """
    is_ascending = struct("src_opponents", "src") < struct("dst_opponents", "dst")
    signed_weight = when(col("forward"), col(weight)).otherwise(-col(weight))
    ranked_edges = with_endpoint_values(pairs, degrees(pairs)).withColumn(
        "ascends", is_ascending
    )
    oriented_edges = with_reverse_edges(ranked_edges).filter("forward = ascends")
    neighbour_weights = map_from_entries(collect_list(struct("dst", signed_weight)))
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(neighbour_weights.alias("above"))
    )
    ab_edges = adjacency.toDF("a", "above_a").select(
        "*", explode("above_a").alias("b", "ab")
    )
    common_neighbours = array_intersect(map_keys("above_a"), map_keys("above_b"))
    triangle_rows = lookup(ab_edges, adjacency.toDF("b", "above_b"), "b").withColumn(
        "c", explode(common_neighbours)
    )
    bc = col("above_b")[col("c")]
    ac = col("above_a")[col("c")]
    return triangle_rows.select("a", "b", "c", "ab", bc.alias("bc"), (-ac).alias("ca"))


def clustering(games: DataFrame) -> DataFrame:
    """Return each player's ``opponents`` and ``triangles`` counts and ``clustering`` coefficient."""
    pairs = materialize(opponent_pairs(games))
    triangle_vertices = triangles(pairs, "games").select(
        explode(array("a", "b", "c")).alias("name")
    )
    triangle_counts = triangle_vertices.groupBy("name").agg(
        count("*").alias("triangles")
    )
    max_triangles = col("opponents") * (col("opponents") - 1.0) / 2
    return (
        degrees(pairs)
        .join(triangle_counts, "name", "left")
        .fillna(0, "triangles")
        .withColumn(
            "clustering", coalesce(try_divide("triangles", max_triangles), lit(0.0))
        )
    )


def win_cycles(games: DataFrame) -> DataFrame:
    """Find 3-cycles where each player has a winning margin over the next, smallest name first."""
    player_games = to_player_perspectives(get_scored_games(games)).filter(
        "name < opponent"
    )
    margins = player_games.groupBy(
        col("name").alias("src"), col("opponent").alias("dst")
    ).agg(F.sum((col("points") * 2 - 1).cast("long")).alias("margin"))
    triangle_rows = triangles(materialize(margins.filter("margin != 0")), "margin")
    ab, bc, ca = col("ab"), col("bc"), col("ca")
    cycle = when(
        least(ab, bc, ca) > 0, _canonical_cycle(["a", "b", "c"], [ab, bc, ca])
    ).when(greatest(ab, bc, ca) < 0, _canonical_cycle(["a", "c", "b"], [-ca, -bc, -ab]))
    return triangle_rows.select(cycle.alias("cycle")).dropna().select("cycle.*")


def _canonical_cycle(players: list[str], margins: list[Column]) -> Column:
    """Rotate a cycle so that it starts at its smallest name."""
    field_names = (
        "player_a",
        "player_b",
        "player_c",
        "margin_ab",
        "margin_bc",
        "margin_ca",
    )
    rotations = []
    for i in range(3):
        values = [*map(col, players[i:] + players[:i]), *margins[i:], *margins[:i]]
        rotations.append(
            struct(*[value.alias(name) for value, name in zip(values, field_names)])
        )
    return least(*rotations)
