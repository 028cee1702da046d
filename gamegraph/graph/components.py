"""Connected components of the opponent graph and strongly connected components of the win graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from gamegraph.graph.network import network, own_value
from gamegraph.graph.relations import (
    with_reverse_edges,
    loser_to_winner_edges,
    degrees,
    opponent_pairs,
    with_endpoint_values,
)
from gamegraph.graph.spreading import aggregate_messages, propagate
from gamegraph.operators.games import distinct_player_names
from gamegraph.operators.joins import lookup, salted_lookup
from gamegraph.plans.scratch import checkpoint, materialize, save_with_metrics


def connected_components(games: DataFrame) -> DataFrame:
    """Return each player's ``component`` (its smallest member name) and ``component_size``."""
    initial_labels = distinct_player_names(games).withColumn("label", col("name"))
    merged_labels = merge_connected_labels(
        initial_labels, opponent_pairs(games).drop("games")
    )
    return _label_components(merged_labels.withColumnRenamed("label", "group"))


def merge_connected_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge labels connected by undirected edges and return the new ``label`` for each ``name``.

    ``edges`` has ``src`` and ``dst`` columns and must not contain self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): vertices with the same minimum
    hash in their neighbourhood are merged, which shrinks the graph by a constant factor. Even a
    long chain therefore needs only O(log n) iterations, each cheaper than the last.
    """
    mappings = []
    edges, metrics = save_with_metrics(materialize, edges, edges=count("*"))
    while metrics["edges"]:
        mappings.append(materialize(_min_neighbour_labels(edges, seed=len(mappings))))
        edges, metrics = save_with_metrics(
            materialize, _contract_edges(edges, mappings[-1]), edges=count("*")
        )
    return reduce(
        lambda acc, mapping: _compose_labels(mapping, acc), [labels, *mappings][::-1]
    )


def strong_components(games: DataFrame) -> DataFrame:
    """Return each player's strongly connected ``component`` in the win graph, and its size.

    Each vertex is labelled with the minimum random priority among its ancestors and among its
    descendants. If the two match, it belongs to the component of the vertex with that priority.
    Members of a component always get the same label pair, so edges between different pairs are
    removed before the next iteration.
    """
    edges, metrics = save_with_metrics(
        materialize, loser_to_winner_edges(games).drop("games"), edges=count("*")
    )
    # Each player defaults to a singleton component until an iteration assigns one.
    assignments = [
        degrees(edges).select("name", struct(lit(0), col("name")).alias("group"))
    ]
    while metrics["edges"]:
        labels = _reachability_labels(edges, seed=len(assignments)).filter("may_cycle")
        is_assigned = col("ancestor") == col("descendant")
        component_id = struct(
            lit(len(assignments)), col("ancestor").cast("string").alias("name")
        )
        assignments.append(
            labels.filter(is_assigned).select("name", component_id.alias("group"))
        )
        unassigned = labels.filter(~is_assigned).select(
            "name", struct("ancestor", "descendant").alias("mark")
        )
        remaining_edges = (
            with_endpoint_values(edges, unassigned)
            .filter("src_mark = dst_mark")
            .select("src", "dst")
        )
        edges, metrics = save_with_metrics(
            materialize, remaining_edges, edges=count("*")
        )
    members = (
        reduce(DataFrame.union, assignments)
        .groupBy("name")
        .agg(F.max("group").alias("group"))
    )
    return _label_components(members)


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with its minimum-hash neighbour, or that neighbour's if its hash is lower.

    The second hop lets a hub and all its leaf neighbours converge in a single iteration.
    """

    def hash_vertex(col_name: str) -> Column:
        return xxhash64(col_name, lit(seed))

    min_neighbours = (
        with_reverse_edges(edges).groupBy("src").agg(min_by("dst", hash_vertex("dst")))
    )
    two_hop_paths = lookup(
        min_neighbours.toDF("name", "near"), min_neighbours.toDF("near", "far"), "near"
    )
    label = when(hash_vertex("far") < hash_vertex("near"), col("far")).otherwise(
        col("near")
    )
    return two_hop_paths.select("name", label.alias("label"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    label_cols = "src_label", "dst_label"
    cross_edges = with_endpoint_values(edges, mapping).filter("src_label != dst_label")
    return (
        cross_edges.select(least(*label_cols), greatest(*label_cols))
        .toDF("src", "dst")
        .distinct()
    )


def _compose_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap labels using a later contraction's mapping, leaving unmatched labels unchanged."""
    joined = lookup(labels, mapping.toDF("label", "new_label"), "label", "left")
    return joined.select("name", coalesce("new_label", "label").alias("label"))


def _reachability_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum ``ancestor`` and ``descendant`` priority for each vertex.

    Also sets ``may_cycle`` to false for vertices that cannot reach a cycle or be reached from one,
    which trims all trees and chains attached to the components in a single pass. Each vertex tracks
    its in-degree and out-degree among the untrimmed (live) vertices, so only vertices that change
    while live need to send messages.
    """
    is_self = col("own")
    is_forward = col("forward")
    in_degree = F.sum(when(is_self, col("live_in")).when(is_forward, col("turn")))
    out_degree = F.sum(when(is_self, col("live_out")).when(~is_forward, col("turn")))
    label_exprs = {
        "ancestor": F.min(when(is_self | is_forward, col("ancestor"))),
        "descendant": F.min(when(is_self | ~is_forward, col("descendant"))),
        "may_cycle": (in_degree > 0) & (out_degree > 0),
    }
    degree_delta = label_exprs["may_cycle"].cast("int") - own_value("may_cycle").cast(
        "int"
    )
    labels_changed = struct(*label_exprs.values()) != struct(
        *map(own_value, label_exprs)
    )
    should_send = own_value("may_cycle") & labels_changed
    state_exprs = {
        **label_exprs,
        "live_in": in_degree,
        "live_out": out_degree,
        "turn": degree_delta,
        "changed": should_send,
    }
    agg_exprs = [expr.alias(name) for name, expr in state_exprs.items()]
    initial_values = {
        "may_cycle": True,
        "live_in": 0,
        "live_out": 0,
        "turn": 1,
        "changed": True,
    }

    with network(with_reverse_edges(edges)) as graph:
        # Hashing a single 64-bit integer is injective, so priorities are random but unique.
        priority = xxhash64(lit(seed), monotonically_increasing_id())
        initial_state = checkpoint(
            graph.vertices.withColumn("ancestor", priority)
        ).withColumns(
            {
                "descendant": col("ancestor"),
                **{name: lit(v) for name, v in initial_values.items()},
            }
        )
        converged = propagate(
            graph, initial_state, col("changed"), aggregate_messages(*agg_exprs)
        )
        return graph.result(converged.select("name", *label_exprs))


def _label_components(members: DataFrame) -> DataFrame:
    members = materialize(members)
    components = members.groupBy("group").agg(
        F.min("name").alias("component"), count("*").alias("component_size")
    )
    return salted_lookup(members, group=components).drop("group")
