"""Cluster players by the openings they play and recommend openings popular in their cluster."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from gamegraph.functions import utc
from gamegraph.functions.text import opening_family, opening_root
from gamegraph.models import TRAINING_END
from gamegraph.operators.games import appearances
from gamegraph.operators.joins import lookup
from gamegraph.operators.ranking import top_per_group
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.plans.scratch import materialize, save_with_metrics, scratch_path
from gamegraph.sources.tables import read_written_table, write_table

_MAX_ITERATIONS = 2000

# Cluster scores are shrunk towards the global rate as if there were this many more average players.
_PRIOR_PLAYERS = 10


def cluster_styles(
    games: DataFrame, num_clusters: int = 6, min_games: int = 10, seed: int = 0
) -> DataFrame:
    """Return each regular player's ``cluster`` by opening shares and ``distance`` to its centroid."""
    counts = materialize(
        appearances(games, opening_root().alias("root"))
        .filter("name IS NOT NULL AND root != ''")
        .groupBy("name", "root")
        .count()
    )
    opening_shares = materialize(_with_shares(counts).filter(col("games") >= min_games))
    assignments = _assign_clusters(opening_shares, num_clusters, seed)
    clustered_shares = lookup(opening_shares, assignments, "name")

    # Sizes and norms have one row per cluster, so they are safe to broadcast.
    sizes = broadcast(assignments.groupBy("cluster").agg(count("*").alias("size")))
    sums = clustered_shares.groupBy("cluster", "root").agg(
        F.sum("share").alias("total")
    )
    centroids = materialize(
        sums.join(sizes, "cluster").withColumn("mean", expr("total / size"))
    )
    share, mean = col("share"), col("mean")
    norms = broadcast(
        centroids.groupBy("cluster").agg(F.sum(mean * mean).alias("norm"))
    )
    # The centroid's squared norm accounts for the opening roots that a player has never played.
    squared_distance = F.max("norm") + F.sum(share * (share - 2 * mean))
    return (
        lookup(clustered_shares, centroids, ["cluster", "root"])
        .join(norms, "cluster")
        .groupBy("name", "games", "cluster")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def recommend_openings(
    games: DataFrame,
    top_n: int = 5,
    num_clusters: int = 8,
    training_end: datetime = TRAINING_END,
    seed: int = 0,
) -> DataFrame:
    """Recommend to each player the unplayed opening families most popular in their cluster.

    ``score`` is the smoothed fraction of the cluster's players who have played the family. For a
    player with n played families, only the cluster's top ``n + top_n`` need to be considered,
    which avoids a cross join of players and families.
    """
    training_games = games.filter(col("ended_at") < utc.timestamp_literal(training_end))
    family_counts = materialize(
        appearances(training_games, opening_family().alias("family"))
        .filter("name IS NOT NULL AND family != ''")
        .groupBy("name", "family")
        .count()
    )
    opening_shares = _with_shares(family_counts).withColumn(
        "root", opening_root("family")
    )
    assignments = _assign_clusters(opening_shares, num_clusters, seed)
    ranking = _rank_families_by_cluster(
        lookup(family_counts, assignments, "name"), assignments, num_clusters
    )

    ranks = explode(sequence(lit(1), col("count") + top_n)).alias("rank")
    candidates = assignments.join(family_counts.groupBy("name").count(), "name").select(
        "name", "cluster", ranks
    )
    unplayed = lookup(candidates, ranking, ["cluster", "rank"]).join(
        family_counts, ["name", "family"], "left_anti"
    )
    recommendations = top_per_group(unplayed, ["name"], ["rank"], top_n)
    return recommendations.select("name", "place", "family", "score")


def _with_shares(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("name").agg(F.sum("count").alias("games"))
    return lookup(counts, totals, "name").withColumn(
        "share", col("count") / col("games")
    )


def _assign_clusters(
    opening_shares: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Assign each ``name`` a ``cluster`` using k-means on its ``share`` of each ``root``."""
    roots = opening_shares.select("root").distinct()
    indexed_roots = SlicedWindow([], ["root"]).total_before(roots, lit(1), "axis")
    root_index, metrics = save_with_metrics(
        materialize, indexed_roots, roots=count("*")
    )
    if not metrics["roots"]:
        return opening_shares.select("name", lit(0).alias("cluster"))
    shares = (
        lookup(opening_shares, root_index, "root")
        .groupBy("name", "axis")
        .agg(F.sum("share").alias("share"))
    )
    vectors = _build_sparse_vectors(shares, metrics["roots"])
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
    ).fit(vectors)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"the styles have not settled in {_MAX_ITERATIONS} passes")
    return materialize(model.transform(vectors).select("name", "cluster"))


def _build_sparse_vectors(shares: DataFrame, size: int) -> DataFrame:
    """Build a sparse ``features`` vector of each ``name``'s shares, indexed by ``axis``.

    No built-in function creates a sparse vector, so its fields are written as a struct and read
    back as a `VectorUDT`.
    """
    entries = sort_array(collect_list(struct("axis", "share")))
    fields = struct(
        lit(0).cast("byte").alias("type"),
        lit(size).alias("size"),
        entries["axis"].cast("array<int>").alias("indices"),
        entries["share"].alias("values"),
    )
    vectors = (
        shares.groupBy("name")
        .agg(fields.alias("features"))
        .sortWithinPartitions("name")
    )
    spark = shares.sparkSession
    schema = StructType().add("name", "string")
    write_table(vectors, path := scratch_path(spark, "vectors"))
    return read_written_table(spark, path, schema.add("features", VectorUDT()))


def _rank_families_by_cluster(
    family_counts: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each family's ``score`` and ``rank`` in every ``cluster``, even if unplayed there."""
    sizes = dict(assignments.groupBy("cluster").count().collect())
    global_rate = count("*") / max(sum(sizes.values()), 1)
    scores = [
        (count_if(col("cluster") == cluster_id) + _PRIOR_PLAYERS * global_rate)
        / (sizes.get(cluster_id, 0) + _PRIOR_PLAYERS)
        for cluster_id in range(num_clusters)
    ]
    families = family_counts.groupBy("family").agg(array(*scores).alias("scores"))
    cluster_scores = families.select(
        "family", posexplode("scores").alias("cluster", "score")
    )
    rank_window = SlicedWindow(["cluster"], [-col("score"), "family"])
    return rank_window.total_before(cluster_scores, lit(1), "ahead").withColumn(
        "rank", col("ahead") + 1
    )
