"""Player embeddings that place players with similar graph neighbourhoods close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log1p,
    sequence,
    signum,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from gamegraph.functions.vectors import dot, vector_sum
from gamegraph.graph.network import network
from gamegraph.graph.relations import with_reverse_edges, opponent_pairs
from gamegraph.plans.loops import chain
from gamegraph.plans.shaping import with_pushdown_barrier


def embed_players(
    games: DataFrame, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each player with at least one opponent.

    Uses iterated random projection (Chen et al. 2019). Each player starts with a random sign
    vector, which each step replaces with the normalised sum of their own and their opponents'
    vectors. Opponents are weighted by log game count and down-weighted by degree, so high-degree
    accounts don't collapse the embeddings. No model is held in memory: each step is one join and
    one aggregation. The dot product of two embeddings is their cosine similarity.
    """
    axes = sequence(lit(0), lit(dimensions - 1))
    random_signs = transform(
        axes, lambda axis: signum(xxhash64("name", lit(seed), axis))
    )
    weight = log1p(coalesce("games", lit(1))) / sqrt("opponents")
    aggregations = (
        vector_sum("embedding", dimensions, weight="weight").alias("sum"),
        count_if(~col("own")).alias("opponents"),
    )

    with network(
        with_reverse_edges(opponent_pairs(games)).drop("forward"), load=dimensions // 4
    ) as net:

        def propagate(state: DataFrame) -> DataFrame:
            messages = net.deliver(state).withColumn("weight", weight)
            return _normalise_embeddings(messages.groupBy("name").agg(*aggregations))

        initial_state = net.vertices.withColumnRenamed(
            "degree", "opponents"
        ).withColumn("sum", random_signs)
        final_state = chain(_normalise_embeddings(initial_state), [propagate] * steps)
        return net.result(final_state.select("name", "opponents", "embedding"))


def find_most_similar(embeddings: DataFrame, name: str, top_n: int = 10) -> DataFrame:
    """Return a player's ``top_n`` nearest neighbours by cosine ``similarity``."""
    is_target = col("name") == name
    target = embeddings.filter(is_target).select("embedding").first()
    if target is None:
        raise KeyError(f"no embedding for {name!r}")
    similarity = dot("embedding", lit(target.embedding)).alias("similarity")
    candidates = embeddings.filter(~is_target).select("name", similarity)
    return candidates.orderBy(desc("similarity"), "name").limit(top_n)


def _normalise_embeddings(state: DataFrame) -> DataFrame:
    def normalise(value: Column) -> Column:
        return coalesce(try_divide(value, col("length")), lit(0.0))

    norm = sqrt(dot("sum", "sum"))
    return with_pushdown_barrier(state, length=norm).withColumn(
        "embedding", transform("sum", normalise)
    )
