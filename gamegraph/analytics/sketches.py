"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles.

Names are hashed before being added to a HyperLogLog sketch, which would otherwise skip empty strings.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from gamegraph.functions import games as game
from gamegraph.functions import pgn, utc
from gamegraph.graph.relations import with_reverse_edges
from gamegraph.operators.games import appearances
from gamegraph.plans.scratch import materialize, save_with_metrics
from gamegraph.plans.shaping import with_pushdown_barrier

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# For n items and m slots, a frequent-items sketch's error is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_opponents(games: DataFrame, precision: int = 13) -> DataFrame:
    """Count each player's ``games`` and estimate distinct ``opponents``, excluding self-play."""
    pairs = games.select(
        game.name("white").alias("src"), game.name("black").alias("dst")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("dst"), precision))
    return (
        with_reverse_edges(pairs.filter("src != dst"))
        .groupBy(col("src").alias("name"))
        .agg(count("*").alias("games"), estimate.alias("opponents"))
    )


def daily_activity(games: DataFrame, precision: int = 14) -> DataFrame:
    """Return the ``games`` count and an HLL sketch of ``players`` (at most 16 KB) per ``day``."""
    player_hash = when(col("name").isNotNull(), xxhash64("name"))
    return (
        appearances(games.dropna(subset="ended_at"), utc.day("ended_at").alias("day"))
        .groupBy("day")
        .agg(
            count_if(col("side") == "white").alias("games"),
            hll_sketch_agg(player_hash, precision).alias("players"),
        )
    )


def active_players(daily_sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window active players from the `daily_activity` output alone."""
    exploded = daily_sketches.withColumn(
        "age", explode(F.sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("games"))).alias("games"),
            F.max(when(is_same_day, hll_sketch_estimate("players"))).alias(
                "active_day"
            ),
            hll_sketch_estimate(hll_union_agg("players")).alias(
                f"active_{window_days}_days"
            ),
        )
        .dropna(subset="games")
    )


def rating_quantiles(games: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate rating quantiles per ``time_control``; each quantile is an observed rating."""
    ratings = appearances(
        games, pgn.extract_tag("TimeControl").alias("time_control"), rating=pgn.rating
    )
    quantiles = percentile_approx(
        "rating", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    quantile_cols = [quantiles[i].alias(label) for i, label in enumerate(QUANTILES)]
    by_time_control = ratings.dropna(subset="rating").groupBy("time_control")
    return by_time_control.agg(count("*").alias("observations"), *quantile_cols)


def frequent_sequences(
    games: DataFrame, length: int = 3, min_share: float = 1e-4
) -> DataFrame:
    """Find sequences of ``length`` plies that make up at least ``min_share`` of all occurrences.

    There are no false negatives, nothing below half that share is reported, and the error in
    ``occurrences`` is at most a quarter of the share. Each partition builds one frequent-items
    sketch, so the long tail of rare sequences is never shuffled; the per-partition errors sum to
    the same overall bound.
    """
    sketch_size = ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    plies, start = col("plies"), col("start")
    eligible_games = with_pushdown_barrier(games, plies=pgn.plies()).filter(
        array_size(plies) >= length
    )
    start_offsets = explode(F.sequence(lit(0), array_size(plies) - length))
    sequence = concat_ws(" ", *[plies[start + i] for i in range(length)])
    sketches, metrics = save_with_metrics(
        materialize,
        eligible_games.withColumn("start", start_offsets)
        .select(spark_partition_id().alias("task"), sequence.alias("moves"))
        .groupBy("task")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(moves, {sketch_size}, {sketch_size}) AS top"),
        ),
        total=F.sum("total"),
    )
    return (
        sketches.select(inline("top"))
        .groupBy(col("item").alias("moves"))
        .agg(F.sum("count").alias("occurrences"))
        .filter(col("occurrences") >= 0.75 * min_share * (metrics["total"] or 0))
    )
