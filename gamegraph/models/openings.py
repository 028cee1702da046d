"""Learn opening families from move sequences to infer the opening of games that lack one."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, xxhash64

from gamegraph.analytics.lines import joined_moves, expand_lines
from gamegraph.functions import utc
from gamegraph.functions.text import null_if_empty, opening_family
from gamegraph.models import TRAINING_END
from gamegraph.operators.joins import salted_lookup


def infer_families(
    games: DataFrame, training_end: datetime = TRAINING_END, min_games: int = 2
) -> DataFrame:
    """Return the recorded ``family`` and ``predicted`` family of each non-training game with moves.

    Labelled games before ``training_end`` form a prefix tree of the opening lines shared by at
    least ``min_games`` games, each line labelled with its most common family. A game gets the label
    of its longest matching prefix, falling back to the most common family overall.
    """
    family = null_if_empty(opening_family())
    is_training = family.isNotNull() & (
        col("ended_at") < utc.timestamp_literal(training_end)
    )
    examples = games.select(
        "game_seq",
        joined_moves(),
        family.alias("family"),
        is_training.eqNullSafe(True).alias("training"),
    )
    depth_batches = list(
        expand_lines(examples, partial(_label_opening_lines, min_games=min_games))
    )
    games_with_moves = depth_batches[0].games.filter("moves != ''")

    default_family = (
        games_with_moves.filter("training")
        .groupBy("family")
        .count()
        .select(_most_common_family())
        .scalar()
    )
    fallbacks = games_with_moves.filter("NOT training").withColumns(
        {"depth": lit(0), "guess": default_family}
    )
    prefix_matches = [
        salted_lookup(
            batch.beginnings.filter("NOT training"), line=batch.lines.drop("depth")
        )
        for batch in depth_batches
    ]
    columns = "game_seq", "family", "depth", "guess"
    candidates = [df.select(*columns) for df in (fallbacks, *prefix_matches)]
    return (
        reduce(DataFrame.union, candidates)
        .groupBy("game_seq", "family")
        .agg(max_by("guess", "depth").alias("predicted"))
    )


def _most_common_family() -> Column:
    return min_by("family", struct(-col("count"), "family"))


def _label_opening_lines(beginnings: DataFrame, min_games: int) -> DataFrame:
    """Label each frequent opening line with its most common family, as ``guess``.

    A line isn't expanded further if its games all have the same family or the same moves, because
    longer lines can't change the label.
    """
    moves_hash = xxhash64("moves")
    family_counts = (
        beginnings.filter("training")
        .groupBy("line", "depth", "family")
        .agg(
            count("*").alias("count"),
            F.min(moves_hash).alias("low"),
            F.max(moves_hash).alias("high"),
        )
    )
    should_expand = (count("*") > 1) & (F.min("low") != F.max("high"))
    lines = family_counts.groupBy("line", "depth").agg(
        F.sum("count").alias("games"),
        _most_common_family().alias("guess"),
        should_expand.alias("follow"),
    )
    return lines.filter(col("games") >= min_games).drop("games")
