"""Compute board positions by replaying each distinct move text once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_replace,
    split,
)

from gamegraph.analytics.lines import joined_moves
from gamegraph.functions import board
from gamegraph.plans.scratch import materialize, save_with_metrics
from gamegraph.plans.shaping import task_count

_MOVE_CACHE_SIZE = 100_000

# Check, mate and move-quality suffixes, which don't change the move itself.
_ANNOTATION_PATTERN = r"(?<![+#!?])[+#!?]++(?= |\z)"


def normalized_moves() -> Column:
    """Return a game's space-separated plies, without annotations, as ``moves``; never null."""
    return coalesce(
        regexp_replace(joined_moves(), _ANNOTATION_PATTERN, ""), lit("")
    ).alias("moves")


def move_at(ply: Column) -> Column:
    """Return the move at the 1-based ``ply`` of ``moves``, or null past the last move."""
    return nullif(get(split("moves", " "), ply - 1), lit(""))


def replay_games(
    move_texts: DataFrame, size: int | None = None, **derived_cols: Column
) -> DataFrame:
    """Replay rows of distinct ``moves`` and materialize them with one ``steps`` entry per ply played.

    Each step has the resulting ``position`` as FEN and a hash of the move prefix as ``route``.
    A replay stops before its first illegal move, since the board state is unknown from there on.
    Move texts are small but expensive to process, so the partition count is based on their total
    length. The input is materialized first to measure it, unless ``size`` gives an upper bound.

    Any ``derived_cols`` are stored instead of ``steps``, so downstream consumers can reuse them.
    """
    if size is None:
        move_texts, metrics = save_with_metrics(
            materialize, move_texts, size=F.sum(length("moves"))
        )
        size = metrics["size"] or 0
    repartitioned = move_texts.repartition(
        task_count(move_texts.sparkSession, size), "moves"
    )
    replays = repartitioned.withColumn("steps", _replay_steps(col("moves")))
    return materialize(
        replays.withColumns(derived_cols).drop("steps") if derived_cols else replays
    )


def _replay_steps(moves: Column) -> Column:
    # Serialize the board module with the UDF, so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(board)
    initial_position = board.Position()

    @pandas_udf("array<struct<position: string, route: binary>>")
    def replay_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        @lru_cache(maxsize=_MOVE_CACHE_SIZE)
        def apply_move(position, move):
            next_position = position.play(move)
            return next_position and (next_position, next_position.fen())

        def replay_moves(move_text):
            position = initial_position
            prefix_hash = blake2b(digest_size=8)
            steps = []
            for move in move_text.split(" "):
                if not (step := apply_move(position, move)):
                    break
                position, fen = step
                prefix_hash.update(f"{move} ".encode())
                steps.append({"position": fen, "route": prefix_hash.digest()})
            return steps

        for batch in batches:
            yield batch.map(replay_moves)

    return replay_batches(moves)
