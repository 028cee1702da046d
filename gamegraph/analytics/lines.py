"""Iterative search over opening lines (move prefixes), with no depth limit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    replace,
    sequence,
)

from gamegraph.functions import pgn
from gamegraph.operators.joins import salted_lookup
from gamegraph.plans.scratch import materialize, save_with_metrics

_INITIAL_DEPTH_SPAN = 8


class DepthRange(NamedTuple):
    """One depth range's input ``games``, move prefixes (``beginnings``) and retained ``lines``."""

    games: DataFrame
    beginnings: DataFrame
    lines: DataFrame


def joined_moves() -> Column:
    """Return a game's space-separated plies as ``moves``; empty or null if it has none."""
    return array_join(pgn.plies(), " ").alias("moves")


def move_prefix(depth: Column | int) -> Column:
    """Return the first ``depth`` plies of ``moves``."""
    return call_function("substring_index", col("moves"), lit(" "), lit(depth))


def expand_lines(
    games: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> Iterator[DepthRange]:
    """Iteratively expand the prefixes of ``moves``, yielding one result per depth range.

    ``aggregate_fn`` receives one row per game and ``depth``, with the prefix in ``line``. It
    returns one row per line to keep, with ``line``, ``depth`` and a ``follow`` flag. The maximum
    depth doubles each iteration, and only games on a flagged line advance to the next one.
    Depth is therefore unbounded, yet the unique later moves of almost all games are never expanded.
    """
    first_depth, last_depth = 1, _INITIAL_DEPTH_SPAN
    while True:
        games = materialize(games)
        prefixes = _explode_prefixes(games, first_depth, last_depth)
        should_expand = col("follow") & (col("depth") == last_depth)
        lines, metrics = save_with_metrics(
            materialize, aggregate_fn(prefixes), open=count_if(should_expand)
        )
        yield DepthRange(games, prefixes, lines.drop("follow"))
        if not metrics["open"]:
            return
        longer_games = games.withColumn("line", move_prefix(last_depth)).filter(
            "line != moves"
        )
        games = salted_lookup(
            longer_games, "left_semi", line=lines.filter(should_expand)
        ).drop("line")
        first_depth = last_depth + 1
        last_depth = 2 * last_depth


def _explode_prefixes(games: DataFrame, first_depth: int, last_depth: int) -> DataFrame:
    """Return one prefix per game and depth. Games must reach ``first_depth`` or have no moves."""
    prefix = move_prefix(last_depth)
    max_depth = octet_length(prefix) - octet_length(replace(prefix, lit(" "))) + 1
    depths = explode(sequence(lit(first_depth), max_depth))
    exploded = games.filter("moves != ''").withColumn("depth", depths)
    return exploded.withColumn("line", move_prefix(col("depth")))
