"""Compute tournament standings from the games in each tournament's rounds and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gamegraph.crawl import walk
from gamegraph.crawl.payloads import Fetches
from gamegraph.functions.games import fingerprint
from gamegraph.operators.games import to_player_perspectives, get_scored_games
from gamegraph.operators.joins import lookup
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.plans.scratch import materialize

_TOURNAMENT_KEY = "tournament_url"


def standings(fetches: Fetches) -> DataFrame:
    """Return each player's ``games``, ``points``, ``tiebreak`` and ``place`` per tournament.

    Games are deduplicated within each tournament. The tiebreak is the Sonneborn-Berger score: the
    sum of points scored against each opponent, weighted by that opponent's total. Players tied on
    both points and tiebreak share a place.
    """
    groups = (
        walk.tournament_groups(fetches).select(_TOURNAMENT_KEY, "group_url").distinct()
    )
    games = get_scored_games(
        walk.join_group_games(fetches, groups), _TOURNAMENT_KEY, fingerprint()
    ).distinct()
    head_to_head = materialize(
        to_player_perspectives(games, _TOURNAMENT_KEY)
        .groupBy(_TOURNAMENT_KEY, "name", "opponent")
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
    )
    opponent_totals = head_to_head.groupBy(
        _TOURNAMENT_KEY, col("name").alias("opponent")
    ).agg(F.sum("points").alias("opponent_points"))
    scores = (
        lookup(head_to_head, opponent_totals, [_TOURNAMENT_KEY, "opponent"])
        .groupBy(_TOURNAMENT_KEY, "name")
        .agg(
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
            F.sum(col("points") * col("opponent_points")).alias("tiebreak"),
        )
    )
    return _with_ranks(materialize(scores))


def _with_ranks(scores: DataFrame) -> DataFrame:
    """Add ``place`` by ranking distinct scores, to avoid sorting a large tournament in one task."""
    score_keys = [_TOURNAMENT_KEY, "points", "tiebreak"]
    rank_window = SlicedWindow([_TOURNAMENT_KEY], [-col("points"), -col("tiebreak")])
    ranked = rank_window.total_before(
        scores.groupBy(*score_keys).count(), "count", "ahead"
    )
    place = (col("ahead") + 1).cast("int").alias("place")
    return lookup(scores, ranked, score_keys).select(*scores.columns, place)
