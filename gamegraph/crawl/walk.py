"""Traverse a crawl's links using joins, from the title lists down to the games."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    inline,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
)

from gamegraph.crawl import payloads
from gamegraph.crawl.payloads import Fetches
from gamegraph.operators.joins import salted_many_to_many_join, lookup
from gamegraph.operators.sliced import SlicedWindow
from gamegraph.plans.scratch import materialize, save_with_metrics
from gamegraph.plans.shaping import is_broadcastable, run_concurrently, task_count

# Chess titles whose holders seed the crawl, in crawl order.
TITLES = ("GM", "WGM", "IM", "WIM", "FM", "WFM", "CM", "WCM")

# Approximate size of a game row, including its PGN, relative to an ordinary row.
_GAME_ROW_WEIGHT = 10

_ENTRY_ORDER = SlicedWindow([], ["title_rank", "fetch_id", "player_pos", "list_pos"])
_GROUP_ORDER = SlicedWindow(["tournament_url"], ["round_pos", "group_pos"])


@dataclass(frozen=True)
class Visits:
    """One row per title-to-group path, plus the ``total`` game count across all paths.

    Each row also has its game offset in the crawl (``games_before``) and the number of games
    within the crawl limit (``kept``).
    """

    rows: DataFrame
    total: int

    @property
    def tasks(self) -> int:
        """The number of Spark tasks needed to process ``total`` games."""
        return task_count(self.rows.sparkSession, self.total * _GAME_ROW_WEIGHT)


def titled_players(fetches: Fetches, titles: Sequence[str] = TITLES) -> DataFrame:
    """Return ``fetch_id``, ``list_pos``, ``title`` and ``username`` for each title list entry."""
    pages = fetches.answers(payloads.TITLED).filter(col("entity_key").isin(*titles))
    players = _explode_links(pages, "title", "list_pos", "username")
    return players.select("fetch_id", "list_pos", "title", "username")


def player_tournaments(fetches: Fetches) -> DataFrame:
    """Explode each ``player``'s first tournament list into ``list_pos`` and ``tournament_url``."""
    responses = fetches.answers(payloads.PLAYER_TOURNAMENTS)
    return _explode_links(responses, "player", "list_pos", "tournament_url").drop(
        "fetch_id"
    )


def profiles(fetches: Fetches) -> DataFrame:
    """Return the requested ``name``, ``fetch_id`` and profile fields of each profile response."""
    responses = fetches.answers(payloads.PLAYER_PROFILE)
    return responses.select(col("entity_key").alias("name"), "fetch_id", "profile.*")


def tournament_groups(fetches: Fetches, dead_ends: bool = False) -> DataFrame:
    """Return one row per tournament-round-group path, with its game count in ``games``.

    With ``dead_ends``, each incomplete path is kept as one row with nulls for the missing levels.
    """
    join_type = "left" if dead_ends else "inner"
    tournaments = fetches.answers(payloads.TOURNAMENT)
    rounds = fetches.answers(payloads.ROUND)
    round_links = _explode_links(
        tournaments, "tournament_url", "round_pos", "round_url", dead_ends
    )
    group_links = _explode_links(rounds, "round_url", "group_pos", "group_url").drop(
        "fetch_id"
    )
    game_counts = _group_responses(fetches, col("game_count").alias("games"))
    paths = lookup(
        lookup(round_links, group_links, "round_url", join_type),
        game_counts,
        "group_url",
        join_type,
    )
    return paths.select(
        "tournament_url", "round_pos", "round_url", "group_pos", "group_url", "games"
    )


def group_visits(
    fetches: Fetches, max_games: int | None = None, titles: Sequence[str] = TITLES
) -> Visits:
    """Return the title-to-group paths that contain any of the crawl's first ``max_games`` games.

    Crawl order is by title, page, and then list position at each level. Every tournament entrant
    fans out to all of its groups, so the paths themselves are never sorted. Instead, running totals
    give each group's offset within its tournament and each entry's offset within the crawl, and
    their sum determines each game's position. Only entries within the limit are expanded.
    """
    groups = materialize(tournament_groups(fetches).filter("games > 0"))
    tournament_sizes = groups.groupBy("tournament_url").agg(
        F.sum("games").alias("size")
    )

    def cap_game_count(offset: Column, count_col: str) -> Column:
        return (
            col(count_col)
            if max_games is None
            else least(count_col, max_games - offset)
        )

    def compute_entry_offsets() -> tuple[DataFrame, dict]:
        with_sizes = lookup(
            _entries(fetches, titles), tournament_sizes, "tournament_url"
        )
        with_offsets = _ENTRY_ORDER.total_before(with_sizes, "size", "start")
        capped = with_offsets.withColumn("taken", cap_game_count(col("start"), "size"))
        return save_with_metrics(
            materialize, capped.filter("taken > 0"), games=F.sum("taken")
        )

    def compute_group_offsets() -> DataFrame:
        with_offsets = _GROUP_ORDER.total_before(groups, "games", "offset")
        return materialize(
            with_offsets.select("tournament_url", "group_url", "games", "offset")
        )

    spark = groups.sparkSession
    (entries, metrics), group_offsets = run_concurrently(
        spark, [compute_entry_offsets, compute_group_offsets]
    )
    total = metrics["games"] or 0
    games_before = col("start") + col("offset")
    share = col("taken") / max(total, 1)
    paths = salted_many_to_many_join(
        entries, group_offsets, "tournament_url", share, task_count(spark, total)
    )
    path_cols = "title", "listed_username", "tournament_url", "group_url"
    capped_count = cap_game_count(games_before, "games").alias("kept")
    visits = paths.select(
        *path_cols, games_before.alias("games_before"), capped_count
    ).filter("kept > 0")
    return Visits(materialize(visits), total)


def visited_games(fetches: Fetches, visits: Visits) -> DataFrame:
    """Return each visit's games within the limit, with path columns and a 1-based ``crawl_pos``."""
    groups = _group_responses(fetches, "games")
    if is_broadcastable(groups):
        repartitioned = visits.rows.repartition(visits.tasks, "games_before")
        return _explode_games(repartitioned.join(broadcast(groups), "group_url"))
    share = col("kept") / max(visits.total, 1)
    return _explode_games(
        salted_many_to_many_join(visits.rows, groups, "group_url", share, visits.tasks)
    )


def first_visited_games(fetches: Fetches, visits: Visits) -> DataFrame:
    """Like `visited_games`, but only for each group's first visit and without the full path."""
    first_visits = visits.rows.groupBy("group_url").agg(
        F.min("games_before").alias("games_before"), F.max("kept").alias("kept")
    )
    return _explode_games(
        first_visits.join(_group_responses(fetches, "games"), "group_url")
    )


def join_group_games(fetches: Fetches, groups: DataFrame) -> DataFrame:
    """Join ``groups`` to their games on ``group_url``, keeping all input columns."""
    joined = lookup(groups, _group_responses(fetches, "games"), "group_url")
    return joined.select(*groups.columns, inline("games"))


def requested_keys(
    fetches: Fetches, titles: Sequence[str] = TITLES
) -> dict[str, DataFrame]:
    """Return the distinct ``entity_key`` values requested for each entity, down to the groups.

    Keys are deduplicated at every level, so the cost scales with the number of links, not paths.
    """
    keys = titled_players(fetches, titles).select(lower("username").alias("entity_key"))
    keys_by_entity = {}
    for entity in (payloads.PLAYER_TOURNAMENTS, payloads.TOURNAMENT, payloads.ROUND):
        keys_by_entity[entity] = keys.distinct()
        responses = fetches.answers(entity).join(
            keys_by_entity[entity], "entity_key", "left_semi"
        )
        keys = responses.select(F.explode("links").alias("entity_key"))
    return {**keys_by_entity, payloads.GROUP: keys.distinct()}


def reachable_games(fetches: Fetches, titles: Sequence[str] = TITLES) -> DataFrame:
    """Return the games of each distinct group that the crawl reaches."""
    return join_group_games(
        fetches, requested_keys(fetches, titles)[payloads.GROUP].toDF("group_url")
    )


def _explode_games(visits: DataFrame) -> DataFrame:
    games = posexplode(F.slice("games", 1, col("kept").cast("int"))).alias(
        "offset", "game"
    )
    crawl_pos = (col("games_before") + col("offset") + 1).alias("crawl_pos")
    path_cols = visits.drop("games", "games_before", "kept").columns
    return visits.select(*path_cols, "games_before", games).select(
        crawl_pos, *path_cols, "game.*"
    )


def _entries(fetches: Fetches, titles: Sequence[str]) -> DataFrame:
    """Return one row per title-to-tournament path."""
    seeds = titled_players(fetches, titles).select(
        "title",
        array_position(lit(list(titles)), col("title")).alias("title_rank"),
        "fetch_id",
        col("list_pos").alias("player_pos"),
        col("username").alias("listed_username"),
        lower("username").alias("player"),
    )
    return lookup(seeds, player_tournaments(fetches), "player")


def _group_responses(fetches: Fetches, content: Column | str) -> DataFrame:
    return fetches.answers(payloads.GROUP).select(
        col("entity_key").alias("group_url"), content
    )


def _explode_links(
    responses: DataFrame, key: str, position: str, link: str, keep_empty: bool = False
) -> DataFrame:
    explode = posexplode_outer if keep_empty else posexplode
    exploded = responses.select(
        "fetch_id", col("entity_key").alias(key), explode("links").alias(position, link)
    )
    return exploded.withColumn(position, col(position) + 1)
