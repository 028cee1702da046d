"""Crawl completeness checks: rejected fetches, recoverable games and the crawl frontier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    posexplode,
    to_json,
    try_variant_get,
    when,
)

from gamegraph.crawl import walk
from gamegraph.crawl.payloads import (
    GROUP,
    KEY,
    PLAYER_PROFILE,
    TITLED,
    Fetches,
    raw_games,
)
from gamegraph.functions import records
from gamegraph.operators.games import distinct_player_names
from gamegraph.operators.joins import lookup
from gamegraph.operators.ranking import latest_per_key
from gamegraph.plans.shaping import with_pushdown_barrier
from gamegraph.schemas import GAME_SCHEMA


def rejects(fetches: Fetches) -> DataFrame:
    """Return failed fetches, flagged ``recovered`` if another fetch of the same key succeeded."""
    successful_keys = fetches.answered_keys().withColumn("recovered", lit(True))
    return lookup(fetches.failures(), successful_keys, KEY, "left").fillna(
        False, "recovered"
    )


def frontier(fetches: Fetches) -> DataFrame:
    """Return linked keys with no valid response, with their failure count and last attempt time."""
    missing_keys = _key_states(fetches).filter("linked AND NOT answered")
    return missing_keys.select(*KEY, "failed_fetches", "last_tried_at")


def coverage(fetches: Fetches) -> DataFrame:
    """Count ``linked`` keys per entity, split into ``answered``, only ``failed`` and ``untried``.

    ``stray`` counts keys that were fetched but that the crawl doesn't link to.
    """
    is_linked = col("linked")
    has_response = col("answered")
    has_failures = col("failed_fetches") > 0
    conditions = {
        "linked": is_linked,
        "answered": is_linked & has_response,
        "failed": is_linked & ~has_response & has_failures,
        "untried": is_linked & ~has_response & ~has_failures,
        "stray": ~is_linked,
    }
    by_entity = _key_states(fetches).filter(col("entity") != TITLED).groupBy("entity")
    return by_entity.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def invalid_group_entries(payloads: DataFrame) -> DataFrame:
    """Return all entries of each group whose latest game list has at least one invalid entry.

    Every row has ``group_url``, ``list_pos`` and the list's ``bad_games`` count. Valid entries
    have the game fields; invalid entries have ``bad_field`` and their raw JSON in ``entry``.
    """
    body = col("parsed")
    groups = payloads.filter(col("entity") == GROUP)
    invalid_games = F.filter(
        raw_games(body),
        lambda raw: records.first_invalid_field(raw, GAME_SCHEMA).isNotNull(),
    )
    validated = with_pushdown_barrier(
        groups.withColumn("parsed", records.parse_strict_json(col("body"))),
        bad_games=array_size(invalid_games),
    )
    # Valid lists are needed to pick the latest fetch, but their games don't need to be shuffled.
    entries = when(
        col("bad_games") > 0, try_variant_get(body, "$.games", "array<variant>")
    )
    game_lists = validated.dropna(subset="bad_games").select(
        col("entity_key").alias("group_url"),
        "fetch_id",
        "bad_games",
        entries.alias("entries"),
    )
    exploded = (
        latest_per_key(game_lists, ["group_url"], "fetch_id")
        .select(
            "group_url", "bad_games", posexplode("entries").alias("offset", "entry")
        )
        .withColumn("raw", records.raw_fields(col("entry"), GAME_SCHEMA))
        .withColumn("bad_field", records.first_invalid_field(col("raw"), GAME_SCHEMA))
        .withColumn("game", records.typed_record(col("raw"), GAME_SCHEMA))
    )
    entry_json = when(col("bad_field").isNotNull(), to_json("entry")).alias("entry")
    position = (col("offset") + 1).alias("list_pos")
    return exploded.select(
        "group_url", position, "bad_games", "game.*", "bad_field", entry_json
    )


def _key_states(fetches: Fetches) -> DataFrame:
    """Return each linked or fetched key with ``linked``/``answered`` flags and attempt stats."""
    keys_by_entity = walk.requested_keys(fetches)
    keys_by_entity[PLAYER_PROFILE] = distinct_player_names(
        walk.reachable_games(fetches)
    )
    key_dfs = [
        keys.select(lit(entity), "*", lit(True))
        for entity, keys in keys_by_entity.items()
    ]
    linked_keys = reduce(DataFrame.union, key_dfs).toDF(*KEY, "linked")
    attempts = fetches.rows.select(*KEY, "reason", "fetched_at")
    return (
        linked_keys.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            (count("linked") > 0).alias("linked"),
            (count("fetched_at") > count("reason")).alias("answered"),
            count("reason").alias("failed_fetches"),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )
