"""Decode raw API payloads by entity and select the latest valid response for each key."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    forall,
    get,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    sha2,
    size,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from gamegraph.functions import records
from gamegraph.functions.text import is_blank
from gamegraph.operators.ranking import latest_per_key
from gamegraph.plans.scratch import materialize
from gamegraph.plans.shaping import with_pushdown_barrier
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA

TITLED = "titled"
PLAYER_TOURNAMENTS = "player_tournaments"
TOURNAMENT = "tournament"
ROUND = "round"
GROUP = "group"
PLAYER_PROFILE = "profile"
ENTITIES = (TITLED, PLAYER_TOURNAMENTS, TOURNAMENT, ROUND, GROUP, PLAYER_PROFILE)

KEY = ("entity", "entity_key")

_FAILURE = "failure"
_CONTENT_TYPES = {
    "links": "array<string>",
    "games": f"array<{GAME_SCHEMA.simpleString()}>",
    "profile": PROFILE_SCHEMA.simpleString(),
}


def raw_games(body: Column) -> Column:
    """Extract the untyped ``games`` array from a parsed group body, or null if there is none."""
    return try_variant_get(body, "$.games", f"array<{records.raw_type(GAME_SCHEMA)}>")


def decode(payloads: DataFrame, entities: Collection[str] = ENTITIES) -> DataFrame:
    """Decode each body into ``links``, ``games`` or ``profile``, depending on its entity.

    Decoding is all-or-nothing per body and only succeeds for the given ``entities``. On failure,
    the content is null and ``reason`` is ``blank``, ``malformed`` (not a single complete JSON
    value) or ``schema``.
    """
    entity, body = col("entity"), col("parsed")
    raw_cols = {}
    content_cols = {
        name: lit(None).cast(data_type) for name, data_type in _CONTENT_TYPES.items()
    }
    if link_entities := [name for name in _LINK_EXTRACTORS if name in entities]:
        link_lists = [
            when(entity == name, _LINK_EXTRACTORS[name](body)) for name in link_entities
        ]
        raw_cols["raw_links"], content_cols["links"] = coalesce(
            *link_lists
        ), _extract_links(col("raw_links"))
    if GROUP in entities:
        raw_cols["raw_games"] = when(entity == GROUP, raw_games(body))
        content_cols["games"] = _games(col("raw_games"))
    if PLAYER_PROFILE in entities:
        raw_cols["raw_profile"] = when(
            entity == PLAYER_PROFILE, records.raw_fields(body, PROFILE_SCHEMA)
        )
        content_cols["profile"] = _parse_profile(col("raw_profile"))

    parsed = payloads.withColumn(
        "parsed", records.parse_strict_json(col("body"))
    ).withColumns(raw_cols)
    decoded = with_pushdown_barrier(parsed, is_json=body.isNotNull(), **content_cols)
    is_failure = col("links").isNull() & col("games").isNull() & col("profile").isNull()
    cause = when(col("is_json"), "schema").when(is_blank(col("body")), "blank")
    reason = when(is_failure, cause.otherwise("malformed")).alias("reason")
    return decoded.select(*payloads.columns, *content_cols, reason)


@dataclass(frozen=True)
class Fetches:
    """The decoded and deduplicated fetches of a crawl.

    Contains the latest valid response per key, every valid page of a title list, and every
    failure. Only failures retain their raw body. ``kind`` is the entity for a valid response or
    page, and ``failure`` otherwise.
    """

    rows: DataFrame

    @classmethod
    def of(cls, payloads: DataFrame, *entities: str, texts: bool = True) -> Fetches:
        """Decode payloads, optionally filtered by entity, dropping duplicate and stale responses.

        If ``texts`` is false, each game's ``pgn`` is replaced by its hash before any shuffle.
        The hash is much smaller and still distinguishes games.
        """
        if entities:
            payloads = payloads.filter(col("entity").isin(*entities))
        is_failure = col("reason").isNotNull()
        decoded = decode(payloads, entities or ENTITIES).withColumns(
            {
                "kind": when(is_failure, _FAILURE).otherwise(col("entity")),
                "body": when(is_failure, col("body")),
                "game_count": array_size("games"),
                "slot": when(is_failure | (col("entity") == TITLED), col("fetch_id")),
            }
        )
        if not texts:
            hashed_games = transform(
                "games", lambda g: g.withField("pgn", sha2(g["pgn"], 256))
            )
            decoded = decoded.withColumn("games", hashed_games)
        return cls(latest_per_key(decoded, [*KEY, "slot"], "fetch_id").drop("slot"))

    def without(self, *columns: str) -> Fetches:
        """Drop the content columns (``links``, ``games`` or ``profile``) a job doesn't need."""
        return Fetches(self.rows.drop(*columns))

    def stored(self) -> Fetches:
        """Materialize the fetches, partitioned by kind, so repeated reads don't decode again."""
        return Fetches(materialize(self.rows, ["kind"]))

    def answers(self, entity: str) -> DataFrame:
        """Return the valid responses for an entity, including all pages for title lists."""
        return self.rows.filter(col("kind") == entity)

    def answered_keys(self) -> DataFrame:
        """Return the distinct ``entity`` and ``entity_key`` pairs that have a valid response."""
        return self.rows.filter(col("kind") != _FAILURE).select(*KEY).distinct()

    def failures(self) -> DataFrame:
        """Return the fetches that failed to decode, with ``body`` and ``reason``."""
        failed_fetches = self.rows.filter(col("kind") == _FAILURE)
        return failed_fetches.select("fetch_id", *KEY, "fetched_at", "body", "reason")


def _all_lists(body: Column) -> Column:
    return try_variant_get(body, "$", "map<string, array<variant>>")


def _id_lists(body: Column) -> Column:
    entries = try_variant_get(body, "$", "map<string, array<struct<`@id`: variant>>>")
    return transform_values(entries, lambda _, items: items["@id"])


def _named_list(name: str, body: Column) -> Column:
    return create_map(lit(name), try_variant_get(body, f"$.{name}", "array<variant>"))


# Per-entity extractors that return a body's required link lists, untyped and keyed by field name.
_LINK_EXTRACTORS = {
    TITLED: _all_lists,
    PLAYER_TOURNAMENTS: _id_lists,
    TOURNAMENT: partial(_named_list, "rounds"),
    ROUND: partial(_named_list, "groups"),
}


def _extract_links(link_lists: Column) -> Column:
    """Return the first list in document order, or null unless all lists contain only strings."""

    def is_string_array(links: Column) -> Column:
        return links.isNotNull() & forall(
            links, lambda link: records.matches_type(link, StringType())
        )

    # VARIANT sorts object keys, so the original key order has to come from the raw JSON.
    field_names = when(size(link_lists) > 1, json_object_keys("body")).otherwise(
        map_keys(link_lists)
    )
    first_list = try_element_at(link_lists, get(field_names, 0))
    return when(
        forall(map_values(link_lists), is_string_array),
        first_list.cast("array<string>"),
    )


def _games(entries: Column) -> Column:
    all_valid = forall(
        entries, lambda raw: records.first_invalid_field(raw, GAME_SCHEMA).isNull()
    )
    return when(all_valid, entries.cast(_CONTENT_TYPES["games"]))


def _parse_profile(raw: Column) -> Column:
    is_valid = records.first_invalid_field(raw, PROFILE_SCHEMA).isNull()
    return when(is_valid, records.typed_record(raw, PROFILE_SCHEMA))
