"""Explicit schemas for the JSON records and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# In the record schemas, nullable=False marks a field that is required for a record to be valid.
SIDE_SCHEMA = (
    StructType()
    .add("username", StringType(), nullable=False)
    .add("result", StringType(), nullable=False)
)
GAME_SCHEMA = (
    StructType()
    .add("white", SIDE_SCHEMA, nullable=False)
    .add("black", SIDE_SCHEMA, nullable=False)
    .add("eco", StringType())
    .add("pgn", StringType(), nullable=False)
)
PROFILE_SCHEMA = (
    StructType()
    .add("player_id", LongType(), nullable=False)
    .add("username", StringType(), nullable=False)
    .add("title", StringType())
    .add("status", StringType(), nullable=False)
    .add("country", StringType(), nullable=False)
    .add("followers", LongType(), nullable=False)
    .add("is_streamer", BooleanType(), nullable=False)
    .add("joined", TimestampType(), nullable=False)
)

# The profile status of an account that was closed for cheating.
CLOSED_FOR_CHEATING = "closed:fair_play"

GAME_FIELDS = tuple(GAME_SCHEMA.fieldNames())
PROFILE_FIELDS = tuple(PROFILE_SCHEMA.fieldNames())


def _to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


GAME_COLUMNS = _to_ddl(GAME_SCHEMA)
PROFILE_COLUMNS = _to_ddl(PROFILE_SCHEMA)
LINE_COLUMNS = "line_no bigint, json_line string, landed_at timestamp"
_GAME_TABLE_SCHEMA = (
    f"game_seq bigint, {GAME_COLUMNS}, ended_at timestamp, landed_at timestamp"
)

TABLE_SCHEMAS = {
    "games": _GAME_TABLE_SCHEMA,
    "league_games": _GAME_TABLE_SCHEMA,
    "players": f"profile_seq bigint, {PROFILE_COLUMNS}, fetched_at timestamp",
    "profile_updates": f"update_seq bigint, {PROFILE_COLUMNS}, fetched_at timestamp",
    "name_sightings": (
        "sighting_seq bigint, player_id bigint, username string, fetched_at timestamp"
    ),
    "game_lines": LINE_COLUMNS,
    "player_lines": LINE_COLUMNS,
    "payloads": (
        "fetch_id bigint, entity string, entity_key string, body string, fetched_at timestamp"
    ),
}
