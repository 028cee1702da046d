"""Column expressions for game rows with ``white`` and ``black`` structs and a ``pgn`` column."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    unhex,
    when,
)

from gamegraph.functions import utc

SIDES = ("white", "black")
WIN = "win"

FLAT_GAME_FIELDS = (
    "white.username",
    "white.result",
    "black.username",
    "black.result",
    "eco",
    "pgn",
)

# Deduplication key: rows that match on these fields are the same game.
IDENTITY_FIELDS = (
    "white.username",
    "white.result",
    "black.username",
    "black.result",
    "pgn",
)


def name(side: str) -> Column:
    """Return a side's player key: the username, lowercased but not trimmed."""
    return lower(f"{side}.username")


def result(side: str) -> Column:
    """Return a side's result, such as ``win``, ``resigned`` or ``agreed``."""
    return col(f"{side}.result")


def won(side: str) -> Column:
    """Return whether a side won, or null if its result is missing."""
    return result(side) == WIN


def is_scored() -> Column:
    """Check that a game has two distinct players, two non-null results and at most one winner."""
    has_results = result("white").isNotNull() & result("black").isNotNull()
    return (
        (name("white") != name("black")) & has_results & ~(won("white") & won("black"))
    )


def white_points() -> Column:
    """Return White's points (1, 0.5 or 0) in a scored game."""
    return when(won("white"), 1.0).when(won("black"), 0.0).otherwise(0.5)


def arrived_within(max_delay: timedelta) -> Column:
    """Check that a game landed at most ``max_delay`` after ending; false if it has no end time."""
    is_on_time = utc.micros_between("ended_at", "landed_at") <= utc.to_micros(max_delay)
    return coalesce(is_on_time, lit(False))


def flatten_fields(*paths: str) -> list[Column]:
    """Nested fields as top-level columns: ``white.username`` becomes ``white_username``."""
    return [col(path).alias(path.replace(".", "_")) for path in paths]


def fingerprint() -> Column:
    """Hash a game's identity fields with SHA-256, so shuffles move 32 bytes instead of the PGN.

    Each field is length-prefixed to make nulls and field boundaries unambiguous.
    """
    parts = []
    for path in IDENTITY_FIELDS:
        parts += [coalesce(octet_length(path), lit(-1)).cast("string"), col(path)]
    return unhex(sha2(concat_ws(":", *parts), 256))
