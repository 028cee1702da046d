"""Atomically merge delivered files into the stored games and profiles.

The games table is append-only. A merge appends the new games, plus a narrow correction row for each
existing game whose opening has changed. Corrections are merged on read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructType

from gamegraph.functions.games import fingerprint
from gamegraph.operators.joins import HotKeys, salted_lookup
from gamegraph.operators.ranking import latest_per_key
from gamegraph.plans.scratch import materialize
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA, TABLE_SCHEMAS
from gamegraph.sources import json_lines
from gamegraph.sources.versioned import VersionedTable
from gamegraph.store import profiles

INITIAL_LABEL = "initial"

_GAME_LOG_SCHEMA = f"{TABLE_SCHEMAS['games']}, fingerprint binary, line_no bigint, version int, corrects boolean"


class DeliveredFile:
    """The numbered lines of one file, parsed at most once and shared by all target tables."""

    def __init__(self, lines: DataFrame, schema: StructType):
        self._lines, self._schema = lines, schema
        self.label = json_lines.compute_delivery_fingerprint(lines)

    @property
    def records(self) -> DataFrame:
        """The records parsed from the valid lines."""
        return json_lines.filter_accepted(self._judged)

    def set_invalid_aside(self, table: VersionedTable) -> None:
        """Idempotently quarantine the invalid lines for ``table``; see `get_quarantine_table`."""
        get_quarantine_table(table).append(
            json_lines.filter_rejected(self._judged, self._schema), self.label
        )

    @cached_property
    def _judged(self) -> DataFrame:
        return materialize(json_lines.validate_lines(self._lines, self._schema))


class StoredGames:
    """The ``games`` table of a store."""

    def __init__(self, spark: SparkSession, store_path: str):
        self.table = VersionedTable(spark, f"{store_path}/games", _GAME_LOG_SCHEMA)
        # Merges never add duplicate games, so the hot keys stay the same and can be cached.
        self._hot: HotKeys = {}

    def start_from(self, games: DataFrame) -> None:
        """Initialize the table from historical games if it does not exist, keeping duplicates."""
        if not self.table.exists():
            fingerprinted = games.withColumn("fingerprint", fingerprint())
            self.table.replace(self._entries(fingerprinted), INITIAL_LABEL)
            self._hot.clear()

    def merge(self, file: DeliveredFile) -> None:
        """Idempotently insert a file's new games and correct the openings of existing ones.

        If a game appears on several lines, the last is used. Only the fingerprints and openings of
        stored games are read, and no stored game is rewritten.
        """
        if self.table.has(file.label):
            return
        file.set_invalid_aside(self.table)
        key = "fingerprint"
        source = latest_per_key(
            file.records.withColumn(key, fingerprint()), [key], "line_no"
        )
        source = materialize(source)
        # Materialize this projection separately so Spark can broadcast it for small deliveries.
        openings = materialize(
            source.select(key, "line_no", col("eco").alias("new_eco"))
        )
        target = self._games().select(key, "eco")
        matched = salted_lookup(
            target, "inner", self._hot, fingerprint=openings
        ).distinct()
        matched = materialize(matched.join(self._corrections(), key, "left"))
        eco_changed = ~coalesce("fix.eco", "eco").eqNullSafe(col("new_eco"))
        corrections = matched.filter(col("new_eco").isNotNull() & eco_changed).select(
            key, "line_no", col("new_eco").alias("eco"), lit(True).alias("corrects")
        )
        inserts = source.join(matched, key, "left_anti")
        changes = inserts.unionByName(corrections.distinct(), allowMissingColumns=True)
        self.table.append(self._entries(changes), file.label)

    def read(self) -> DataFrame:
        """Read the games, each with the latest merge's ``action`` and source ``line_no``."""
        latest_version = self.table.version
        correction = col("fix")
        is_inserted = (col("version") == latest_version) & col("line_no").isNotNull()
        # All duplicates of a game agree after one correction, so any later one changes them all.
        eco_changed = (col("fixes") > 1) | ~correction["eco"].eqNullSafe(col("eco"))
        is_updated = (correction["version"] == latest_version) & eco_changed
        corrections = materialize(self._corrections())
        joined = salted_lookup(
            self._games(), "left", self._hot, fingerprint=corrections
        )
        output_columns = {
            "eco": coalesce(correction["eco"], "eco"),
            "line_no": when(is_inserted, col("line_no")).when(
                is_updated, correction["line_no"]
            ),
            "action": when(is_inserted, "inserted")
            .when(is_updated, "updated")
            .otherwise("unchanged"),
        }
        return joined.withColumns(output_columns).drop(
            "version", "corrects", "fix", "fixes"
        )

    def fold_corrections(self) -> None:
        """Compact the table by applying its corrections. Use when many have accumulated."""
        games = self.read().drop("line_no", "action")
        self.table.replace(self._entries(games), f"folded-{self.table.version}")

    def _games(self) -> DataFrame:
        return self.table.read().filter("corrects IS NULL")

    def _corrections(self) -> DataFrame:
        latest = F.max(struct("version", "eco", "line_no")).alias("fix")
        corrections = self.table.read_appended().filter("corrects")
        return corrections.groupBy("fingerprint").agg(latest, count("*").alias("fixes"))

    def _entries(self, df: DataFrame) -> DataFrame:
        versioned = df.withColumn("version", lit(self.table.version + 1))
        return versioned.to(StructType.fromDDL(_GAME_LOG_SCHEMA))


class StoredProfiles:
    """The ``profiles`` table of a store, with one current row per account."""

    def __init__(self, spark: SparkSession, store_path: str):
        self.table = VersionedTable(
            spark, f"{store_path}/profiles", profiles.CURRENT_SCHEMA
        )

    def start_from(self, players: DataFrame) -> None:
        """Initialize the table with each account's latest profile if it does not exist."""
        if not self.table.exists():
            accounts = profiles.get_latest_account_profiles(players).withColumn(
                "action", lit("unchanged")
            )
            self.table.replace(accounts, INITIAL_LABEL)

    def upsert(self, file: DeliveredFile) -> None:
        """Idempotently upsert the last profile for each account in a file."""
        if not self.table.has(file.label):
            file.set_invalid_aside(self.table)
            self.table.replace(profiles.upsert(self.read(), file.records), file.label)

    def read(self) -> DataFrame:
        """Read the profiles, each with the ``action`` from the latest upsert."""
        return self.table.read()


def get_quarantine_table(table: VersionedTable) -> VersionedTable:
    """Return the quarantine table for ``table``, holding rejected lines' raw text and reason."""
    return VersionedTable(
        table.spark, f"{table.path}_quarantine", json_lines.REJECTED_SCHEMA
    )


def merge_games(initial: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Merge game lines into the table under ``store_path``, seeded from ``initial`` if new."""
    stored_games = StoredGames(lines.sparkSession, store_path)
    stored_games.start_from(initial)
    stored_games.merge(DeliveredFile(lines, GAME_SCHEMA))
    return stored_games.read()


def upsert_profiles(initial: DataFrame, lines: DataFrame, store_path: str) -> DataFrame:
    """Upsert profile lines into the table under ``store_path``, seeded from ``initial`` if new."""
    stored_profiles = StoredProfiles(lines.sparkSession, store_path)
    stored_profiles.start_from(initial)
    stored_profiles.upsert(DeliveredFile(lines, PROFILE_SCHEMA))
    return stored_profiles.read()
