"""Incrementally load delivered JSON Lines files into a store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamegraph.reports import refresh
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA
from gamegraph.sources.json_lines import read_numbered_lines
from gamegraph.store.merging import (
    INITIAL_LABEL,
    DeliveredFile,
    StoredGames,
    StoredProfiles,
)

log = logging.getLogger(__name__)


class Store:
    """A directory holding the merged ``games``, current ``profiles`` and report ``counts`` tables.

    Files are identified by content, and each table ingests a file exactly once, in a single commit.
    An interrupted load can therefore be resumed by rerunning it, and its steps can run separately.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.games = StoredGames(spark, path)
        self.profiles = StoredProfiles(spark, path)
        self.counts = refresh.get_counts_table(spark, f"{path}/counts")

    def start_from(self, games: DataFrame, players: DataFrame) -> None:
        """Initialize missing tables from earlier crawls. Optional, as a store may start empty."""
        self.games.start_from(games)
        self.profiles.start_from(players)
        if not self.counts.exists():
            refresh.add_games(self.counts, games, INITIAL_LABEL)

    def load(self, games_path: str, profiles_path: str) -> None:
        """Merge and count a game file and upsert a profile file, quarantining invalid lines."""
        games_file = self._file(games_path, GAME_SCHEMA)
        self.games.merge(games_file)
        log.info("merged %s", games_path)
        self._count(games_file)
        log.info("counted %s", games_path)
        self.upsert(profiles_path)
        log.info("upserted %s", profiles_path)

    def merge(self, games_path: str) -> None:
        """Merge a game file into the stored games."""
        self.games.merge(self._file(games_path, GAME_SCHEMA))

    def upsert(self, profiles_path: str) -> None:
        """Upsert a profile file into the stored profiles."""
        self.profiles.upsert(self._file(profiles_path, PROFILE_SCHEMA))

    def refresh(self, games_path: str) -> None:
        """Add every valid line of a game file to the stored report counts."""
        self._count(self._file(games_path, GAME_SCHEMA))

    def _count(self, games_file: DeliveredFile) -> None:
        if not self.counts.has(games_file.label):
            refresh.add_games(self.counts, games_file.records, games_file.label)

    def _file(self, path: str, schema: StructType) -> DeliveredFile:
        return DeliveredFile(read_numbered_lines(self._spark, path), schema)
