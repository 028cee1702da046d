"""Ingest and export JSON Lines deliveries."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from gamegraph.functions.records import is_complete
from gamegraph.plans.scratch import cached
from gamegraph.plans.shaping import run_concurrently
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA
from gamegraph.sources.json_lines import (
    filter_accepted,
    validate_lines,
    filter_rejected,
    write_records,
)
from gamegraph.sources.tables import write_table

log = logging.getLogger(__name__)


def validate(
    game_lines: DataFrame, player_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Validate each line and write it to the ``games``, ``profiles`` or ``quarantine`` table.

    Returns the quarantine table, which has each rejected line's ``source``, raw text and reason.
    """
    with (
        cached(validate_lines(game_lines, GAME_SCHEMA)) as games,
        cached(validate_lines(player_lines, PROFILE_SCHEMA)) as profiles,
    ):
        rejected_games = filter_rejected(games, GAME_SCHEMA).withColumn(
            "source", lit("game_lines")
        )
        rejected_profiles = filter_rejected(profiles, PROFILE_SCHEMA).withColumn(
            "source", lit("player_lines")
        )
        tables = {
            "games": filter_accepted(games),
            "profiles": filter_accepted(profiles),
            "quarantine": rejected_games.unionByName(
                rejected_profiles, allowMissingColumns=True
            ),
        }
        writes = [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ]
        return run_concurrently(game_lines.sparkSession, writes)[-1]


def export(df: DataFrame, schema: StructType, path: str) -> int:
    """Overwrite a JSON Lines directory with the complete rows and return the skipped row count."""
    is_complete_row = is_complete(schema)
    observation = Observation()
    observed = df.observe(observation, count_if(~is_complete_row).alias("skipped"))
    written_count = write_records(
        observed.filter(is_complete_row), schema, path, "overwrite"
    )
    skipped_count = observation.get["skipped"]
    log.info(
        "wrote %s lines to %s and skipped %s incomplete rows",
        written_count,
        path,
        skipped_count,
    )
    return skipped_count
