"""Incrementally update the additive reports with each delivery, without rescanning old games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from gamegraph.graph.model import build_edges
from gamegraph.reports.standard import OPENING
from gamegraph.sources.versioned import VersionedTable

_KEY_COLUMNS = ("report", "subject", "detail")
_SCHEMA = "report string, subject string, detail string, count_before bigint, count_after bigint"


def get_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of counts before and after the latest delivery."""
    return VersionedTable(spark, path, _SCHEMA)


def add_games(
    counts_table: VersionedTable,
    games: DataFrame,
    delivery_id: str,
    opening: str = OPENING,
) -> None:
    """Add games to the counts per opening, White player, Black player and result pair.

    ``delivery_id`` identifies this batch of games. The update is idempotent: a delivery that has
    already been applied is skipped.
    """
    current = counts_table.read().withColumn("count_before", col("count_after"))
    increments = _explode_count_keys(games, opening).withColumns(
        {"count_before": lit(0), "count_after": lit(1)}
    )
    sums = [F.sum(column).alias(column) for column in ("count_before", "count_after")]
    counts_table.replace(
        current.unionByName(increments).groupBy(*_KEY_COLUMNS).agg(*sums), delivery_id
    )


def _explode_count_keys(games: DataFrame, opening: str) -> DataFrame:
    """Explode each game into one row per count it contributes to, in a single pass."""
    count_keys = array(
        _build_count_key("opening", "eco"),
        _build_count_key("white", "src"),
        _build_count_key("black", "dst"),
        _build_count_key("result", "w_result", "b_result"),
    )
    opening_filter = (col("report") != "opening") | col("subject").contains(opening)
    return build_edges(games).select(inline(count_keys)).filter(opening_filter)


def _build_count_key(report: str, subject: str, detail: str | None = None) -> Column:
    values = (
        lit(report),
        col(subject),
        col(detail) if detail else lit(None).cast("string"),
    )
    return struct(*[value.alias(name) for value, name in zip(values, _KEY_COLUMNS)])
