"""Chart job: convert three report outputs into series for two bar charts and a pie chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, translate

from gamegraph.reports.folders import OPENINGS, RESULTS, YEARS

CHARTED_REPORTS = (OPENINGS, YEARS, RESULTS)

# Characters stripped from chart labels.
_LABEL_STRIP_CHARS = "[]."


def openings_series(opening_counts: DataFrame) -> DataFrame:
    """Return game counts per opening, excluding continuations (families ending in ``-``)."""
    points = _to_chart_points(opening_counts, "openings", _clean_label("eco"), "count")
    return points.filter(~col("x").endswith("-"))


def years_series(early_players: DataFrame) -> DataFrame:
    """Return early player counts per registration year."""
    return _to_chart_points(early_players, "years", col("date").cast("string"), "count")


def results_series(result_shares: DataFrame) -> DataFrame:
    """Return the fraction of games per result pair. Incomplete pairs are labelled ``null``."""
    label = coalesce(_clean_label("result"), lit("null"))
    return _to_chart_points(result_shares, "results", label, "percentage")


def read_series(spark: SparkSession, output: str) -> DataFrame:
    """Return the points (``chart``, ``x``, ``y``) of all three charts from reports in ``output``."""
    return (
        openings_series(OPENINGS.read(spark, output))
        .union(years_series(YEARS.read(spark, output)))
        .union(results_series(RESULTS.read(spark, output)))
    )


def _clean_label(column: str) -> Column:
    return translate(column, _LABEL_STRIP_CHARS, "")


def _to_chart_points(report_df: DataFrame, chart: str, x: Column, y: str) -> DataFrame:
    return report_df.select(lit(chart), x, col(y).cast("double")).toDF(
        "chart", "x", "y"
    )
