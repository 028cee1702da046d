"""Report and chart queries over the tables in a data directory.

Reports are written to their directories under ``output``, or under a scratch directory if none is
given, then read back and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamegraph.graph.model import PropertyGraph
from gamegraph.plans.scratch import scratch_path
from gamegraph.reports import charts, folders, refresh, standard
from gamegraph.schemas import GAME_SCHEMA
from gamegraph.sources.json_lines import (
    compute_delivery_fingerprint,
    decode_valid_records,
)
from gamegraph.sources.tables import load, table_path


def sicilian_opening_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q1: games per Sicilian opening family.

    Returns one row per family (``eco``) containing ``Sicilian`` (case-sensitive), with the
    ``count`` of its game rows.
    """
    return _publish_report(folders.OPENINGS, spark, data_dir, output)


def player_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q2: the highest follower count recorded for each player.

    Returns one row per stored username (``id``), with ``max_followers`` over all its profile rows.
    Null usernames are grouped into one additional row.
    """
    return _publish_report(folders.POPULARITY, spark, data_dir, output)


def games_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q3: games with White from the United States or Black from Spain.

    Returns one row per matching game and pair of its players' profile rows, with both usernames
    and countries. Self-play and games with an unknown player are excluded.
    """
    return _publish_report(folders.COUNTRIES, spark, data_dir, output)


def early_players_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q4: early members who have played as White, by year of registration.

    The player must have registered before 12 September 2015, and the opponent must also have a
    profile. ``date`` is the year; a username that was registered twice adds to ``count`` twice.
    """
    return _publish_report(folders.YEARS, spark, data_dir, output)


def play_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q5: game counts per player as Black (in-degree) and as White (out-degree).

    Returns one row per player and colour played, with the other degree null. Players without a
    profile are included, and null usernames are grouped into one row per colour.
    """
    return _publish_report(folders.PLAYS, spark, data_dir, output).toDF(
        "id", "in_degree", "out_degree"
    )


def player_pagerank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q6: player importance by PageRank, with edges directed from White to Black.

    Returns one row per distinct profile, with the username as ``id``. Ranks average 1 across all
    usernames, including those without games.
    """
    return _publish_report(folders.IMPORTANCE, spark, data_dir, output)


def result_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report q7: the count and share of each pair of results.

    Counts every game row, treating null as a distinct result. ``percentage`` is a fraction, and
    ``result`` is the pair's label.
    """
    return _publish_report(folders.RESULTS, spark, data_dir, output)


def player_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by follower count and by games played in each colour.

    Returns one row per ``board`` and ``place``. Ties are broken by username, so ranks are unique.
    """
    return standard.leaderboards(_load_graph(spark, data_dir))


def run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all seven reports from the raw game and profile lines and return their records.

    A malformed line is treated as an all-null record. Each written record is returned with its
    ``folder``, its one or two keys as ``subject`` and ``detail``, and its metric as ``amount``.
    """
    output = output or scratch_path(spark, "reports")
    games_path = table_path(data_dir, "game_lines")
    profiles_path = table_path(data_dir, "player_lines")
    folders.report_on_files(spark, games_path, profiles_path, output)
    return folders.read_report_summary(spark, output)


def chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three charted reports and convert their output into chart points.

    Returns one row per point: the ``chart`` (openings, years or results), its label ``x`` and its
    value ``y``.
    """
    output = output or scratch_path(spark, "reports")
    folders.write_reports(_load_graph(spark, data_dir), output, charts.CHARTED_REPORTS)
    return charts.read_series(spark, output)


def refresh_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill counts from the stored games, then update them with the delivered lines.

    Returns one row per ``report``, ``subject`` and ``detail``, with the count before and after the
    update. Only valid lines are counted, and the same delivery is never applied twice.
    """
    counts_table = refresh.get_counts_table(
        spark, output or scratch_path(spark, "counts")
    )
    refresh.add_games(counts_table, load(spark, data_dir, "games"), "stored-games")
    lines = load(spark, data_dir, "game_lines")
    refresh.add_games(
        counts_table,
        decode_valid_records(lines, GAME_SCHEMA),
        compute_delivery_fingerprint(lines),
    )
    return counts_table.read()


def _load_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return PropertyGraph.of(
        load(spark, data_dir, "games"), load(spark, data_dir, "players")
    )


def _publish_report(
    report: folders.Report, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or scratch_path(spark, "reports")
    report.write(_load_graph(spark, data_dir), output)
    return report.read(spark, output)
