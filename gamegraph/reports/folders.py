"""Report job: read the game and profile files and write JSON reports to directories q1 to q7."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from gamegraph.graph.model import PropertyGraph
from gamegraph.plans.scratch import materialize
from gamegraph.plans.shaping import run_concurrently
from gamegraph.reports import standard
from gamegraph.sources.files import escape_glob
from gamegraph.sources.json_lines import read_games, read_profiles

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
    "compression": "none",
}


@dataclass(frozen=True)
class Report:
    """A standard report's output directory, compute function, schema and sort order."""

    folder: str
    compute: Callable[[PropertyGraph], DataFrame]
    schema: str
    descending: tuple[str, ...] = ()

    def asking(self, **parameters: object) -> Report:
        """Return a copy of the report with ``parameters`` bound to its function in `standard`."""
        return replace(self, compute=partial(self.compute, **parameters))

    def write(
        self, graph: PropertyGraph, output: str, single_file: bool = False
    ) -> None:
        """Compute the report and overwrite its directory under ``output``.

        The sort order is global across part files. ``single_file`` writes all records from one
        task, so use it only for small reports.
        """
        df = self.compute(graph)
        if self.descending:
            tiebreaker_cols = df.drop(*self.descending).columns
            df = df.orderBy(*map(desc, self.descending), *tiebreaker_cols)
        writer = (df.coalesce(1) if single_file else df).write.options(**_JSON_OPTIONS)
        writer.mode("overwrite").json(f"{output}/{self.folder}")

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Recursively read every ``.json`` file in the report's directory."""
        reader = spark.read.schema(self.schema).options(**_JSON_OPTIONS)
        path = escape_glob(f"{output}/{self.folder}")
        return reader.json(path, recursiveFileLookup=True, pathGlobFilter="*.json")


OPENINGS = Report("q1", standard.opening_counts, "eco string, count bigint", ("count",))
POPULARITY = Report(
    "q2", standard.popularity, "id string, max_followers bigint", ("max_followers",)
)
COUNTRIES = Report(
    "q3",
    standard.games_by_country,
    "w_player string, w_country string, b_player string, b_country string",
)
YEARS = Report("q4", standard.early_players, "date int, count bigint")
PLAYS = Report(
    "q5",
    standard.play_counts,
    "id string, inDegree bigint, outDegree bigint",
    ("inDegree", "outDegree"),
)
IMPORTANCE = Report(
    "q6",
    standard.importance,
    "player_id bigint, id string, title string, status string, country string,"
    " followers bigint, is_streamer boolean, joined timestamp, pagerank double",
    ("pagerank",),
)
RESULTS = Report(
    "q7",
    standard.result_shares,
    "w_result string, b_result string, count bigint, percentage double, result string",
    ("count",),
)
REPORTS = (OPENINGS, POPULARITY, COUNTRIES, YEARS, PLAYS, IMPORTANCE, RESULTS)


def write_reports(
    graph: PropertyGraph,
    output: str,
    reports: Sequence[Report] = REPORTS,
    single_file: bool = False,
) -> None:
    """Write the reports concurrently, overwriting each report's directory under ``output``."""
    write_actions = [
        partial(report.write, graph, output, single_file) for report in reports
    ]
    run_concurrently(graph.edges.sparkSession, write_actions)


def read_graph(
    spark: SparkSession, games_path: str, profiles_path: str, fold_case: bool = False
) -> PropertyGraph:
    """Build the graph from two JSON-lines files, keeping only the columns the reports need.

    Each file is parsed once and materialized as Parquet without the PGN text, which makes up most
    of the input.
    """
    records = read_games(spark, games_path), read_profiles(spark, profiles_path)
    graph = PropertyGraph.of(*records, fold_case)
    edges = graph.edges.select("src", "dst", "w_result", "b_result", "eco")
    materialize_actions = partial(materialize, graph.vertices), partial(
        materialize, edges
    )
    return PropertyGraph(*run_concurrently(spark, materialize_actions))


def report_on_files(
    spark: SparkSession, games_path: str, profiles_path: str, output: str
) -> None:
    """Read the two JSON-lines files and write all seven reports with their default parameters."""
    write_reports(read_graph(spark, games_path, profiles_path), output)


def read_report_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read and union all seven reports as ``folder``, ``subject``, ``detail`` and ``amount``."""
    null, username = lit(None), col("id")
    degree_type = when(col("inDegree").isNotNull(), "inDegree").otherwise("outDegree")
    projections = {
        OPENINGS: (col("eco"), null, col("count")),
        POPULARITY: (username, null, col("max_followers")),
        COUNTRIES: (col("w_player"), col("b_player"), null),
        YEARS: (col("date"), null, col("count")),
        PLAYS: (username, degree_type, coalesce("inDegree", "outDegree")),
        IMPORTANCE: (username, col("country"), col("pagerank")),
        RESULTS: (col("w_result"), col("b_result"), col("percentage")),
    }
    report_dfs = [
        report.read(spark, output).select(
            lit(report.folder).alias("folder"),
            subject.cast("string").alias("subject"),
            detail.cast("string").alias("detail"),
            amount.cast("double").alias("amount"),
        )
        for report, (subject, detail, amount) in projections.items()
    ]
    return reduce(DataFrame.union, report_dfs)
