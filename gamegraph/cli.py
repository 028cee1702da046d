"""Command-line interface with one subcommand per job. Paths may use any Spark file system."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gamegraph.catalog import all_queries
from gamegraph.crawl import end_to_end, ingest
from gamegraph.graph import pagerank
from gamegraph.reports import charts, folders, standard
from gamegraph.session import build_session, configure_shuffle_partitions
from gamegraph.sources.json_lines import read_numbered_lines
from gamegraph.sources.tables import read_table, write_table
from gamegraph.store.delivery import validate
from gamegraph.store.games import archive
from gamegraph.store.loading import Store
from gamegraph.streaming.jobs import JOBS
from gamegraph.streaming.target import Target

# Default input and output paths.
GAME_FILE = "matches.json"
PROFILE_FILE = "players.json"
OUTPUT = "output"

_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gamegraph").setLevel(logging.INFO)
    with build_session(f"gamegraph {args.job}") as spark:
        args.run(spark, args)


def build_parser() -> ArgumentParser:
    """Build a parser that exposes the job as ``run(spark, args)`` and rejects unknown flags."""
    parser = ArgumentParser(prog="gamegraph", description=__doc__, allow_abbrev=False)
    subcommands = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, run: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        summary = _docstring_summary(doc_source or run)
        job = subcommands.add_parser(
            name,
            help=summary,
            description=summary,
            allow_abbrev=False,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        job.set_defaults(run=run)
        return job

    job = add_job("ingest", _ingest)
    _add_table_args(job, "payloads")
    _add_crawl_file_args(job)
    _add_limit_arg(job, default=ingest.DEFAULT_MAX_GAMES)
    job.add_argument(
        "--rejectsPath", help="table in which to keep payloads that don't decode"
    )

    job = add_job("resume", _resume)
    _add_table_args(job, "payloads", "games", "players")
    _add_crawl_file_args(job)

    job = add_job("reports", _reports)
    _add_game_file_arg(job)
    _add_profile_file_arg(job)
    job.add_argument("--outputPath", default=OUTPUT, help="folder for q1 to q7")
    job.add_argument(
        "--singleFile", action="store_true", help="write one file per report"
    )
    job.add_argument(
        "--foldCase", action="store_true", help="ignore the case of profile usernames"
    )
    _add_report_args(job)

    job = add_job("charts", _charts)
    job.add_argument(
        "--outputPath", default=OUTPUT, help="folder that holds q1, q4 and q7"
    )
    _add_result_path_arg(job)

    job = add_job("end_to_end", _end_to_end)
    _add_table_args(job, "payloads")
    job.add_argument("--outputPath", default=OUTPUT, help="folder for all stages")
    _add_limit_arg(job, default=None)
    _add_result_path_arg(job)

    job = add_job("validate", _validate)
    _add_game_file_arg(job)
    _add_profile_file_arg(job)
    job.add_argument("--outputPath", required=True, help="folder for the three tables")

    for name, run, add_inputs in (
        (
            "init_store",
            _init_store,
            [lambda job: _add_table_args(job, "games", "players")],
        ),
        ("load", _load, [_add_game_file_arg, _add_profile_file_arg]),
        ("merge", _merge, [_add_game_file_arg]),
        ("upsert", _upsert, [_add_profile_file_arg]),
        ("refresh", _refresh, [_add_game_file_arg]),
        ("fold", _apply_corrections, []),
    ):
        job = add_job(name, run)
        for add_input in add_inputs:
            add_input(job)
        job.add_argument(
            "--storePath", required=True, help="folder of the stored tables"
        )

    job = add_job("archive", _archive)
    _add_table_args(job, "games")
    job.add_argument(
        "--archivePath", required=True, help="archive, partitioned by month"
    )

    job = add_job("query", _query)
    job.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    job.add_argument(
        "--dataPath", required=True, help="folder that holds the input tables"
    )
    job.add_argument("--outputPath", help="where a query that writes keeps its files")
    _add_result_path_arg(job)

    for name, stream_job in JOBS.items():
        job = add_job(name, _stream, doc_source=stream_job.run)
        _add_table_args(job, *stream_job.tables)
        job.add_argument(
            "--outputPath", required=True, help="folder for the job's tables"
        )
        job.add_argument(
            "--checkpointPath", required=True, help="folder for the job's progress"
        )
        job.add_argument(
            "--interval", help="keep running with this trigger, such as '1 minute'"
        )
        job.add_argument(
            "--filesPerBatch", type=int, help="most new files to take at once"
        )
    return parser


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Write a crawl's games and first-seen profiles as JSON lines."""
    (payloads,) = _read_tables(spark, args, "payloads")
    ingest.ingest(
        payloads, args.matchesFile, args.playersFile, args.number, args.rejectsPath
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Append a crawl's games and profiles that are missing from earlier crawls."""
    tables = _read_tables(spark, args, "payloads", "games", "players")
    ingest.resume(*tables, args.matchesFile, args.playersFile)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the seven standard reports from a game file and a profile file."""
    input_paths = args.inputMatchesPath, args.inputPlayersPath
    configure_shuffle_partitions(spark, input_paths)
    reports = (
        folders.OPENINGS.asking(containing=args.opening),
        folders.POPULARITY,
        folders.COUNTRIES.asking(
            white_country=args.whiteCountry, black_country=args.blackCountry
        ),
        folders.YEARS.asking(before=args.joinedBefore),
        folders.PLAYS,
        folders.IMPORTANCE.asking(reset=args.reset, tolerance=args.tolerance),
        folders.RESULTS,
    )
    graph = folders.read_graph(spark, *input_paths, args.foldCase)
    folders.write_reports(graph, args.outputPath, reports, args.singleFile)


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Build chart series from report output."""
    _write_or_preview(charts.read_series(spark, args.outputPath), args.resultPath)


def _end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, reports and charts, resuming from the first incomplete stage."""
    configure_shuffle_partitions(spark, [args.payloads])
    series = end_to_end.crawl_to_charts(
        spark, args.payloads, args.outputPath, args.number
    )
    _write_or_preview(series, args.resultPath)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Parse a game file and a profile file into typed tables, quarantining invalid lines."""
    input_paths = args.inputMatchesPath, args.inputPlayersPath
    configure_shuffle_partitions(spark, input_paths)
    validate(
        *(read_numbered_lines(spark, path) for path in input_paths), args.outputPath
    )


def _init_store(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store with the games and profiles from earlier crawls."""
    Store(spark, args.storePath).start_from(
        *_read_tables(spark, args, "games", "players")
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Update a store's games, profiles and report counts from a delivery."""
    input_paths = args.inputMatchesPath, args.inputPlayersPath
    _open_store(spark, args, *input_paths).load(*input_paths)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a game file into a store's games."""
    _open_store(spark, args, args.inputMatchesPath).merge(args.inputMatchesPath)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a profile file into a store's profiles."""
    _open_store(spark, args, args.inputPlayersPath).upsert(args.inputPlayersPath)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a store's report counts from a game file."""
    _open_store(spark, args, args.inputMatchesPath).refresh(args.inputMatchesPath)


def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a store's games with all opening corrections applied."""
    _open_store(spark, args).games.fold_corrections()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Load games into an archive partitioned by month played."""
    archive(*_read_tables(spark, args, "games"), args.archivePath)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    query = all_queries()[args.name]
    if args.outputPath and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes no files of its own; use --resultPath for its result"
        )
    options = {"output": args.outputPath} if args.outputPath else {}
    configure_shuffle_partitions(spark, [args.dataPath])
    _write_or_preview(query(spark, args.dataPath, **options), args.resultPath)


def _stream(spark: SparkSession, args: Namespace) -> None:
    target = Target(args.outputPath, args.checkpointPath, args.interval)
    JOBS[args.job].start(
        spark, vars(args), target, args.filesPerBatch
    ).awaitTermination()


def _read_tables(spark: SparkSession, args: Namespace, *tables: str) -> list[DataFrame]:
    paths = {table: vars(args)[table] for table in tables}
    configure_shuffle_partitions(spark, paths.values())
    return [read_table(spark, path, table) for table, path in paths.items()]


def _open_store(spark: SparkSession, args: Namespace, *input_paths: str) -> Store:
    configure_shuffle_partitions(spark, [args.storePath, *input_paths])
    return Store(spark, args.storePath)


def _write_or_preview(result: DataFrame, path: str | None) -> None:
    if path:
        write_table(result, path)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def _add_table_args(job: ArgumentParser, *tables: str) -> None:
    for table in tables:
        first, *rest = table.split("_")
        flag = f"--{first}{''.join(map(str.capitalize, rest))}Path"
        job.add_argument(
            flag, dest=table, required=True, help=f"data of the table {table}"
        )


def _add_game_file_arg(job: ArgumentParser) -> None:
    job.add_argument(
        "--inputMatchesPath", default=GAME_FILE, help="games as JSON lines"
    )


def _add_profile_file_arg(job: ArgumentParser) -> None:
    job.add_argument(
        "--inputPlayersPath", default=PROFILE_FILE, help="profiles as JSON lines"
    )


def _add_report_args(job: ArgumentParser) -> None:
    for flag, arg_type, default, help_text in (
        ("--opening", str, standard.OPENING, "q1: text in the opening's name"),
        ("--whiteCountry", str, standard.WHITE_COUNTRY, "q3: White's country code"),
        ("--blackCountry", str, standard.BLACK_COUNTRY, "q3: Black's country code"),
        (
            "--joinedBefore",
            datetime.fromisoformat,
            standard.JOINED_BEFORE,
            "q4: ISO date or time",
        ),
        ("--reset", float, pagerank.RESET_PROBABILITY, "q6: reset probability"),
        (
            "--tolerance",
            float,
            pagerank.TOLERANCE,
            "q6: gain in rank that is too small to pass on",
        ),
    ):
        job.add_argument(flag, type=arg_type, default=default, help=help_text)


def _add_crawl_file_args(job: ArgumentParser) -> None:
    job.add_argument(
        "--matchesFile", "--matches-file", default=GAME_FILE, help="folder of games"
    )
    job.add_argument(
        "--playersFile",
        "--players-file",
        default=PROFILE_FILE,
        help="folder of profiles",
    )


def _add_limit_arg(job: ArgumentParser, default: int | None) -> None:
    def parse_limit(text: str) -> int | None:
        if text != "all" and not text.isdigit():
            raise ArgumentTypeError("expected a number of games or 'all'")
        return None if text == "all" else int(text)

    job.add_argument(
        "--number", type=parse_limit, default=default, help="games to take, or 'all'"
    )


def _add_result_path_arg(job: ArgumentParser) -> None:
    job.add_argument(
        "--resultPath", help="store the result as Parquet instead of previewing it"
    )


def _docstring_summary(function: Callable) -> str:
    return (inspect.getdoc(function) or "").partition("\n")[0].replace("``", "")
