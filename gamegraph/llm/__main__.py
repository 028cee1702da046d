"""Run a training-data query on a data folder, and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gamegraph.catalog import discover_queries
from gamegraph.session import build_session, configure_shuffle_partitions
from gamegraph.sources.tables import write_table


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the query ``name``, ``dataPath`` and ``resultPath`` from the command line."""
    parser = ArgumentParser(
        prog="python -m gamegraph.llm", description=__doc__, allow_abbrev=False
    )
    parser.add_argument("name", choices=discover_queries("llm"))
    parser.add_argument(
        "--dataPath", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--resultPath", required=True, help="folder for the result")
    return parser.parse_args(argv)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run the selected query and write its result."""
    configure_shuffle_partitions(spark, [args.dataPath])
    write_table(
        discover_queries("llm")[args.name](spark, args.dataPath), args.resultPath
    )


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session(f"gamegraph {arguments.name}") as session:
        run_query(session, arguments)
