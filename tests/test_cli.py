"""Test that the CLI runs each job with the given paths and options."""

import json

import pytest

from gamegraph.cli import build_parser
from gamegraph.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    run_sql_query,
    game,
    run_job,
    read_table_rows,
    read_json_records,
)


def test_default_paths():
    args = build_parser().parse_args(["reports"])
    paths = args.inputMatchesPath, args.inputPlayersPath, args.outputPath
    assert paths == ("matches.json", "players.json", "output")
    args = build_parser().parse_args(["ingest", "--payloadsPath", "payloads"])
    assert (args.matchesFile, args.playersFile, args.number) == (*paths[:2], 100)


@pytest.mark.parametrize(
    "argv",
    [
        "reports --colour red",
        "reports --output x",
        "ingest --payloadsPath p --number -1",
    ],
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        build_parser().parse_args(argv.split())


def test_resume_completes_partial_ingestion_in_place(
    spark, rough_dir, empty_dir, tmp_path
):
    source_args = "--payloadsPath", table_path(rough_dir, "payloads")
    output_args = (
        "--matchesFile",
        tmp_path / "games",
        "--playersFile",
        tmp_path / "profiles",
    )
    crawled_games = [
        (row["white_username"], row["pgn"])
        for row in run_sql_query("crawl_to_files", rough_dir)
    ]

    def read_written_games():
        return [
            (r["white"]["username"], r["pgn"])
            for r in read_json_records(tmp_path / "games")
        ]

    run_job(spark, "ingest", *source_args, *output_args, "--number", 1)
    assert len(read_written_games()) == 1
    existing_table_args = [
        f"--{table}Path={table_path(empty_dir, table)}"
        for table in ("games", "players")
    ]
    run_job(spark, "resume", *source_args, *output_args, *existing_table_args)
    assert sorted(read_written_games()) == sorted(set(crawled_games))


def test_games_are_archived(spark, rough_dir, tmp_path):
    games_path = table_path(rough_dir, "games")
    run_job(spark, "archive", "--gamesPath", games_path, "--archivePath", tmp_path)
    archived_df = spark.read.parquet(str(tmp_path)).drop("month")
    assert_same_rows(archived_df, read_table_rows(rough_dir, "games"))


def test_runs_query_by_name(spark, rough_dir, tmp_path):
    run_job(
        spark,
        "query",
        "head_to_head",
        "--dataPath",
        rough_dir,
        "--resultPath",
        tmp_path / "r",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "r")),
        run_sql_query("head_to_head", rough_dir),
    )


def test_stream_accepts_source_output_and_checkpoint_paths(spark, rough_dir, tmp_path):
    source_args = "--gameLinesPath", table_path(rough_dir, "game_lines")
    output_args = (
        "--outputPath",
        tmp_path / "output",
        "--checkpointPath",
        tmp_path / "checkpoint",
    )
    run_job(spark, "stream_land_games", *source_args, *output_args)
    landed_df = spark.read.parquet(str(tmp_path / "output/games/0*"))
    assert_same_rows(landed_df, run_sql_query("stream_land_games", rough_dir))


def test_stream_reads_json_lines_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for black in "Bob", "Cy", "Dee":
        (tmp_path / f"inbox/{black}.json").write_text(
            json.dumps(game("Ann", black, pgn=""))
        )
    source_args = "--gameLinesPath", tmp_path / "inbox", "--filesPerBatch", 2
    output_args = (
        "--outputPath",
        tmp_path / "output",
        "--checkpointPath",
        tmp_path / "checkpoint",
    )
    run_job(spark, "stream_land_games", *source_args, *output_args)
    assert len(list(tmp_path.glob("output/games/0*"))) == 2
    landed_df = spark.read.parquet(str(tmp_path / "output/games/0*")).dropna(
        subset="landed_at"
    )
    assert_same_rows(landed_df.select("dst"), [("bob",), ("cy",), ("dee",)])
