"""Test the report and chart jobs through the CLI using small synthetic input files."""

import json

import pytest

from gamegraph.graph.model import PropertyGraph
from gamegraph.reports import charts, folders
from gamegraph.sources.tables import load
from tests.support import (
    assert_same_rows,
    run_sql_query,
    game,
    with_game_defaults,
    profile,
    run_job,
    runs,
    write_tables,
    read_json_records,
)

GAMES = [
    game("Ann", "bob", eco="https://chess.example/o/Sicilian-St.-George", pgn=""),
    game("ann", "Bob", eco="https://chess.example/o/Sicilian-Defense-2.Nf3", pgn=""),
    game("bob", "ghost", "agreed", "agreed", eco="Sicilian-Defense-2.c3", pgn=""),
    game("ann", "ann", pgn=""),
]
PROFILES = [
    profile("ann", 1),
    profile("bob", 2, country="FR", followers=9, joined=1_500_000_000),
]


def run_report_job(spark, base_dir, profiles, *flags):
    for name, records in ("games", GAMES), ("profiles", profiles):
        (base_dir / name).write_text("\n\n".join(map(json.dumps, records)))
    input_args = (
        "--inputMatchesPath",
        base_dir / "games",
        "--inputPlayersPath",
        base_dir / "profiles",
    )
    run_job(spark, "reports", *input_args, "--outputPath", base_dir / "out", *flags)
    return base_dir / "out"


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Run the report job over stale output from a previous run and return the output directory."""
    base_dir = tmp_path_factory.mktemp("reports")
    (base_dir / "out/q5").mkdir(parents=True)
    (base_dir / "out/q5/part-00007.json").write_text('{"id": "stale", "inDegree": 1}')
    return run_report_job(spark, base_dir, PROFILES, "--singleFile")


def test_report_job_writes_expected_records(output):
    assert read_json_records(output / "q1") == [
        {"eco": "Sicilian-Defense-", "count": 2},
        {"eco": "Sicilian-St.-George", "count": 1},
    ]
    assert read_json_records(output / "q2") == [
        {"id": "bob", "max_followers": 9},
        {"id": "ann", "max_followers": 3},
    ]
    pairing = {
        "w_player": "ann",
        "w_country": "US",
        "b_player": "bob",
        "b_country": "FR",
    }
    assert read_json_records(output / "q3") == [pairing, pairing]
    assert read_json_records(output / "q4") == [{"date": 2014, "count": 1}]
    assert read_json_records(output / "q5") == [
        {"id": "bob", "inDegree": 2},
        {"id": "ann", "inDegree": 1},
        {"id": "ghost", "inDegree": 1},
        {"id": "ann", "outDegree": 3},
        {"id": "bob", "outDegree": 1},
    ]
    assert [record["id"] for record in read_json_records(output / "q6")] == [
        "bob",
        "ann",
    ]
    assert [record["percentage"] for record in read_json_records(output / "q7")] == [
        0.75,
        0.25,
    ]


@runs("run_reports")
def test_report_job_matches_sql_on_parsed_lines(result, data_dir, tmp_path):
    fields = "white_username", "black_username", "white_result", "black_result"
    parsed_rows = run_sql_query("read_game_lines", data_dir)
    games = with_game_defaults(
        game(*map(row.get, fields), eco=row["eco"]) for row in parsed_rows
    )
    players = [
        {"profile_seq": r["line_no"], **r}
        for r in run_sql_query("read_player_lines", data_dir)
    ]
    tables_dir = write_tables(tmp_path, games=games, players=players)

    def get_expected_rows(folder, query, subject_col, detail_col, amount_col):
        return [
            (folder, r[subject_col], r.get(detail_col), r.get(amount_col))
            for r in run_sql_query(query, tables_dir)
        ]

    degree_labels = {"in_degree": "inDegree", "out_degree": "outDegree"}
    year_counts = run_sql_query("early_players_by_year", tables_dir)
    play_counts = run_sql_query("play_counts", tables_dir)
    expected = [
        *get_expected_rows("q1", "sicilian_opening_counts", "eco", None, "count"),
        *get_expected_rows("q2", "player_popularity", "id", None, "max_followers"),
        *get_expected_rows("q3", "games_by_country", "w_player", "b_player", None),
        *[("q4", str(r["date"]), None, r["count"]) for r in year_counts],
        *[
            ("q5", r["id"], label, r[c])
            for r in play_counts
            for c, label in degree_labels.items()
            if r[c]
        ],
        *get_expected_rows("q6", "player_pagerank", "id", "country", "pagerank"),
        *get_expected_rows("q7", "result_shares", "w_result", "b_result", "percentage"),
    ]
    assert_same_rows(
        result, [(*r[:3], None if r[3] is None else float(r[3])) for r in expected]
    )


def test_single_file_flag_writes_one_file_per_report(output):
    assert [len(list(folder.glob("*.json"))) for folder in output.glob("q?")] == [1] * 7


def test_sort_order_is_preserved_across_part_files(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    graph = PropertyGraph.of(
        load(spark, sample_dir, "games"), load(spark, sample_dir, "players")
    )
    folders.RESULTS.write(graph, str(tmp_path))
    counts = [record["count"] for record in read_json_records(tmp_path / "q7")]
    assert len(list(tmp_path.glob("q7/*.json"))) > 1
    assert counts == sorted(counts, reverse=True)


def test_chart_job_reads_report_output(spark, output, tmp_path):
    run_job(
        spark, "charts", "--outputPath", output, "--resultPath", tmp_path / "series"
    )
    expected = [
        ("openings", "Sicilian-St-George", 1.0),
        ("years", "2014", 1.0),
        ("results", "win-resigned", 0.75),
        ("results", "agreed-agreed", 0.25),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "series")), expected)


def test_charts_read_json_files_recursively_and_ignore_other_files(spark, tmp_path):
    files = {
        "q1/a.json": {"eco": "[A.]", "count": 1},
        "q1/deep/er/b.json": {"eco": "A", "count": 2},
        "q1/c.json": {"eco": "B-...", "count": 3},
        "q1/notes.txt": {"eco": "C", "count": 4},
        "q4/a.json": {"date": 2010, "count": 5},
        "q7/a.json": {"w_result": "win", "count": 1, "percentage": 1.0},
    }
    for name, record in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps(record))
    series_df = charts.read_series(spark, str(tmp_path)).drop("chart")
    assert_same_rows(series_df, [("A", 1.0), ("A", 2.0), ("2010", 5.0), ("null", 1.0)])


def test_report_job_supports_custom_parameters_and_case_insensitive_matching(
    spark, tmp_path
):
    flags = (
        "--opening George --whiteCountry DE --blackCountry NO --joinedBefore 2020-01-01"
    )
    profiles = [*PROFILES, profile("GHOST", 3, country="NO")]
    output = run_report_job(
        spark, tmp_path, profiles, *flags.split(), "--foldCase", "--reset", 1
    )
    assert read_json_records(output / "q1") == [
        {"eco": "Sicilian-St.-George", "count": 1}
    ]
    assert_same_rows(
        folders.COUNTRIES.read(spark, str(output)), [("bob", "FR", "ghost", "NO")]
    )
    assert_same_rows(folders.YEARS.read(spark, str(output)), [(2014, 1), (2017, 1)])
    assert [record["pagerank"] for record in read_json_records(output / "q6")] == [
        1.0
    ] * 3
