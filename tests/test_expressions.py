"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import json

from gamegraph.functions import pgn, text, utc
from gamegraph.functions.games import fingerprint
from gamegraph.schemas import GAME_SCHEMA, PROFILE_SCHEMA
from gamegraph.sources.json_lines import decode_lines, validate_lines
from tests.support import (
    at,
    to_dicts,
    make_df,
    game,
    lines,
    with_game_defaults,
    profile,
    to_tuples,
)


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Assert that the expression maps each key of ``cases``, as column ``x``, to its value."""
    input_df = spark.createDataFrame(
        [(key,) for key in cases], f"x {input_type}"
    ).coalesce(1)
    assert dict(to_tuples(input_df.select("x", expression.alias("y")))) == cases


def test_opening_family(spark):
    cases = {
        "https://chess.example/o/Sicilian-Defense-2.Nf3": "Sicilian-Defense-",
        "https://chess.example/2/Ruy-López ": "Ruy-López ",
        "https://chess.example/o/": "",
        "B20": "B",
        "Line-٣": "Line-٣",
        None: None,
    }
    assert_expression_results(spark, text.opening_family("x"), cases)


def test_extract_tag_returns_first_full_line_match(spark):
    cases = {
        '[Event "a"]\n[Event "b"]\n': "a",
        '[Site "x"]\r\n[Event "a "b" c"]\r\n': 'a "b" c',
        '[Event ""]': "",
        ' [Event "indented"]\n[Event "flush"]': "flush",
        '[Site "[Event "inner"]\n': None,
        '[Event "a"] \n[EventDate "b"]\n[Event "cut': None,
        '\n1. e4\n[Event "after the moves"]': "after the moves",
        None: None,
    }
    assert_expression_results(spark, pgn.extract_tag("Event", "x"), cases)


def test_final_result(spark):
    cases = {
        '[Result "0-1"]\n\n1. e4 {not 0-1} e5 1/2-1/2': "1/2-1/2",
        '[Event "11. Cup 1-0"]\n\n1. e4 0-1': "1-0",
        "1. e4 1-0-1": "0-1",
        "1. e4 e5\n2. d4 1-0": "",
        "1-0 1. e4 *": "",
        None: None,
    }
    assert_expression_results(spark, pgn.final_result("x"), cases)


def test_plies(spark):
    cases = {
        '[A "b"]\n\n1. e4{a b}e5 $2 2.Nf3 2... Qxf7# 1-0': ["e4", "e5", "Qxf7#"],
        '[A "b"]\r\n\r\ne4\r\n\r\ne5 {never closed d4': ["e4", "e5"],
        '[A "b"]\ne4 e5': [],
        "\n" + "Nf3 Nf6 Ng1 Ng8 " * 20_000: ["Nf3", "Nf6", "Ng1", "Ng8"] * 20_000,
    }
    assert_expression_results(spark, pgn.plies("x"), cases)


def test_clock_applies_to_immediately_preceding_ply(spark):
    cases = {
        "\n1. e4 {[%clk 1:02:03.5]} e5 {[%clk 0:00:09]} 2. d4\n{[%clk\t0:00:10]}": [
            3723.5,
            10.0,
        ],
        "\n1. e4 {good} {[%clk 0:00:01]} e5 2. d4 $1 {[%clk 0:00:01]}": [None, None],
        "\n1. e4 {[%clk 0:5:00]}": [None],
    }
    assert_expression_results(
        spark, pgn.side_clocks(pgn.timed_plies("x"), "white"), cases
    )


def test_months_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        at("2023-12-31 23:59:59.999999"): "2023-12",
        at("2024-01-01"): "2024-01",
        at("1969-12-31 23:59:59"): "1969-12",
        None: None,
    }
    assert_expression_results(
        spark, utc.month_label(utc.month_number("x")), cases, "timestamp"
    )


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    games = [
        game("a", "b", "c"),
        game("a:1", "b", ""),
        game("ac", "b", ""),
        game("", "b", "ac"),
    ]
    games += [game(None, "b", "ac"), game("A", "b", "c")]
    games_df = make_df(
        spark, "games", with_game_defaults({**row, "pgn": ""} for row in games * 2)
    )
    assert games_df.select(fingerprint()).distinct().count() == len(games)


def test_strict_decoding_reports_first_invalid_field(spark):
    valid_game = game("ann", "bob", pgn="")
    cases = [
        ({**valid_game, "eco": None, "extra": {}}, None, None),
        (" \t", "blank", None),
        (json.dumps(valid_game) + " x", "malformed", None),
        (json.dumps(valid_game) * 2, "malformed", None),
        (json.dumps([valid_game]), "malformed", None),
        (str(valid_game), "malformed", None),
        ({**valid_game, "white": "ann", "pgn": 1}, "field", "white"),
        (game("ann", 7, pgn=""), "field", "black.username"),
        ({**valid_game, "eco": 20}, "field", "eco"),
        (game("ann", "bob", PGN=""), "field", "pgn"),
    ]
    validated_df = validate_lines(
        make_df(spark, "game_lines", lines(case[0] for case in cases)), GAME_SCHEMA
    )
    assert to_tuples(validated_df.select("reason", "bad_field")) == [
        case[1:] for case in cases
    ]


def test_permissive_decoding_nulls_only_invalid_fields(spark):
    records = [
        profile("ann", followers="1.2k", is_streamer="no", joined=-1),
        "",
        '{"cut": ',
    ]
    partial_row, truncated_row = to_dicts(
        decode_lines(make_df(spark, "player_lines", lines(records)), PROFILE_SCHEMA)
    )
    assert (
        partial_row["username"],
        partial_row["followers"],
        partial_row["is_streamer"],
    ) == ("ann", None, None)
    assert partial_row["joined"] == at("1969-12-31 23:59:59")
    assert {truncated_row[field] for field in PROFILE_SCHEMA.fieldNames()} == {None}
