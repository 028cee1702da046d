"""Test that move handling follows chess rules and position statistics match a per-game replay."""

import logging
import re
from itertools import product
from unittest.mock import Mock

import pytest

from gamegraph.analytics.positions import novelties, transpositions
from gamegraph.plans import scratch
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    game,
    with_game_defaults,
    runs,
    read_table_rows,
)

SQUARES = [file + rank for rank in "12345678" for file in "abcdefgh"]


def get_successor_positions(position):
    """Return legal successor positions by trying every candidate move with an explicit origin."""
    moves = {"O-O", "O-O-O"}
    for origin, piece in zip(SQUARES, position.board):
        if piece in "Pp":
            promotions = ["", "=Q", "=R", "=B", "=N"]
            moves.update(
                map("".join, product(["", f"{origin[0]}x"], SQUARES, promotions))
            )
        elif piece != "." and piece.isupper() == position.white_to_move:
            moves.update(
                map("".join, product([piece.upper() + origin], ["", "x"], SQUARES))
            )
    return filter(None, map(position.play, moves))


def read_all_games(data_dir):
    tables = "games", "league_games"
    return [
        {**row, "source": table}
        for table in tables
        for row in read_table_rows(data_dir, table)
    ]


def create_site_games_df(spark, rows):
    return make_df(spark, "games", with_game_defaults(rows)).selectExpr(
        "*", "'games' AS source"
    )


def count_move_sequences(position, depth):
    return (
        sum(
            count_move_sequences(successor, depth - 1)
            for successor in get_successor_positions(position)
        )
        if depth
        else 1
    )


def test_transpositions_group_move_orders_by_position(spark):
    moves_by_player = {
        "ann": "Nf3 d5 d4",
        "bob": "d4 d5 Nf3 Ke5 e3",
        "cy": "d4 d5 Nf3",
        "dee": "e5 e4",
    }
    games = [
        game(name, "eve", pgn=f"\n{moves}") for name, moves in moves_by_player.items()
    ]
    position = "rnbqkbnr/ppp1pppp/8/3p4/3P4/5N2/PPP1PPPP/RNBQKB1R b KQkq -"
    actual_df = transpositions(
        make_df(spark, "games", with_game_defaults([*games, games[0], games[0]]))
    )
    assert_same_rows(actual_df, [(position, 2, 3, 3, "d4 d5 Nf3", 2)])


def test_novelties_materialize_only_rows_and_replays_and_hash_positions_once(
    spark, monkeypatch
):
    monkeypatch.setattr(
        scratch, "write_table", write_spy := Mock(wraps=scratch.write_table)
    )
    actual_df = novelties(
        create_site_games_df(spark, [game("ann", "bob", pgn="\ne4 e5")])
    )
    assert write_spy.call_count == 2
    assert "md5" not in get_executed_plan(actual_df)
