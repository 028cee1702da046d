"""Tests on small synthetic tables with hand-computed results for ties, nulls and duplicates."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from gamegraph.catalog import all_queries
from tests.support import (
    assert_same_rows,
    at,
    game,
    lines,
    with_game_defaults,
    profile,
    write_tables,
)

JAN, FEB, MAR, APR = (at(f"2024-0{month}-01") for month in (1, 2, 3, 4))
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DRAW = ("agreed", "agreed")
BLACK_WINS = ("timeout", "win")
EXAMPLES = {}


def example(query, expected, games=(), **tables):
    EXAMPLES[query] = expected, {"games": with_game_defaults(games), **tables}


def rated(white_elo, black_elo, pgn_suffix=""):
    return f'[WhiteElo "{white_elo}"]\n[BlackElo "{black_elo}"]\n{pgn_suffix}'


def build_profile_snapshots(sequence_col, *rows):
    """Build sequentially numbered rows from (player_id, username, fetched_at[, extra_fields])."""
    return [
        {
            sequence_col: i,
            "player_id": player_id,
            "username": name,
            "fetched_at": fetched_at,
            **dict(*extra_fields),
        }
        for i, (player_id, name, fetched_at, *extra_fields) in enumerate(rows, 1)
    ]


def fetches(*rows):
    columns = "fetch_id", "entity", "entity_key", "body", "fetched_at"
    return [
        dict(zip(columns, (i, entity, key, json.dumps(body), JAN)))
        for i, (entity, key, body) in enumerate(rows, 1)
    ]


AB, BC, CA = (game(*pair, pgn="") for pair in ("Ab", "bc", "ca"))
DE = game("d", "e", *DRAW, pgn="")
DD = game("d", "D", pgn="")
CRAWL_FETCHES = fetches(
    ("titled", "GM", {"players": ["A", "x", "A"], "others": ["y"]}),
    ("titled", "NM", {"players": ["z"]}),
    ("player_tournaments", "a", {"over": [{"@id": "t"}]}),
    ("tournament", "t", {"rounds": ["r", "lost"]}),
    ("tournament", "stray", {"rounds": []}),
    ("round", "r", {"groups": ["g", "g", "void"]}),
    ("group", "g", {"games": [AB, AB, BC, CA, DE, DD]}),
    ("group", "void", {"games": [7, BC]}),
    ("profile", "a", profile("a", followers=1)),
    ("profile", "a", profile("A", followers=2)),
    ("profile", "a", {"code": 429}),
)
CRAWL_FETCHES += CRAWL_FETCHES[-4:]
JOINED_AT = at("2014-05-13 16:53:20")
US = profile("")["country"]

example(
    "titled_players",
    [(1, 1, "GM", "A"), (1, 2, "GM", "x"), (1, 3, "GM", "A")],
    payloads=CRAWL_FETCHES,
)
example(
    "tournament_groups",
    [
        ("t", 1, "r", 1, "g", 6),
        ("t", 1, "r", 2, "g", 6),
        ("t", 1, "r", 3, "void", None),
        ("t", 2, "lost", None, None, None),
        ("stray", None, None, None, None, None),
    ],
    payloads=CRAWL_FETCHES,
)
example(
    "tournament_standings",
    [
        *(("t", name, 2, 1.0, 1.0, 1) for name in "abc"),
        *(("t", n, 1, 0.5, 0.25, 4) for n in "de"),
    ],
    payloads=CRAWL_FETCHES,
)
example(
    "salvage_group_games",
    [("void", 2, "b", "win", "c", "resigned", None, "", 1)],
    payloads=CRAWL_FETCHES,
)
example(
    "crawl_frontier",
    [
        ("player_tournaments", "x", 0, None),
        ("round", "lost", 0, None),
        ("group", "void", 1, JAN),
        *(("profile", name, 0, None) for name in "bcde"),
    ],
    payloads=CRAWL_FETCHES,
)
example(
    "crawl_coverage",
    [
        ("player_tournaments", 2, 1, 0, 1, 0),
        ("tournament", 1, 1, 0, 0, 1),
        ("round", 2, 1, 0, 1, 0),
        ("group", 2, 1, 1, 0, 0),
        ("profile", 5, 1, 0, 4, 0),
    ],
    payloads=CRAWL_FETCHES,
)
example(
    "stream_crawl_progress",
    [(JAN, "group", 2, 1, 6), (JAN, "profile", 3, 1, 0)],
    payloads=CRAWL_FETCHES[6:],
)
example(
    "first_seen_players",
    [
        ("A", 1, "white", 2, "GM", None),
        ("a", 2, "black", 2, "GM", None),
        ("", 3, "white", *[None] * 3),
    ],
    [game("A", "A"), game(None, "a"), game("", "A")],
    players=build_profile_snapshots(
        "profile_seq", (1, "a", FEB), (2, "a", JAN, {"title": "GM"}), (3, "A", MAR)
    ),
)
example(
    "players_to_fetch",
    [("c", 3, 2)],
    game_lines=lines([AB, game("C", "c", pgn=""), BC, BC, game("d", "e")]),
    players=build_profile_snapshots("profile_seq", (1, "A", JAN), (2, None, JAN)),
    player_lines=lines([profile("B"), {"username": "c"}]),
)
example(
    "validate_delivery",
    [
        ("game_lines", 2, "blank", None),
        ("game_lines", 3, "malformed", None),
        ("game_lines", 4, "field", "black.username"),
        ("player_lines", 1, "field", "followers"),
    ],
    game_lines=lines(
        [AB, None, json.dumps(AB) + ',"end of the JSON text"] junk', game("a", 7)]
    ),
    player_lines=lines([profile("a", followers="3", joined=None), profile("")]),
)
example(
    "dedup_games",
    [(1, "a", None, "B", 3, JAN, MAR), (4, "A", None, None, 1, JAN, JAN)],
    [
        game(name, None, pgn=None, eco=eco, landed_at=landed_at)
        for name, eco, landed_at in zip(
            "aaaA", ["A", "B", None, None], [FEB, MAR, JAN, JAN]
        )
    ],
)
example(
    "merge_new_games",
    [
        (1, 2, "A", "b", "new", "updated"),
        (2, None, "A", "b", "new", "unchanged"),
        (3, None, "b", "c", "old", "unchanged"),
        (None, 5, "c", "a", None, "inserted"),
    ],
    [AB, {**AB, "eco": "new"}, {**BC, "eco": "old"}],
    game_lines=lines(
        [{**AB, "eco": "other"}, {**AB, "eco": "new"}, BC, {**CA, "eco": "x"}, CA]
    ),
)
example(
    "upsert_players",
    [
        (1, "b", None, "basic", US, 3, False, JOINED_AT, "updated"),
        (2, "y", *[None] * 6, "unchanged"),
    ],
    players=build_profile_snapshots(
        "profile_seq",
        (1, "a", JAN, {"title": "GM"}),
        (2, "x", FEB),
        (2, "y", JAN),
        (None, "z", JAN),
    ),
    player_lines=lines([profile("a", title="IM"), profile("b")]),
)
example(
    "profile_history",
    [
        (1, 1, "a", None, None, None, JAN, MAR, 2),
        (1, 2, "a", "GM", None, None, MAR, APR, 1),
        (1, 3, "a", None, None, None, APR, None, 1),
    ],
    profile_updates=2
    * build_profile_snapshots(
        "update_seq",
        (1, "a", APR),
        (1, "replaced", MAR),
        (1, "a", MAR, {"title": "GM"}),
        (1, "a", JAN),
        (1, "a", FEB, {"followers": 9}),
        (None, "a", JAN),
    ),
)
example(
    "username_handovers",
    [("a", 1, 1, JAN, FEB), ("a", 2, 3, FEB, APR), ("a", 3, 1, APR, None)],
    players=build_profile_snapshots(
        "profile_seq", (1, "A", JAN), (3, "a", FEB), (4, "b", JAN), (None, "b", FEB)
    ),
    profile_updates=build_profile_snapshots(
        "update_seq", (2, "a", FEB), (3, "a", MAR), (1, "a", APR), (4, "b", MAR)
    ),
)
example(
    "games_by_account",
    [(1, "b", 3, 2, 1, 3, 0), (3, "a", 1, 1, 1, 1, 1), (None, None, 2, 1, 2, 1, 2)],
    [game("A", "who", ended_at=JAN), game("a", "b", "win", "win", ended_at=MAR)],
    league_games=with_game_defaults(
        [game("c", "a", ended_at=APR), game("a", None, ended_at=None)]
    ),
    players=build_profile_snapshots(
        "profile_seq", (1, "a", FEB), (None, "who", JAN), (9, "", JAN)
    ),
    profile_updates=build_profile_snapshots("update_seq", (2, "a", MAR)),
    name_sightings=build_profile_snapshots(
        "sighting_seq", (3, "A", MAR), (1, "c", APR), (1, "B", APR)
    ),
)
example(
    "profiles_at_game_time",
    [(1, 2, "GM", None, None, None, None), (2, *[None] * 6)],
    [game("A", "b", ended_at=FEB), game("a", "a", ended_at=None)],
    profile_updates=build_profile_snapshots(
        "update_seq",
        (1, "a", FEB),
        (1, "a", FEB, {"title": "GM"}),
        (1, "a", JAN),
        (2, "b", MAR),
    ),
)
example(
    "graph_integrity_audit",
    [
        ("no_profile", "c", 2),
        ("self_play", "c", 1),
        ("case_mismatch", "b", 2),
        ("repeated_profile", "a", 2),
        ("no_games", "Z", 1),
    ],
    [AB, BC, game("C", "c"), game(None, None)],
    players=build_profile_snapshots(
        "profile_seq", *((1, name, JAN) for name in ["a", "a", "B", "Z", None, None])
    ),
)
example(
    "arrival_delays",
    [("2024-01", 3, 1, 2, 2, 2, 744.0), ("2024-02", 1, 0, 0, 1, 1, 168.0)],
    [
        game("a", "b", ended_at=JAN, landed_at=JAN + HOUR),
        game("a", "b", ended_at=JAN, landed_at=JAN + HOUR + SECOND),
        game("a", "b", ended_at=JAN, landed_at=FEB),
        game("a", "b", ended_at=FEB, landed_at=FEB + 7 * DAY),
        game("a", "b", ended_at=None),
    ],
)
example(
    "time_trouble_outcomes",
    [(None, False, 2, 0, 2, 10.0), (None, True, 2, 2, 0, 12.0)],
    2
    * [
        game(
            *("a", "a", *BLACK_WINS),
            pgn="\ne4 {[%clk 0:00:10]} e5 {[%clk 0:00:09.9]} d4 d5 {[%clk 0:00:12]}",
        )
    ],
)
example(
    "opening_scores",
    [
        ("X-", 3, 2, 1, 0, 2.5 / 3, 3),
        (None, 1, 0, 0, 1, 0.0, 2),
        ("", 1, 1, 0, 0, 1.0, 2),
    ],
    [
        *[{**AB, "eco": "o/X-1"}] * 2,
        game("a", "c", *DRAW, eco="X-2"),
        game("a", "d", "win", "win", eco="X-"),
        game("a", "b", *BLACK_WINS),
        {**BC, "eco": "o/"},
    ],
)
example(
    "opening_trends",
    [
        ("2024-01", 1, "B", 1, 1.0, None),
        ("2024-02", 1, "A", 2, 0.5, 0.0),
        ("2024-02", 2, "B", 2, 0.5, 1.0),
        ("2024-04", 1, "A", 1, 1.0, None),
    ],
    [
        {**AB, "eco": eco, "ended_at": ended_at}
        for ended_at, ecos in zip(
            [FEB - SECOND, FEB, MAR, APR, None], ["B", "BABA", ["", None], *"AA"]
        )
        for eco in ecos
    ],
)
example(
    "player_repertoire",
    [
        ("a", "white", 1, "D", 2, 0.4, 2),
        ("a", "white", 2, "A", 1, 0.2, 1),
        ("a", "white", 3, "B", 1, 0.2, 1),
    ],
    [game("a", None, eco=eco) for eco in [*"DCBAD", "", None]],
)
example(
    "player_records",
    [
        ("a", "GM", "NO", 3, 2, 2, 1, 0, 2.5 / 3),
        ("b", None, None, 1, 2, 0, 1, 2, 0.5 / 3),
    ],
    [AB, AB, game("b", "a", *DRAW), game("a", "A")],
    players=build_profile_snapshots(
        "profile_seq", (1, "a", FEB), (1, "a", JAN, {"title": "GM", "country": "c/NO"})
    ),
)
example(
    "title_matchups",
    [("GM", None, 3, 2, 1, 0, 2.5 / 3), (None, None, 1, 0, 0, 1, 0.0)],
    [AB, AB, game("a", "c", *DRAW), game("b", "c", *BLACK_WINS), game("a", "a")],
    players=build_profile_snapshots(
        "profile_seq", (1, "a", JAN, {"title": "gm"}), (2, "b", JAN, {"title": ""})
    ),
)
example(
    "win_streaks",
    [("a", 6, 2, 7, 0), ("b", 6, 1, 6, 1)],
    [
        AB,
        AB,
        game("a", "b", *DRAW),
        game("b", "a", *BLACK_WINS),
        game("a", "b"),
        game("b", "a"),
        game("a", "b", ended_at=JAN),
        game("a", "b", ended_at=None),
    ],
)
example(
    "cohort_retention",
    [
        ("2024-01", 0, 2, 2, 1.0),
        ("2024-01", 1, 2, 0, 0.0),
        ("2024-01", 2, 2, 1, 0.5),
        ("2024-03", 0, 1, 1, 1.0),
    ],
    [
        {**CA, "ended_at": MAR},
        AB,
        AB,
        game("d", None, ended_at=None),
        game(None, None, ended_at=APR),
    ],
)
example(
    "rating_gap_outcomes",
    [
        (400, 2, 2, 0, 0, 1.0, 10 / 11),
        (-50, 1, 0, 1, 0, 0.5, 1 / (1 + 10 ** (1 / 400))),
    ],
    [
        *[game("a", "b", pgn=rated(400, 0))] * 2,
        game("a", "b", *DRAW, pgn=rated(999, 1000)),
        game("a", "b", pgn=rated("?", 1000)),
    ],
)
example(
    "monthly_upsets",
    [
        ("2024-01", 1, 4, "a", "b", 200),
        ("2024-01", 2, 1, "a", "b", 100),
        ("2024-01", 3, 3, "b", "a", 100),
    ],
    [
        *[game("a", "b", pgn=rated(100, 200))] * 2,
        game("a", "b", *BLACK_WINS, pgn=rated(200, 100)),
        game("a", "b", pgn=rated(100, 300)),
        game("a", "b", pgn=rated(100, 100)),
        game("a", "b", *DRAW, pgn=rated(100, 900)),
        game("a", "b", pgn=rated(100, 900), ended_at=None),
    ],
)
example(
    "monthly_ratings",
    [
        ("a", "2024-01", 4, 4, None),
        ("a", "2024-02", 4, 0, 0),
        ("a", "2024-03", 9, 1, 5),
    ],
    [
        game("a", None, pgn=rated(9, 1), ended_at=MAR),
        game("a", "b", pgn=rated(2, "?")),
        game("a", "A", pgn=rated(3, 4)),
        game("a", None, pgn=rated(7, 1), ended_at=JAN),
        game("a", "b", pgn=rated(5, 5), ended_at=None),
    ],
)
example(
    "player_leaderboards",
    [
        ("followers", 1, "B", 5),
        ("followers", 2, "a", 5),
        ("white", 1, "a", 2),
        ("black", 1, "b", 2),
    ],
    [AB, AB, game(None, None)],
    players=build_profile_snapshots(
        "profile_seq",
        *((1, name, JAN, {"followers": n}) for name, n in zip("aaBc", [5, 1, 5, None])),
    ),
)
example(
    "player_vertices",
    [("a", 2, None, None, "", None, None, None, 2)],
    players=build_profile_snapshots(
        "profile_seq",
        (1, "a", FEB, {"title": "GM"}),
        (2, "A", JAN, {"country": "c/"}),
        (3, None, JAN),
    ),
)
example(
    "degree_distribution",
    [(1, 2, 2, 0.2), (2, 2, 4, 0.4), (4, 1, 4, 0.4)],
    [
        AB,
        AB,
        game("b", "a"),
        BC,
        CA,
        game("a", "d"),
        game("e", "a"),
        game("f", "F"),
        game("g", None),
    ],
)
example(
    "win_cycles",
    [("a", "b", "c", 2, 1, 1)],
    [
        AB,
        AB,
        BC,
        BC,
        game("c", "b"),
        CA,
        game("b", "d"),
        game("d", "a"),
        game("d", "a", *BLACK_WINS),
    ],
)
example(
    "stream_play_sessions",
    [
        ("a", JAN, JAN + HOUR, 2, 2),
        ("a", JAN + 2 * HOUR + SECOND, JAN + 2 * HOUR + SECOND, 1, 1),
    ],
    [
        *(
            game("a", None, ended_at=JAN + offset, landed_at=JAN + DAY)
            for offset in (0 * HOUR, HOUR)
        ),
        game("A", None, ended_at=JAN + 2 * HOUR + SECOND, landed_at=JAN + DAY),
        game("a", None, ended_at=JAN + 2 * HOUR, landed_at=FEB),
    ],
)
example(
    "stream_losses_to_closed_accounts",
    [
        (seq, n, "a", "b", JAN, fetched_at)
        for seq in (1, 2)
        for n, fetched_at in [(2, JAN), (3, FEB - DAY)]
    ],
    [*[{**AB, "ended_at": JAN}] * 2, {**AB, "ended_at": None}, {**CA, "ended_at": JAN}],
    profile_updates=2
    * build_profile_snapshots(
        "update_seq",
        *(
            (1, "a", fetched_at, {"status": "closed:fair_play"})
            for fetched_at in (JAN - SECOND, JAN, FEB - DAY, FEB - DAY + SECOND)
        ),
        (1, "a", JAN, {"status": "closed"}),
    ),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each uses only a few cores."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][1])
        for name in (item.callspec.params["name"] for item in selected_items)
    }

    def run_example(name):
        return all_queries()[name](spark, data_dirs[name]).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_example, name) for name in data_dirs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(outcomes, name):
    assert_same_rows(outcomes[name].result(), EXAMPLES[name][0])
