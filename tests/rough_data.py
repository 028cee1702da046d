"""Generate small test tables from short lists of edge-case values to force frequent collisions.

All names, URLs and games are synthetic, and the malformed strings are intentional.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import at

NAMES = [
    "ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "éa",
    "жук",
    "棋",
    "𝔘x",
    "ｚed",
    "",
    "bob ",
    "fay",
    "gil",
]
RESULTS = (
    [("win", "resigned")] * 4 + [("timeout", "win")] * 4 + [("agreed", "agreed")] * 2
)
EDGE_CASE_RESULTS = [("win", "win"), ("Win", "resigned"), ("", "win"), ("a.b", "[c]")]
OPENINGS = [
    "https://chess.example/openings/Sicilian-Defense",
    "https://chess.example/openings/Sicilian-Defense-2.Nf3",
    "https://chess.example/openings/Sicilian-St.-[George]",
    "https://chess.example/openings/Sicilian-St-George",
    "https://chess.example/openings/Sicilian-Line-...4.d4",
    "https://chess.example/openings/Kings-Gambit-3...Sicilian",
    "https://chess.example/Sicilian/",
    "sicilian-defense",
    "Sicilian ",
    "B20",
    "",
    None,
]
COUNTRIES = [
    f"https://chess.example/country/{c}" for c in ("US", "US", "ES", "us", "")
] + ["ES"]
TAGS = {
    "Event": ["Open", "", 'The "1. Cup" 1-0', "Año ♞ II"],
    "Result": ["1-0", "0-1", "1/2-1/2", "*"],
    "UTCDate": ["2024.02.29", "2023.02.30", "2024.3.9", "????.??.??"],
    "UTCTime": ["17:05:00", "00:00:00", "25:00:00", "7:05:00"],
    "WhiteElo": ["1500", "1549", "0", "?", "12345", " 900"],
    "BlackElo": ["1500", "1501", "2800", "-5", "١٥٠٠"],
    "TimeControl": ["180", "180+2", "1/86400", "0+1", "1234567", "60+", ""],
    "Termination": ["won on time"],
}
MOVE_SEQUENCES = [
    "e4 c5 Nf3 d6 d4 cxd4 Nxd4 Nf6 Nc3 a6 Be2 e5 Nb3 Be7 O-O O-O Be3 Be6 Qd2",
    "d4 d5 c4 e6",
]
# Two transpositions of the same opening, and a legal continuation that captures most pieces.
LEAGUE_OPENINGS = ["e4 d5 exd5 Qxd5 Bd3", "e3 d6 e4 d5 exd5 Qxd5 Bd3!?"]
CAPTURE_MOVES = (
    "Qxa2 Bxh7 Qxb1 Bxg8 Qxc2 Bxf7+ Kxf7 Rxa7 Qxc1 Rxb7 Rxh2 Rxb8 Rxg2 Qxc1 Rxg1+ Rxg1 Rxb8 Qxc7"
    " Rxb2 Qxc8 Rxd2 Qxf8+ Kxf8 Rxg7 Rxf2 Rxe7 Kxe7 Kxf2 Kd7 Kf1 Ke7 Kf2"
)
MOVE_COMMENTS = [""] * 6 + [
    " {[%clk 0:00:09.9]}",
    "{[%clk 0:00:10]}",
    "\n{[%clk\n1:02:03]}",
    " {[%clk 24:00:00]}",
    " {[%clk 0:5:00]}",
    " {better was 1. a3, 0-1} {[%clk 0:00:01]}",
    " $2 {[%clk 0:00:02]}",
    "{a\n\nb}",
]
TIMESTAMPS = [
    at(t) for t in ("2023-11-30 23:00", "2024-02-29", "2024-03-30", "2024-06-30 23:00")
]
OFFSETS = [timedelta(minutes=m) for m in (0, 0, 30, 60, 120, 181, 1440, 1500, 3000)]
DELAYS = [timedelta(hours=h) for h in (0, 1, 1, 24, 24.001, 2000)]
JOIN_TIMES = [
    at(t)
    for t in ("1970-01-01", "2014-12-31 23:59:59.5", "2015-09-11 23:59", "2015-09-12")
]
INVALID_LINES = [
    None,
    "",
    " \t",
    "<html>502</html>",
    "{}",
    "[]",
    "null",
    '"text"',
    '{"code": 429}',
]


def tables(seed=7):
    """Generate rows for every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    records = [generator.game() for _ in range(220)]
    stored_games = records[:160] + generator.choices(records[:20], k=40)
    return {
        "games": [
            generator.game_row(5_000_000_000 + 3 * i, game)
            for i, game in enumerate(stored_games)
        ],
        "players": [{"profile_seq": i, **generator.profile_row()} for i in range(36)],
        "profile_updates": generator.with_copies(
            {"update_seq": i, **generator.update()} for i in range(150)
        ),
        "game_lines": generator.lines(
            {**game, "eco": generator.choice(OPENINGS)}
            for game in generator.choices(records[100:], k=110)
        ),
        "player_lines": generator.lines(
            generator.profile(generator.choice(NAMES[2:-1])) for _ in range(50)
        ),
        "payloads": generator.payloads(records[120:]),
        "league_games": [
            generator.game_row(i, {**game, "pgn": generator.league_pgn()})
            for i, game in enumerate(stored_games[:80])
        ],
        "name_sightings": [
            {"sighting_seq": i, **generator.profile_row()} for i in range(40)
        ],
    }


class _RandomDataGenerator(Random):
    def sometimes(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def spelling(self, name):
        return self.choice([name, name, name, name.title(), name.upper()])

    def moment(self):
        return self.choice(TIMESTAMPS) + self.choice(OFFSETS)

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def pgn(self):
        tag_names = [name for name in TAGS if self.random() < 0.9] + [
            self.choice(list(TAGS))
        ]
        header = "".join(
            f'[{name} "{self.choice(TAGS[name])}"]\n' for name in tag_names
        )
        plies = self.choice(MOVE_SEQUENCES).split()[: self.choice([0, 2, 8, 9, 19, 19])]
        moves = [
            f"{i // 2 + 1}{'...' if i % 2 else '.'} {ply}{self.choice(MOVE_COMMENTS)} "
            for i, ply in enumerate(plies)
        ]
        text = f"{header}\n{''.join(moves)}{self.choice(TAGS['Result'])}\n"
        edge_cases = [
            text.replace("\n", "\r\n"),
            text[: self.randrange(len(text))],
            text[len(header) :],
        ]
        return self.choice([text] * 6 + edge_cases)

    def league_pgn(self):
        plies = f"{self.choice(LEAGUE_OPENINGS)} {CAPTURE_MOVES}".split()
        ending = self.choice(["", "Kd2", "Kg8", "a3", "Ke9 e4"])
        return "\n" + " ".join([*plies[: self.randrange(50)], ending])

    def game(self):
        results = self.choice(RESULTS if self.random() < 0.9 else EDGE_CASE_RESULTS)
        names = self.choice(NAMES + ["ann"] * 6), self.choice(NAMES)
        white, black = (
            {"username": self.spelling(n), "result": r} for n, r in zip(names, results)
        )
        return {
            "white": white,
            "black": black,
            "eco": self.choice(OPENINGS),
            "pgn": self.pgn(),
        }

    def game_row(self, seq, game):
        def inject_nulls(fields):
            return self.sometimes(
                {k: self.sometimes(v, 0.03) for k, v in fields.items()}, 0.03
            )

        ended_at = self.moment()
        return {
            "game_seq": seq,
            "white": inject_nulls(game["white"]),
            "black": inject_nulls(game["black"]),
            "eco": self.choice(OPENINGS),
            "pgn": self.sometimes(game["pgn"]),
            "ended_at": self.sometimes(ended_at),
            "landed_at": ended_at + self.choice(DELAYS),
        }

    def profile(self, name):
        return {
            "player_id": 2**33 + self.randrange(20),
            "username": self.spelling(name),
            "title": self.choice([None] * 6 + ["GM", "gm", ""]),
            "status": self.choice(["basic", "basic", "closed", "closed:fair_play"]),
            "country": self.choice(COUNTRIES),
            "followers": self.choice([0, 5, 5, 2**32]),
            "is_streamer": self.random() < 0.5,
            "joined": int(self.choice(JOIN_TIMES).timestamp()),
        }

    def profile_row(self):
        fields = {
            **self.profile(self.choice([*NAMES[:-2], "zoe"])),
            "joined": self.choice(JOIN_TIMES),
        }
        return {
            **{k: self.sometimes(v) for k, v in fields.items()},
            "fetched_at": self.moment(),
        }

    def update(self):
        player_id = self.randrange(5)
        baseline = {
            "username": NAMES[player_id],
            "title": None,
            "status": "basic",
            "country": "ES",
        }
        overrides = baseline if self.random() < 0.6 else {}
        return {
            **self.profile_row(),
            **overrides,
            "player_id": self.sometimes(player_id),
        }

    def spoil(self, value):
        """Corrupt a value by dropping, nulling or changing the type of one of its parts."""
        if isinstance(value, list) and value:
            return [*value[1:], self.spoil(value[0])]
        if isinstance(value, dict) and self.random() < 0.8:
            key = self.choice(list(value))
            without_key = {k: v for k, v in value.items() if k != key}
            return self.choice([without_key, {**value, key: self.spoil(value[key])}])
        return (
            None
            if value is None or isinstance(value, str)
            else self.choice([None, "1", 1.5])
        )

    def text(self, document, corruption_probability=0.3):
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        if self.random() >= corruption_probability:
            return text
        corrupted_json = json.dumps(self.spoil(document))
        malformed_lines = [
            self.choice(INVALID_LINES),
            text[:-1],
            text + "}",
            f"[{text}]",
        ]
        return self.choice([corrupted_json] * 4 + malformed_lines)

    def lines(self, documents):
        json_lines = INVALID_LINES + [
            self.text({**document, "extra": [1]}) for document in documents
        ]
        return [
            {"line_no": i, "json_line": line, "landed_at": self.moment()}
            for i, line in enumerate(self.with_copies(json_lines))
        ]

    def payloads(self, games):
        def make_links(prefix, count):
            return [
                f"{prefix}/{self.randrange(count + 2)}"
                for _ in range(self.randrange(4))
            ]

        def make_tournament_entries():
            return [{"@id": link, "status": 1} for link in make_links("t", 6)]

        def make_titled_page():
            return {
                "z": [self.spelling(name) for name in self.sample(NAMES, 3)],
                "a": ["zoe"],
            }

        entity_specs = [
            ("titled", ["WCM", "GM", "IM", "NM", "gm"], lambda _: make_titled_page()),
            (
                "player_tournaments",
                NAMES[:-2],
                lambda _: {
                    "over": make_tournament_entries(),
                    "due": make_tournament_entries(),
                },
            ),
            (
                "tournament",
                [f"t/{i}" for i in range(6)],
                lambda _: {"rounds": make_links("r", 8)},
            ),
            (
                "round",
                [f"r/{i}" for i in range(8)],
                lambda _: {"n": 1, "groups": make_links("g", 12)},
            ),
            (
                "group",
                [f"g/{i}" for i in range(12)],
                lambda _: {"games": self.group(games)},
            ),
            ("profile", NAMES[2:], self.profile),
            ("club", ["g/1"], lambda _: {"games": []}),
        ]
        fetches = [
            {"entity": entity, "entity_key": key, "body": self.text(make_body(key))}
            for entity, keys, make_body in entity_specs
            for key in keys
            for _ in range(self.choice([1, 2, 3]))
        ]
        self.shuffle(fetches)
        return self.with_copies(
            {"fetch_id": i, "fetched_at": self.moment(), **fetch}
            for i, fetch in enumerate(fetches)
        )

    def group(self, games):
        sampled_games = self.choices(games, k=self.choice([0, 2, 3, 5]))
        if sampled_games and self.random() < 0.25:
            invalid_games = [
                None,
                7,
                {**sampled_games[0], "eco": 7},
                {**sampled_games[0], "pgn": []},
            ]
            sampled_games.insert(1, self.choice(invalid_games))
        return sampled_games
