"""Parse tags, moves and clock times from PGN text.

A PGN consists of tag lines, an empty line and the movetext. Lines end with LF or CRLF. All
patterns run in linear time, and malformed input never raises an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from gamegraph.functions.text import null_if_empty

# Game termination markers at the end of the movetext.
WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAWN = "1/2-1/2"

_SPACE = r"[ \t\r\n]"
_MOVE_TEXT = r"(?sdm)^\r?\n(.*)"
_COMMENT = r"\{[^}]*\}?"
_PLY = r"[A-Za-z](?<![^ \t\r\n].)[^ \t\r\n]*"
_CLOCK = rf"\{{\[%clk{_SPACE}*(\d+:\d\d:\d\d(?:\.\d)?)\]\}}"
_SPACED_COMMENT = rf"(?<!{_SPACE}){_SPACE}*+(?:{_CLOCK}|{_COMMENT})"
_FINAL_RESULT = rf"(?dm)^(?>.*?1\. ).*({WHITE_WINS}|{BLACK_WINS}|{DRAWN})"
_TIME_CONTROL = r"\A(\d{1,6})(?:\+(\d{1,6}))?\z"
_DATE_AND_TIME = r"\A(?!0000)\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d\z"


def extract_tag(tag_name: str, pgn: Column | str = "pgn") -> Column:
    """Extract the value from the first full line matching ``[tag_name "value"]``, or null."""
    # A literal prefix lets the regex engine skip ahead and check for a line start only on a match.
    # The opening quote is also captured to distinguish an empty value from a missing tag.
    prefix = rf"\[{re.escape(tag_name)} "
    pattern = rf'(?d){prefix}(?<![^\n]{prefix})(".*)"\](?:\r?\n|\z)'
    return substr(null_if_empty(regexp_extract(pgn, pattern, 1)), lit(2))


def rating(side: str, pgn: Column | str = "pgn") -> Column:
    """Extract the rating of ``white`` or ``black``; null unless the tag is one to four digits."""
    value = extract_tag(f"{side.capitalize()}Elo", pgn)
    return regexp_extract(value, r"\A\d{1,4}\z", 0).try_cast("int")


def started_at(pgn: Column | str = "pgn") -> Column:
    """Parse the UTCDate and UTCTime tags into a timestamp; null if missing or invalid."""
    raw_timestamp = concat(
        extract_tag("UTCDate", pgn), lit(" "), extract_tag("UTCTime", pgn)
    )
    iso_timestamp = translate(
        regexp_extract(raw_timestamp, _DATE_AND_TIME, 0), ".", "-"
    )
    return concat(iso_timestamp, lit("Z")).try_cast("timestamp")


def base_seconds(time_control: Column) -> Column:
    """Extract the base time N from a time control ``N`` or ``N+M``; null for other formats."""
    return regexp_extract(time_control, _TIME_CONTROL, 1).try_cast("int")


def increment_seconds(time_control: Column) -> Column:
    """Extract the increment M from a time control ``N+M``; 0 for ``N``, null for other formats."""
    increment = regexp_extract(time_control, _TIME_CONTROL, 2).try_cast("int")
    return when(time_control.rlike(_TIME_CONTROL), coalesce(increment, lit(0)))


def final_result(pgn: Column | str = "pgn") -> Column:
    """Extract the last result token on the first line with one after ``1. ``; empty if none."""
    return regexp_extract(pgn, _FINAL_RESULT, 1)


def move_text(pgn: Column | str = "pgn") -> Column:
    """Extract the movetext: everything after the first empty line."""
    return regexp_extract(pgn, _MOVE_TEXT, 1)


def plies(pgn: Column | str = "pgn") -> Column:
    """Extract the array of plies (half-moves): tokens outside comments that start with a letter."""
    return regexp_extract_all(
        regexp_replace(move_text(pgn), _COMMENT, " "), lit(_PLY), 0
    )


def timed_plies(pgn: Column | str = "pgn") -> Column:
    """Like `plies`, but with each ply's clock time appended; see `extract_move` and `clock_of`.

    Elements look like ``e4{0:02:59``. The brace is a safe delimiter because no ply can contain one.
    """
    with_clocks = regexp_replace(move_text(pgn), _SPACED_COMMENT, "{$1 ")
    return regexp_extract_all(with_clocks, lit(_PLY), 0)


def extract_move(timed_ply: Column) -> Column:
    """Extract the move from a `timed_plies` element."""
    return substring_index(timed_ply, "{", 1)


def clock_of(timed_ply: Column) -> Column:
    """Extract the player's remaining seconds from a `timed_plies` element; null without a clock."""
    clock = substring_index(timed_ply, "{", -1)
    hours = substring_index(clock, ":", 1).cast("double")
    minutes = substring(substring_index(clock, ":", -2), 1, 2).cast("int")
    seconds = substring_index(clock, ":", -1).cast("double")
    has_clock = timed_ply.contains("{") & ~timed_ply.endswith("{")
    return when(has_clock, hours * 3600 + minutes * 60 + seconds)


def side_clocks(timed: Column | str, side: str) -> Column:
    """Apply `clock_of` to each ply played by ``white`` or ``black`` in a `timed_plies` array."""
    side_plies = F.filter(timed, lambda _, index: index % 2 == int(side == "black"))
    return transform(side_plies, clock_of)
