"""Test that sketch estimates stay within their documented error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta

from tests import brute_force
from tests.support import runs, to_tuples

DATASET_FIXTURES = ("large_dir", "rough_dir")


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    """Return the fraction of (estimate, exact) pairs within the relative or absolute tolerance."""
    is_close = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(is_close) / len(is_close)


@runs("approx_distinct_opponents", on=DATASET_FIXTURES)
def test_distinct_opponents(result, rows):
    opponents = brute_force.opponents(rows)
    actual = to_tuples(result)
    game_counts = Counter(name for pair in brute_force.pairings(rows) for name in pair)
    assert sorted(row[:2] for row in actual) == sorted(game_counts.items())
    pairs = [(estimate, len(opponents[name])) for name, _, estimate in actual]
    assert fraction_within_tolerance(pairs, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(pairs, 0.2, 4) == 1
    assert min(pairs)[0] >= 1


@runs("approx_active_players", on=DATASET_FIXTURES)
def test_active_players(result, rows):
    dated_rows = [(row["ended_at"].date(), row) for row in rows if row["ended_at"]]
    players_by_day = defaultdict(set)
    actual = to_tuples(result)
    for day, row in dated_rows:
        players_by_day[day].update(brute_force.players_of(row))
    assert sorted(row[:2] for row in actual) == sorted(
        Counter(day for day, _ in dated_rows).items()
    )
    for col_index, window_days in (2, 1), (3, 30):
        windows = [
            [
                players_by_day[row[0] - timedelta(offset)]
                for offset in range(window_days)
            ]
            for row in actual
        ]
        pairs = [
            (row[col_index], len(set().union(*window)))
            for row, window in zip(actual, windows)
        ]
        assert fraction_within_tolerance(pairs, 0.05, 2) >= 0.99
        assert fraction_within_tolerance(pairs, 0.15, 4) == 1


@runs("approx_rating_quantiles", on=DATASET_FIXTURES)
def test_rating_quantiles(result, rows):
    ratings_by_time_control = defaultdict(list)
    for row in rows:
        for rating in brute_force.recorded_ratings(row):
            ratings_by_time_control[brute_force.get_pgn_tag(row, "TimeControl")].append(
                rating
            )
    assert result.num_rows == len(ratings_by_time_control)
    for time_control, count, *quantiles in to_tuples(result):
        ratings = ratings_by_time_control[time_control]
        assert count == len(ratings)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert value in ratings
            assert (
                sum(rating < value for rating in ratings) / count <= probability + 0.005
            )
            assert (
                sum(rating <= value for rating in ratings) / count
                >= probability - 0.005
            )


@runs("approx_frequent_move_sequences", on=DATASET_FIXTURES)
def test_frequent_move_sequences(result, rows):
    exact, actual = Counter(), dict(to_tuples(result))
    for plies in map(brute_force.plies, rows):
        exact.update(map(" ".join, zip(plies, plies[1:], plies[2:])))
    error_bound = exact.total() / 20_000
    assert len(actual) == result.num_rows
    assert {
        moves for moves, count in exact.items() if count >= 2 * error_bound
    } <= actual.keys()
    assert all(exact[moves] >= error_bound for moves in actual)
    assert all(
        abs(exact[moves] - estimate) <= error_bound
        for moves, estimate in actual.items()
    )
