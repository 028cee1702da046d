"""Test that the models outperform simple baselines on held-out games and handle edge-case rows."""

from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from gamegraph.models import TRAINING_END
from gamegraph.models.embeddings import embed_players, find_most_similar
from gamegraph.models.fair_play import compute_risk_scores
from gamegraph.models.results import predict_results
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    game,
    with_game_defaults,
    runs,
    read_table_rows,
    to_tuples,
    write_tables,
)

LARGE = ["large_dir"]
BOTH = ["large_dir", "rough_dir"]
OUTCOMES = {1.0: "white", 0.5: "draw", 0.0: "black"}


def is_earlier(row):
    return row["ended_at"] is not None and row["ended_at"] < TRAINING_END


def is_later(row):
    return row["ended_at"] is not None and row["ended_at"] >= TRAINING_END


def get_outcomes_by_game(rows, predicate):
    scored = brute_force.scored_games(brute_force.drop_duplicate_games(rows))
    return {
        row["game_seq"]: OUTCOMES[points]
        for _, _, points, row in scored
        if predicate(row)
    }


def get_opening_families_played(rows):
    families_by_player = defaultdict(set)
    for row in filter(brute_force.family, rows):
        for name in brute_force.players_of(row):
            families_by_player[name].add(brute_force.family(row))
    return families_by_player


def compute_pairwise_auc(positive_scores, negative_scores):
    """Return the fraction of pairs where the positive score is higher, counting ties as half."""
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@runs("predict_game_result", on=BOTH)
def test_every_holdout_game_has_valid_probabilities(result, rows):
    actual = to_tuples(result)
    assert sorted(row[:2] for row in actual) == sorted(
        get_outcomes_by_game(rows, is_later).items()
    )
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in actual)


@runs("predict_game_result", on=LARGE)
def test_log_loss_beats_class_prior_baseline(result, rows):
    class_counts = Counter(get_outcomes_by_game(rows, is_earlier).values())
    actual = result.to_pylist()
    baseline_loss = sum(
        -log(class_counts[row["outcome"]] / class_counts.total()) for row in actual
    )
    assert (
        sum(-log(row[f"p_{row['outcome']}"]) for row in actual) <= 0.9 * baseline_loss
    )


@runs("predict_game_result", on=["rough_dir"])
def test_holdout_labels_do_not_leak_into_predictions(spark, result, rows):
    def relabel_as_draw(row):
        sides = {side: {**row[side], "result": "agreed"} for side in ("white", "black")}
        return {**row, **sides, "pgn": f"{row['pgn']}\n{row['game_seq']}"}

    holdout_outcomes = get_outcomes_by_game(rows, is_later)
    relabelled = [
        relabel_as_draw(r) if r["game_seq"] in holdout_outcomes else r
        for r in brute_force.drop_duplicate_games(rows)
    ]
    actual_df = predict_results(make_df(spark, "games", relabelled)).drop("outcome")
    assert_same_rows(actual_df, to_tuples(result.drop_columns("outcome")), 1e-4)


@runs("infer_missing_openings", on=BOTH)
def test_identical_moves_predict_same_known_opening_family(result, rows):
    moves = {row["game_seq"]: " ".join(brute_force.plies(row)) for row in rows}
    labels = {
        row["game_seq"]: brute_force.family(row)
        for row in rows
        if moves[row["game_seq"]]
    }
    train_ids = {
        row["game_seq"]
        for row in rows
        if labels.get(row["game_seq"]) and is_earlier(row)
    }
    actual = to_tuples(result)
    assert sorted(seq for seq, _, _ in actual) == sorted(labels.keys() - train_ids)
    assert all(family == labels[seq] for seq, family, _ in actual)
    assert {predicted for _, _, predicted in actual} <= {
        labels[seq] for seq in train_ids
    }
    predictions = {(moves[seq], predicted) for seq, _, predicted in actual}
    assert len(predictions) == len(dict(predictions))


@runs("infer_missing_openings", on=LARGE)
def test_opening_classifier_holdout_accuracy(result):
    hits = [family == predicted for _, family, predicted in to_tuples(result) if family]
    assert np.mean(hits) >= 0.7


@runs("recommend_openings", on=BOTH)
def test_recommendations_are_unplayed_and_ranked_by_score(result, rows):
    train_families = get_opening_families_played(filter(is_earlier, rows))
    recommendations = defaultdict(list)
    known_families = set().union(*train_families.values())
    for name, *entry in sorted(to_tuples(result)):
        recommendations[name].append(entry)
    assert recommendations.keys() == {
        name for name, played in train_families.items() if known_families - played
    }
    for name, entries in recommendations.items():
        ranks, families, scores = zip(*entries)
        assert ranks == tuple(
            range(1, min(5, len(known_families - train_families[name])) + 1)
        )
        assert len(set(families) & known_families - train_families[name]) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


@runs("recommend_openings", on=LARGE)
def test_recommendations_match_or_beat_popularity_baseline(result, rows):
    train_families, holdout_families = (
        get_opening_families_played(filter(predicate, rows))
        for predicate in (is_earlier, is_later)
    )
    player_counts = Counter(
        family for played in train_families.values() for family in played
    )
    popular_families = sorted(
        player_counts, key=lambda family: (-player_counts[family], family)
    )
    baseline = {
        name: [f for f in popular_families if f not in played][:5]
        for name, played in train_families.items()
    }
    baseline_hits = sum(
        len(holdout_families[name].intersection(top_families))
        for name, top_families in baseline.items()
    )
    assert (
        sum(
            family in holdout_families[name] for name, _, family, _ in to_tuples(result)
        )
        >= baseline_hits
    )


@pytest.fixture(scope="module")
def many_roots_dir(tmp_path_factory):
    """Write six distinct clusters, each defined by an opening root with few players.

    Each of the 300 other roots has more players than any cluster-defining root.
    """
    common_roots = [
        "".join(letters) for letters in combinations("abcdefghijklmnopqrstuvwxy", 2)
    ]
    player_roots = [
        (f"p{i}", root) for i in range(120) for root in common_roots[i % 5 :: 5]
    ]
    player_roots += [(f"p{i}", "UVWXYZ"[i % 6]) for i in range(120) for _ in range(90)]
    games = with_game_defaults(
        game(name, None, eco=root) for name, root in player_roots
    )
    return write_tables(tmp_path_factory.mktemp("many_roots"), games=games)


@runs("cluster_player_styles", on=["sample_dir", "many_roots_dir", *BOTH])
def test_player_styles_have_low_within_cluster_variance(result, rows):
    root_counts = defaultdict(Counter)
    for row in rows:
        if root := (brute_force.family(row) or "").partition("-")[0]:
            for name in brute_force.players_of(row):
                root_counts[name][root] += 1
    eligible_totals = {
        name: counts.total()
        for name, counts in root_counts.items()
        if counts.total() >= 10
    }
    names, game_counts, clusters, distances = zip(*to_tuples(result))
    assert sorted(zip(names, game_counts)) == sorted(eligible_totals.items())
    assert set(clusters) <= set(range(6))

    all_roots = set().union(*root_counts.values())
    vectors = np.array(
        [
            [root_counts[name][root] / eligible_totals[name] for root in all_roots]
            for name in names
        ]
    )
    _, labels = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [vectors[labels == i].mean(axis=0) for i in range(labels.max() + 1)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(names)), labels]
    assert distances == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@runs("fair_play_risk", on=BOTH)
def test_every_player_has_risk_score(result, rows, data_dir):
    profiles = sorted(
        read_table_rows(data_dir, "players"), key=lambda row: row["profile_seq"]
    )
    statuses = {row["username"]: row["status"] for row in profiles}
    labels = {
        name: s == "closed:fair_play" for name, s in statuses.items() if s is not None
    }
    expected = [(name, labels.get(name)) for name in brute_force.names(rows)]
    assert_same_rows(result.drop_columns("risk"), expected)
    assert all(0 <= risk <= 1 for _, _, risk in to_tuples(result))


@runs("fair_play_risk", on=LARGE)
def test_closed_accounts_have_higher_risk_scores(result):
    risks_by_label = defaultdict(list)
    for _, is_closed, risk in to_tuples(result):
        risks_by_label[is_closed].append(risk)
    assert compute_pairwise_auc(risks_by_label[True], risks_by_label[False]) >= 0.8


@runs("fair_play_risk", on=["rough_dir"])
def test_player_label_does_not_leak_into_own_risk_score(spark, result, rows, data_dir):
    _, is_closed, risk = next(row for row in to_tuples(result) if row[0] == "ann")
    status = "basic" if is_closed else "closed:fair_play"
    relabelled = {"profile_seq": 1000, "username": "ann", "status": status}
    players_df = make_df(
        spark, "players", [*read_table_rows(data_dir, "players"), relabelled]
    )
    actual_df = compute_risk_scores(make_df(spark, "games", rows), players_df).filter(
        "name = 'ann'"
    )
    assert_same_rows(actual_df, [("ann", not is_closed, risk)], 1e-5)


@runs("player_embeddings")
def test_every_player_with_an_opponent_has_unit_norm_embedding(result, rows):
    actual = [
        (name, count, np.linalg.norm(vector))
        for name, count, vector in to_tuples(result)
    ]
    opponents = brute_force.opponents(rows)
    assert sorted(actual) == [
        (name, len(opponents[name]), pytest.approx(1)) for name in sorted(opponents)
    ]


def test_embeddings_predict_holdout_links_within_clubs(spark):
    names = [f"{club}{i}" for club in "abcd" for i in range(12)]
    same_club_pairs = [
        pair for pair in combinations(names, 2) if pair[0][0] == pair[1][0]
    ]
    train_pairs = Random(0).sample(same_club_pairs, len(same_club_pairs) // 2)
    games = with_game_defaults(
        game(*pair) for pair in train_pairs + [("hub", name) for name in names]
    )
    embeddings_df = embed_players(make_df(spark, "games", games))
    vectors = {name: np.array(vector) for name, _, vector in to_tuples(embeddings_df)}

    def compute_similarities(pairs):
        return [vectors[a] @ vectors[b] for a, b in pairs]

    holdout_pairs = set(same_club_pairs) - set(train_pairs)
    cross_club_pairs = set(combinations(names, 2)) - set(same_club_pairs)
    assert (
        compute_pairwise_auc(
            compute_similarities(holdout_pairs), compute_similarities(cross_club_pairs)
        )
        >= 0.95
    )
    assert [
        name[0] for name, _ in to_tuples(find_most_similar(embeddings_df, "b3", 5))
    ] == ["b"] * 5
