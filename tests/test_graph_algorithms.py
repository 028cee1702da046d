"""Test iterative graph algorithms against brute-force results on sample and edge-case graphs."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

from gamegraph.catalog import all_queries
from gamegraph.graph import betweenness, cohesion, network, spreading, suggestions
from gamegraph.graph.components import connected_components
from gamegraph.graph.model import PropertyGraph
from gamegraph.graph.pagerank import pagerank
from gamegraph.plans import loops
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    run_sql_query,
    make_df,
    game,
    with_game_defaults,
    runs,
    read_table_rows,
    to_tuples,
    write_tables,
)

GRAPH_DATASET_FIXTURES = ("sample_dir", "rough_dir", "awkward_dir")


def build_edge_case_games():
    """Build a hub, a chain, two cycles linked one way, a clique, isolated nodes and null names."""
    cycles = [[f"{prefix}{i}" for i in (0, 1, 2, 3, 4, 0)] for prefix in "rs"]
    pairs = [("Hub", f"fan{i}") for i in range(40) for _ in range(1 + i % 3)]
    pairs += [(f"fan{i}", "HUB") for i in range(0, 40, 7)]
    pairs += pairwise(["fan3", *(f"link{i * 7 % 17}" for i in range(17))])
    pairs += [*pairwise(cycles[0]), *pairwise(cycles[1]), ("r2", "s2")]
    pairs += [(a, b) for a in "vwxyz" for b in "vwxyz" if a < b]
    pairs += [("solo", "Solo"), (None, "lonely"), (None, None), ("", "r0")]
    end_times = [at("2023-12-31 23:59:59"), at("2024-01-01"), at("2024-04-10"), None]
    games = [game(*pair, ended_at=end_times[i % 4]) for i, pair in enumerate(pairs)]
    games += [game("calm", "quiet", "agreed", "agreed"), game("v", "r1", "win", "win")]
    return with_game_defaults(games)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    gm_names = ["link10", "link3", "z", "y", "calm", "S0", "absent"]
    players = [
        {"profile_seq": i, "username": n, "title": "GM"} for i, n in enumerate(gm_names)
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        games=build_edge_case_games(),
        players=players,
    )


@pytest.fixture(scope="module")
def rivals_dir(tmp_path_factory):
    """Write a dataset where one pair of players dominates the edge weights, slowing convergence."""
    rival_games = [
        game(*pair) for pair in [("v", "fan1"), ("fan1", "v"), ("v", "fan1")] * 7000
    ]
    other_games = [
        {k: v for k, v in row.items() if k != "game_seq"}
        for row in build_edge_case_games()
    ]
    return write_tables(
        tmp_path_factory.mktemp("rivals"),
        games=with_game_defaults(other_games + rival_games),
    )


@pytest.fixture(scope="module", autouse=True)
def many_lanes():
    """Force multiple tasks even for small graphs so that high-degree vertices are split."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(network, "_MIN_TASKS", 4)
        yield


@runs("player_components", on=GRAPH_DATASET_FIXTURES)
def test_connected_components(result, rows):
    assert_same_rows(result, brute_force.components(rows))


def test_long_chain_is_single_component(spark):
    names = [f"p{i:04d}" for i in range(2000)]
    games_df = make_df(
        spark, "games", with_game_defaults(game(*pair) for pair in pairwise(names))
    )
    assert_same_rows(
        connected_components(games_df), [(name, "p0000", 2000) for name in names]
    )


@runs("win_graph_strong_components", on=GRAPH_DATASET_FIXTURES)
def test_strongly_connected_components(result, rows):
    assert_same_rows(result, brute_force.strong_components(rows))


@runs("wins_to_grandmaster", on=GRAPH_DATASET_FIXTURES)
def test_wins_to_grandmaster(result, rows, data_dir):
    gm_names = {
        p["username"]
        for p in read_table_rows(data_dir, "players")
        if p["title"] == "GM"
    }
    assert_same_rows(result, brute_force.wins_to_title(rows, gm_names))


@runs("player_communities", on=GRAPH_DATASET_FIXTURES)
def test_communities(result, rows):
    assert_same_rows(result, brute_force.communities(rows, 5))


@pytest.mark.parametrize("steps", [0, 7])
def test_community_detection_runs_exact_number_of_iterations(spark, steps):
    actual_df = cohesion.detect_communities(
        make_df(spark, "games", build_edge_case_games()), steps
    )
    assert_same_rows(actual_df, brute_force.communities(build_edge_case_games(), steps))


def test_iteration_recovers_from_lost_shuffle_and_cache_blocks(spark, monkeypatch):
    def checkpoint_and_drop_blocks(df, checkpoint=loops.checkpoint):
        checkpointed_df = checkpoint(df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(loops, "checkpoint", checkpoint_and_drop_blocks)
    actual_df = cohesion.detect_communities(
        make_df(spark, "games", build_edge_case_games()), 8
    )
    assert_same_rows(actual_df, brute_force.communities(build_edge_case_games(), 8))


@runs("player_core_numbers", on=GRAPH_DATASET_FIXTURES)
def test_core_numbers(result, rows):
    assert_same_rows(result, brute_force.core_numbers(rows))


@pytest.mark.parametrize(
    "name",
    ["wins_to_grandmaster", "player_core_numbers", "win_graph_strong_components"],
)
def test_pruning_converged_vertices_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    expected = to_tuples(all_queries()[name](spark, awkward_dir))
    lookup_sizes = []

    def spy_edges_from(net, names, original=network.Network.edges_from):
        lookup_sizes.append(len(names))
        return original(net, names)

    monkeypatch.setattr(network.Network, "edges_from", spy_edges_from)
    monkeypatch.setattr(spreading, "_MIN_EDGES_FOR_LOOKUPS", 0)
    monkeypatch.setattr(spreading, "_MAX_NAMES_IN_TAIL", 7)
    assert_same_rows(all_queries()[name](spark, awkward_dir), expected)
    assert lookup_sizes and max(lookup_sizes) <= 7


@runs("opponent_triangles", "suggest_opponents", on=["awkward_dir"])
def test_neighbourhood_queries_match_sql(query, data_dir, result):
    assert_same_rows(result, run_sql_query(query, data_dir))


@pytest.mark.parametrize("limit", [2, 20])
def test_high_degree_players_get_suggestions_but_are_not_common_opponents(
    spark, sample_dir, limit
):
    games = read_table_rows(sample_dir, "games") + build_edge_case_games()
    actual_df = suggestions.suggest_opponents(make_df(spark, "games", games), 3, limit)
    assert_same_rows(actual_df, brute_force.suggestions(games, 3, limit))


def test_suggestions_break_ties_by_name_across_partitions_and_skip_invalid_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    names = ["", " ann", "Ann", "ann", "zoë", "Émile", *(f"fan{i}" for i in range(40))]
    null_players_game = {"white": None, "black": None}
    invalid_games = [
        game(None, "hub"),
        game("ann", None),
        game(None, None),
        game("Solo", "solo"),
        null_players_game,
    ]
    games = (
        with_game_defaults(
            [*(game("hub", name) for name in names), game("ann", ""), *invalid_games]
        )
        * 2
    )
    actual_df = suggestions.suggest_opponents(make_df(spark, "games", games), places=30)
    assert_same_rows(actual_df, brute_force.suggestions(games, 30, 1000))
    for unpaired_games in [], with_game_defaults(invalid_games):
        assert suggestions.suggest_opponents(
            make_df(spark, "games", unpaired_games)
        ).isEmpty()


def test_pagerank_counts_parallel_edges_and_self_loops_but_ignores_unknown_vertices(
    spark,
):
    vertices = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("idle",), (None,)], "id string"
    )
    pairs = [("a", "b"), ("a", "b"), ("a", "a"), ("a", "stranger"), ("stranger", "b")]
    graph = PropertyGraph(
        vertices, spark.createDataFrame(pairs, "src string, dst string")
    )
    # Only the first iteration sends messages: the delta sent back to "a" is below the tolerance.
    ranks = {"a": 0.15 + 0.85 * 0.05, "b": 0.15 + 0.85 * 0.1, "idle": 0.15}
    scale = len(ranks) / sum(ranks.values())
    assert_same_rows(
        pagerank(graph), [(name, rank * scale) for name, rank in ranks.items()]
    )


def test_pagerank_matches_graphx(spark, sample_dir, tmp_path):
    pairs = brute_force.pairings(read_table_rows(sample_dir, "games"))
    names = sorted({name for pair in pairs for name in pair})
    edge_list_path = tmp_path / "edges"
    edge_list_path.write_text(
        "".join(f"{names.index(w)} {names.index(b)}\n" for w, b in pairs)
    )

    jvm_spark = spark._jvm.org.apache.spark
    storage_level = jvm_spark.storage.StorageLevel.MEMORY_ONLY()
    loader_args = (
        spark._jsc.sc(),
        str(edge_list_path),
        False,
        1,
        storage_level,
        storage_level,
    )
    ranked = (
        jvm_spark.graphx.GraphLoader.edgeListFile(*loader_args)
        .ops()
        .pageRank(0.05, 0.15)
    )
    expected = [
        (names[vertex._1()], vertex._2()) for vertex in ranked.vertices().collect()
    ]

    vertices = spark.createDataFrame([(name,) for name in names], "id string")
    edges = spark.createDataFrame(pairs, "src string, dst string")
    assert_same_rows(pagerank(PropertyGraph(vertices, edges)), expected)


@runs("win_prestige_rank", on=[*GRAPH_DATASET_FIXTURES, "rivals_dir"])
def test_prestige(result, rows):
    assert_same_rows(result, brute_force.prestige(rows), 1e-7)


@runs("monthly_elo", on=GRAPH_DATASET_FIXTURES)
def test_monthly_elo(result, rows):
    assert_same_rows(result, brute_force.monthly_elo(rows))


@runs("fit_player_strengths", on=[*GRAPH_DATASET_FIXTURES, "rivals_dir"])
def test_player_strengths(result, rows):
    assert_same_rows(result, brute_force.strengths(rows), 1e-7)


@runs("approx_player_reach", on=GRAPH_DATASET_FIXTURES)
def test_approx_player_reach(result, rows):
    opponents = brute_force.opponents(rows)
    actual = to_tuples(result)
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(opponents[name])) for name in opponents
    )
    for name, _, *estimates in actual:
        distances = brute_force.bfs_distances(opponents, name).values()
        exact = [sum(hops <= max_hops for hops in distances) for max_hops in (2, 3, 4)]
        assert estimates == pytest.approx(exact, rel=0.15, abs=3)
        assert estimates == sorted(estimates)


def test_betweenness_is_exact_when_every_player_is_a_source(spark):
    actual_df = betweenness.approx_betweenness(
        make_df(spark, "games", build_edge_case_games())
    )
    assert_same_rows(
        actual_df, brute_force.betweenness(build_edge_case_games()).items()
    )


@runs("approx_betweenness")
def test_betweenness_with_sampled_sources(result, rows):
    exact = brute_force.betweenness(rows)
    actual = dict(to_tuples(result))
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[name] - value) <= 0.03 + 0.1 * value for name, value in exact.items()
    )
    assert sum(actual.values()) == pytest.approx(sum(exact.values()), rel=0.1)


def test_betweenness_with_hub_and_disconnected_pairs(spark):
    def estimate_total(seed):
        pairs = [("hub", f"fan{i}") for i in range(300)] + [
            (f"a{i}", f"b{i}") for i in range(1350)
        ]
        games = with_game_defaults(
            game(f"{white}-{seed}", f"{black}-{seed}") for white, black in pairs
        )
        actual_df = betweenness.approx_betweenness(
            make_df(spark, "games", games), seed=seed
        )
        return sum(value for _, value in to_tuples(actual_df))

    with ThreadPoolExecutor(max_workers=5) as pool:
        totals = list(pool.map(estimate_total, range(10)))
    assert totals == pytest.approx([300 * 299 / (3000 * 2999)] * 10, rel=0.02)


def test_betweenness_samples_more_sources_until_error_target_is_met(spark):
    games_df = make_df(spark, "games", build_edge_case_games())
    actual_df = betweenness.approx_betweenness(games_df, sources=4, sum_error=0.01)
    exact = brute_force.betweenness(build_edge_case_games())
    assert sum(dict(to_tuples(actual_df)).values()) == pytest.approx(
        sum(exact.values()), rel=0.03
    )
