"""Test that query plans read only the required data and spread skewed keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, sha1, spark_partition_id, when

from gamegraph import session
from gamegraph.analytics import texts
from gamegraph.catalog import all_queries
from gamegraph.graph import cohesion
from gamegraph.graph.model import PropertyGraph
from gamegraph.graph.network import network
from gamegraph.graph.relations import with_reverse_edges, opponent_pairs
from gamegraph.graph.suggestions import suggest_opponents
from gamegraph.operators.joins import lookup, salted_lookup
from gamegraph.operators.ranking import top_per_group
from gamegraph.reports import folders
from gamegraph.sources.tables import load
from tests.support import (
    assert_same_rows,
    run_sql_query,
    get_executed_plan,
    make_df,
    game,
    with_game_defaults,
    to_tuples,
)


@pytest.fixture
def graph(spark, sample_dir):
    return PropertyGraph.of(
        load(spark, sample_dir, "games"), load(spark, sample_dir, "players")
    )


@pytest.fixture
def star(spark):
    return make_df(
        spark, "games", with_game_defaults(game("hub", f"fan{i}") for i in range(600))
    )


@pytest.mark.parametrize(
    ("report", "fields"),
    [
        (folders.OPENINGS, {"eco"}),
        (folders.POPULARITY, {"username", "followers"}),
        (folders.COUNTRIES, {"white", "black", "username", "country"}),
        (folders.YEARS, {"white", "black", "username", "joined"}),
        (folders.PLAYS, {"white", "black", "username"}),
        (folders.RESULTS, {"white", "black", "result"}),
    ],
)
def test_report_scans_only_required_columns(graph, configure, report, fields):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(report.compute(graph))
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))
        == fields
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_registration_filter_is_pushed_down(graph, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "LessThan(joined," in get_executed_plan(folders.YEARS.compute(graph))


def test_time_trouble_aggregates_clocks_without_shuffling_moves(spark, sample_dir):
    plan = get_executed_plan(texts.time_trouble(load(spark, sample_dir, "games")))
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_extract_all") == 1


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(top_df))
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])


def test_lookup_uses_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), sha1(F.bin("id"))
    )
    joined_df = lookup(df.toDF("key", "text"), df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
    )


@pytest.fixture
def salting(configure, monkeypatch):
    """Disable broadcast joins and AQE, and lower the per-task row limit to 100."""
    monkeypatch.setattr("gamegraph.plans.shaping._MAX_ROWS_PER_TASK", 100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_spreads_duplicate_rows_and_matches_unsalted_join(
    spark, salting, how
):
    join_key = expr("CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN null ELSE id END").alias(
        "key"
    )
    df = spark.range(20_000).select(join_key)
    lookup_df = spark.range(10_000).selectExpr("id - id % 2 AS key", "id AS value")
    joined_df = salted_lookup(df, how, key=lookup_df)
    assert_same_rows(joined_df, to_tuples(df.join(lookup_df, "key", how)))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "name", ["games_with_profiles", "country_matchups", "title_matchups"]
)
def test_salted_queries_match_sql_and_prune_pgn_column(
    spark, sample_dir, configure, salting, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    actual_df = all_queries()[name](spark, sample_dir)
    assert_same_rows(actual_df, run_sql_query(name, sample_dir))
    plan = get_executed_plan(actual_df)
    assert "_lane" in plan
    assert "pgn" not in plan


def test_hub_messages_are_spread_across_partitions(star, monkeypatch):
    monkeypatch.setattr("gamegraph.graph.network._MIN_TASKS", 8)
    with network(with_reverse_edges(opponent_pairs(star))) as net:
        messages_df = net.deliver(net.vertices).filter("src = 'hub' AND NOT own")
        partition_sizes = [
            count
            for _, count in messages_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600
    assert max(partition_sizes) < 300


def test_superstep_shuffles_vertex_state_but_not_edges(star):
    with network(with_reverse_edges(opponent_pairs(star))) as net:
        plan = get_executed_plan(net.deliver(net.vertices))
    assert "InMemoryTableScan" in plan
    assert "Exchange" not in plan.partition("InMemoryTableScan")[0]


def test_inactive_vertices_are_filtered_before_join(star):
    with network(with_reverse_edges(opponent_pairs(star))) as net:
        messages_df = net.deliver(net.vertices, senders=col("name") == "fan7")
        assert_same_rows(
            messages_df.filter("NOT own").select("src", "name"), [("fan7", "hub")]
        )
        assert messages_df.filter("own").count() == 601
        join_plan, _, input_plan = get_executed_plan(messages_df).partition(
            "InMemoryTableScan"
        )
    assert "fan7" in input_plan
    assert not re.search("fan7|Exchange|Sort ", join_plan)


def test_adjacency_lists_use_numeric_ids_and_partitions_scale_with_path_count(
    star, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr("gamegraph.plans.shaping._MAX_ROWS_PER_TASK", 20_000)
    plan = get_executed_plan(suggest_opponents(star))
    assert set(re.findall(r"circle:array<(\w+)>", plan)) == {"bigint"}
    assert re.search(r"hashpartitioning\(player#\w+, 19\)", plan)


def test_iteration_preserves_caller_session_and_config(spark, star):
    original_conf = spark.conf.getAll
    actual_df = cohesion.detect_communities(star, 1)
    assert actual_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_input_size_unless_already_set(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    new_session = spark.newSession()
    (tmp_path / "input").write_bytes(bytes(5000))
    session.configure_shuffle_partitions(
        new_session, [str(tmp_path), str(tmp_path / "absent")]
    )
    assert new_session.conf.get(conf_key, None) is None
    for bytes_per_partition in 100, 10:
        monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", bytes_per_partition)
        session.configure_shuffle_partitions(new_session, [str(tmp_path / "in*")])
        assert new_session.conf.get(conf_key) == "50"
