"""Tests for ingestion output and resuming after a failure, using synthetic crawl data."""

import json
import logging
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name, spark_partition_id

from gamegraph.crawl import end_to_end, ingest, walk
from gamegraph.crawl.payloads import Fetches
from gamegraph.plans import progress
from gamegraph.sources.files import compute_metadata_checksum
from gamegraph.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    game,
    with_game_defaults,
    profile,
    write_part,
    read_json_records,
)

FIRST_GAME = game(
    "Ann", "bob", eco="https://chess.example/o/Sicilian", pgn='[Event "é"]\n\n1. e4 1-0'
)
SECOND_GAME = game("ann", "ghost", "agreed", "agreed", pgn="")
THIRD_GAME = game("cy", "bob", pgn="")
ANN = profile("ann", 1, title="GM")
BOB = profile("bob", 2)
CY = profile("cy", 3)


def crawl():
    """Build fetches for two titled players sharing tournaments, with one stale and one failed."""
    fetches = [
        ("titled", "IM", {"players": ["bob"]}),
        ("titled", "GM", {"players": ["Ann"], "others": ["cy"]}),
        (
            "player_tournaments",
            "ann",
            {"over": [{"@id": "t1"}], "due": [{"@id": "t2"}]},
        ),
        ("player_tournaments", "bob", {"over": [{"@id": "t2"}, {"@id": "t1"}]}),
        ("tournament", "t1", {"rounds": ["r1"]}),
        ("tournament", "t2", {"rounds": ["r2", "never fetched"]}),
        ("round", "r1", {"groups": ["g1"]}),
        ("round", "r2", {"groups": ["g2"]}),
        ("group", "g1", {"games": [FIRST_GAME]}),
        (
            "group",
            "g1",
            {"games": [{**FIRST_GAME, "rated": True}, {**SECOND_GAME, "eco": None}]},
        ),
        ("group", "g1", {"code": 429}),
        ("group", "g2", {"games": [THIRD_GAME]}),
        *[("profile", body["username"], body) for body in (ANN, BOB, CY)],
    ]
    return build_raw_fetch_rows(fetches)


def build_raw_fetch_rows(fetches):
    columns = "fetch_id", "entity", "entity_key", "body", "fetched_at"
    return [
        dict(zip(columns, (i, entity, key, json.dumps(body), at("2025-01-05"))))
        for i, (entity, key, body) in enumerate(fetches)
    ]


@pytest.fixture
def payloads(spark):
    return make_df(spark, "payloads", crawl())


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "matches.json"), str(tmp_path / "players.json")


def stop(*_):
    raise RuntimeError("stopped on purpose")


def test_outputs_are_in_crawl_order_and_overwritten_on_rerun(
    spark, payloads, paths, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(walk, "task_count", lambda *_: 3)
    caplog.set_level(logging.INFO, "gamegraph")
    ingest.ingest(
        payloads, *paths, max_games=None, rejects_path=str(tmp_path / "rejects")
    )
    assert read_json_records(paths[0]) == [
        FIRST_GAME,
        SECOND_GAME,
        THIRD_GAME,
        FIRST_GAME,
        SECOND_GAME,
    ]
    assert read_json_records(paths[1]) == [ANN, BOB, ANN, CY]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_same_rows(rejects_df.select("body", "reason"), [('{"code": 429}', "schema")])
    assert "handled 5 games" in caplog.text

    ingest.ingest(payloads, *paths, max_games=1)
    assert read_json_records(paths[0]) == [FIRST_GAME]
    assert read_json_records(paths[1]) == [ANN, BOB]


def test_limited_crawl_finds_games_after_many_dangling_links(spark, paths):
    links = {"groups": [f"missing{i}" for i in range(50)] + ["g2", "g1"]}
    refetch = {**crawl()[6], "fetch_id": 99, "body": json.dumps(links)}
    ingest.ingest(make_df(spark, "payloads", [*crawl(), refetch]), *paths, max_games=2)
    assert read_json_records(paths[0]) == [THIRD_GAME, FIRST_GAME]


def test_limited_crawl_writes_same_rejects_as_full_crawl(spark, paths, tmp_path):
    unreachable_fetch = {**crawl()[10], "fetch_id": 99, "entity_key": "unlisted"}
    ingest.ingest(
        make_df(spark, "payloads", [*crawl(), unreachable_fetch]),
        *paths,
        1,
        str(tmp_path / "bad"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("fetch_id"), [(10,), (99,)]
    )


@pytest.mark.parametrize(("entrants", "groups"), [(200, 100), (3000, 1), (1, 3000)])
def test_skewed_tournament_or_group_is_balanced_across_tasks(
    spark, configure, monkeypatch, entrants, groups
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(walk, "task_count", lambda *_: 8)
    usernames = [f"p{i}" for i in range(entrants)]
    group_urls = [f"g{i}" for i in range(groups)]
    rows = [
        ("titled", "GM", {"players": usernames}),
        *(
            ("player_tournaments", username, {"over": [{"@id": "t"}]})
            for username in usernames
        ),
        ("tournament", "t", {"rounds": ["r"]}),
        ("round", "r", {"groups": group_urls}),
        *(("group", url, {"games": [FIRST_GAME, THIRD_GAME]}) for url in group_urls),
    ]
    fetches = Fetches.of(
        make_df(spark, "payloads", build_raw_fetch_rows(rows))
    ).stored()
    visits = walk.group_visits(fetches)
    games_df = walk.visited_games(fetches, visits)
    visits_per_task_df = visits.rows.groupBy(input_file_name()).count()
    games_per_task_df = games_df.groupBy(spark_partition_id()).count()
    for counts_df, total in (visits_per_task_df, entrants * groups), (
        games_per_task_df,
        visits.total,
    ):
        row_counts = [count for _, count in counts_df.collect()]
        assert sum(row_counts) == total and max(row_counts) <= total / 4
    position_stats = games_df.agg(
        count_distinct("crawl_pos"), F.max("crawl_pos")
    ).first()
    assert tuple(position_stats) == (2 * entrants * groups,) * 2


def test_progress_is_logged_while_games_are_written(
    spark, payloads, paths, caplog, monkeypatch
):
    def write_with_delay(df, schema, path, mode, write_records=ingest.write_records):
        if path == paths[0]:
            os.makedirs(f"{path}/_temporary/1/task_202501050000_0001_m_000000")
            time.sleep(1)
        return write_records(df, schema, path, mode)

    monkeypatch.setattr(ingest, "write_records", write_with_delay)
    monkeypatch.setattr(progress, "_SECONDS_BETWEEN_REPORTS", 0.05)
    monkeypatch.setattr(walk, "task_count", lambda *_: 3)
    caplog.set_level(logging.INFO, "gamegraph")
    ingest.ingest(payloads, *paths)
    assert "handled 2 of 5 games so far" in caplog.text


def test_checksum_detects_modified_input_of_same_size(spark, tmp_path):
    (tmp_path / "part").write_text("same size")
    original_checksum = compute_metadata_checksum(spark, str(tmp_path))
    assert compute_metadata_checksum(spark, str(tmp_path)) == original_checksum
    os.utime(tmp_path / "part", (0, 0))
    assert compute_metadata_checksum(spark, str(tmp_path)) != original_checksum


def test_resume_writes_only_missing_records_after_failure(
    spark, payloads, paths, tmp_path, monkeypatch
):
    existing_games_df = make_df(
        spark, "games", with_game_defaults([FIRST_GAME, SECOND_GAME])
    )
    existing_profiles_df = make_df(
        spark, "players", [{"profile_seq": 1, "username": "BOB"}]
    )
    write_records = ingest.write_records

    def write_games_only(df, schema, path, mode):
        return write_records(df, schema, path, mode) if path == paths[0] else stop()

    # Simulate a run that was killed after its tasks finished but before the job committed.
    uncommitted_dir = (
        tmp_path / "matches.json/_temporary/0/task_202501050000_0001_m_000000"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000-old.txt").write_text(json.dumps(THIRD_GAME))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(ingest, "write_records", write_games_only)
        ingest.resume(payloads, existing_games_df, existing_profiles_df, *paths)
    for _ in range(2):
        ingest.resume(payloads, existing_games_df, existing_profiles_df, *paths)
        assert read_json_records(paths[0]) == [THIRD_GAME]
        assert read_json_records(paths[1]) == [{**CY, "name": "cy"}]


def test_pipeline_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    write_part(tmp_path, "payloads", crawl())
    args = spark, table_path(str(tmp_path), "payloads"), str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(end_to_end, "report_on_files", stop)
        end_to_end.crawl_to_charts(*args)

    monkeypatch.setattr(end_to_end, "ingest", stop)
    expected = [
        ("openings", "Sicilian", 2.0),
        ("years", "2014", 2.0),
        ("results", "win-resigned", 0.6),
        ("results", "agreed-agreed", 0.4),
    ]
    assert_same_rows(end_to_end.crawl_to_charts(*args), expected)

    write_part(tmp_path, "payloads", crawl()[:1], "more")
    with pytest.raises(RuntimeError, match="on purpose"):
        end_to_end.crawl_to_charts(*args)
