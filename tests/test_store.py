"""Tests for atomic, idempotent ingestion of deliveries. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gamegraph.functions.records import is_complete
from gamegraph.reports import refresh
from gamegraph.schemas import GAME_SCHEMA, GAME_FIELDS, PROFILE_SCHEMA, PROFILE_FIELDS
from gamegraph.sources import files, json_lines
from gamegraph.sources.tables import load
from gamegraph.store import delivery, merging
from gamegraph.store.games import archive, read_archive
from tests.brute_force import side
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    make_df,
    game,
    lines,
    with_game_defaults,
    profile,
    runs,
    read_table_rows,
    to_tuples,
)


def test_validation_routes_each_line_to_exactly_one_table(spark, rough_dir, tmp_path):
    sources = {"game_lines": "games", "player_lines": "profiles"}
    quarantine_df = delivery.validate(
        *[load(spark, rough_dir, s) for s in sources], str(tmp_path)
    )
    for source, table in sources.items():
        valid_df = spark.read.parquet(str(tmp_path / table)).select("line_no")
        rejected_df = quarantine_df.filter(col("source") == source).select("line_no")
        expected = [(row["line_no"],) for row in read_table_rows(rough_dir, source)]
        assert_same_rows(valid_df.union(rejected_df), expected)


@runs("export_json_lines")
def test_exports_each_complete_row_as_one_line_with_exact_fields(result, data_dir):
    expected = {}
    for row in read_table_rows(data_dir, "games"):
        if None not in (*side(row, "white"), *side(row, "black"), row["pgn"]):
            expected["games", row["game_seq"]] = {f: row[f] for f in GAME_FIELDS}
    for row in read_table_rows(data_dir, "players"):
        if all(row[f] is not None for f in PROFILE_FIELDS if f != "title"):
            row["joined"] = int(row["joined"].timestamp() // 1)
            expected["players", row["profile_seq"]] = {
                f: row[f] for f in PROFILE_FIELDS
            }
    for source, seq, line in to_tuples(result):
        record = expected.pop((source, seq))
        assert json.loads(line) == {
            f: value for f, value in record.items() if value is not None
        }
        assert not set(line) & set("\r\n")
    assert not expected


def test_exported_games_round_trip_unchanged(spark, rough_dir, tmp_path):
    games_df = load(spark, rough_dir, "games").select(*GAME_FIELDS)
    path = str(tmp_path / "games")
    complete_rows = to_dicts(games_df.filter(is_complete(GAME_SCHEMA)))
    assert (
        delivery.export(games_df, GAME_SCHEMA, path)
        == games_df.count() - len(complete_rows)
        > 0
    )
    assert_same_rows(json_lines.read_games(spark, path), complete_rows)


def test_exported_profiles_round_trip_with_second_precision(spark, rough_dir, tmp_path):
    players_df = load(spark, rough_dir, "players").select(*PROFILE_FIELDS)
    delivery.export(players_df, PROFILE_SCHEMA, str(tmp_path / "players"))
    complete_rows = to_dicts(players_df.filter(is_complete(PROFILE_SCHEMA)))
    expected = [
        {**row, "joined": row["joined"].replace(microsecond=0)} for row in complete_rows
    ]
    assert_same_rows(
        json_lines.read_profiles(spark, str(tmp_path / "players")), expected
    )


def test_merges_are_incremental_and_idempotent(spark, tmp_path):
    existing_game = game("ann", "bob", eco="A", pgn="1")
    new_game = game("ann", "bob", pgn="2")
    existing_df = make_df(
        spark, "games", with_game_defaults([existing_game, existing_game])
    )

    def merge_records(*records):
        incoming_df = make_df(spark, "game_lines", lines(records))
        return merging.merge_games(existing_df, incoming_df, str(tmp_path)).select(
            "pgn", "eco", "action"
        )

    for _ in range(2):
        merged_df = merge_records({**existing_game, "eco": "B"}, new_game, "{cut")
        assert_same_rows(
            merged_df, [("1", "B", "updated")] * 2 + [("2", None, "inserted")]
        )
    merged_df = merge_records({**existing_game, "eco": None}, {**new_game, "eco": "C"})
    assert_same_rows(merged_df, [("1", "B", "unchanged")] * 2 + [("2", "C", "updated")])
    quarantine_df = spark.read.parquet(str(tmp_path / "games_quarantine/0*"))
    assert to_tuples(quarantine_df.select("json_line")) == [("{cut",)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def upsert_record(record):
        incoming_df = make_df(spark, "player_lines", lines([record]))
        upserted_df = merging.upsert_profiles(
            make_df(spark, "players", []), incoming_df, str(tmp_path)
        )
        return to_tuples(upserted_df.select("username", "title", "action"))

    def commit_quarantine_only(spark, staging_path, path, rename=files.rename):
        if "quarantine" not in path:
            raise RuntimeError("stopped on purpose")
        rename(spark, staging_path, path)

    old_profile = profile("ann", title="GM")
    new_profile = profile("anna")
    upsert_record(old_profile)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(files, "rename", commit_quarantine_only)
        upsert_record(new_profile)
    assert upsert_record(old_profile) == [("ann", "GM", "inserted")]
    assert upsert_record(new_profile) == [("anna", None, "updated")]


def test_replayed_delivery_is_counted_once(spark, tmp_path):
    games_df = make_df(spark, "games", with_game_defaults([game("Ann", "bob")]))
    for label in "monday", "tuesday", "monday":
        refresh.add_games(
            refresh.get_counts_table(spark, str(tmp_path)), games_df, label
        )
    counts_df = (
        refresh.get_counts_table(spark, str(tmp_path)).read().filter("report = 'white'")
    )
    assert to_tuples(counts_df) == [("white", "ann", None, 1, 2)]


def test_archive_appends_only_to_affected_month_partitions(spark, tmp_path):
    end_times = [at("2024-01-31 23:59:59"), at("2024-02-01"), at("2024-01-02"), None]
    games = with_game_defaults(
        game("ann", "bob", ended_at=ended_at) for ended_at in end_times
    )
    path = str(tmp_path / "archive")

    def archive_and_list_files(rows):
        archive(make_df(spark, "games", rows), path)
        return set(Path(path).glob("*/*.parquet"))

    files_before = archive_and_list_files(games[:2])
    files_after = archive_and_list_files(games[1:])
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        "month=2024-01",
        "month=unknown",
    }
    assert archive_and_list_files(games[1:]) == files_after
    assert_same_rows(
        read_archive(spark, path).drop("month"),
        to_dicts(make_df(spark, "games", games)),
    )
