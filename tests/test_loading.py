"""Test complete, exactly-once loading of JSON Lines files. The malformed lines are synthetic."""

import json
from unittest.mock import Mock

import pytest

from gamegraph.operators import joins
from gamegraph.reports import refresh
from gamegraph.sources.json_lines import (
    compute_delivery_fingerprint,
    read_numbered_lines,
)
from gamegraph.store.loading import Store
from gamegraph.store.merging import get_quarantine_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    game,
    lines,
    with_game_defaults,
    profile,
    run_job,
    to_tuples,
)

KNOWN = game("ann", "bob", eco="A", pgn="1")
NEW = game("Ann", "cy", pgn="2")


def write_jsonl(path, *records):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{json.dumps(r) if isinstance(r, dict) else r}\n" for r in records)
    )


@pytest.fixture
def delivery(tmp_path):
    """Write a directory of two game part files, in reverse order, and a single profile file."""
    write_jsonl(tmp_path / "games/part-1", {**KNOWN, "eco": "C"}, "")
    write_jsonl(tmp_path / "games/part-0", NEW, "{cut", {**KNOWN, "eco": "B"})
    write_jsonl(tmp_path / "players.json", profile("ann"), profile("anna"), "{}")
    return str(tmp_path / "games"), str(tmp_path / "players.json")


@pytest.fixture
def store_path(spark, tmp_path):
    initial_dfs = make_df(spark, "games", with_game_defaults([KNOWN])), make_df(
        spark, "players", []
    )
    Store(spark, str(tmp_path / "store")).start_from(*initial_dfs)
    return str(tmp_path / "store")


def assert_loaded(store):
    assert_same_rows(
        store.games.read().select("game_seq", "eco"), [(1, "C"), (None, None)]
    )
    assert_same_rows(store.profiles.read().select("username"), [("anna",)])
    black_counts_df = (
        store.counts.read().filter("report = 'black'").select("subject", "count_after")
    )
    assert_same_rows(black_counts_df, [("bob", 3), ("cy", 1)])
    invalid_games_df, invalid_profiles_df = (
        get_quarantine_table(dataset.table).read()
        for dataset in (store.games, store.profiles)
    )
    quarantined_df = invalid_games_df.union(invalid_profiles_df).select(
        "line_no", "json_line", "reason"
    )
    assert_same_rows(
        quarantined_df, [(2, "{cut", "malformed"), (5, "", "blank"), (3, "{}", "field")]
    )


def test_line_numbers_are_sequential_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for filename, numbers in (
        ("a", range(1, 20)),
        ("b", range(20, 900)),
        ("c", range(900, 905)),
    ):
        write_jsonl(tmp_path / filename, *numbers)
    actual_df = read_numbered_lines(spark, str(tmp_path)).select("line_no", "json_line")
    assert_same_rows(actual_df, [(number, str(number)) for number in range(1, 905)])


def test_numbered_lines_plan_has_no_aggregate_or_shuffle(spark, delivery):
    plan = get_executed_plan(read_numbered_lines(spark, delivery[0]))
    assert "Aggregate" not in plan
    assert "Shuffle" not in plan


@pytest.mark.parametrize("texts", [[], [""], ["{}", "", "{}", " ", "null", "{cut"]])
def test_empty_and_duplicate_lines_preserve_line_numbers_and_fingerprint(
    spark, tmp_path, texts
):
    write_jsonl(tmp_path / "part-0", *texts)
    write_jsonl(tmp_path / "part-1")
    actual_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(actual_df.select("line_no", "json_line"), enumerate(texts, 1))
    assert compute_delivery_fingerprint(actual_df) == compute_delivery_fingerprint(
        make_df(spark, "game_lines", lines(texts))
    )


def test_merges_sample_hot_keys_once_and_keep_join_salted(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("gamegraph.plans.shaping._MAX_ROWS_PER_TASK", 100)
    store = Store(spark, str(tmp_path / "store"))
    assert store.games.read().isEmpty()
    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy := Mock(wraps=joins._hot_keys))
    store.games.start_from(
        make_df(
            spark, "games", with_game_defaults([KNOWN] * 2000 + [{"pgn": None}] * 2)
        )
    )
    for eco in "BC":
        write_jsonl(tmp_path / eco, {**KNOWN, "eco": eco}, NEW, NEW)
        store.merge(str(tmp_path / eco))
    counts_df = store.games.read().groupBy("pgn", "eco").count()
    assert_same_rows(counts_df, [("1", "C", 2000), ("2", None, 1), (None, None, 2)])
    assert "_lane" in get_executed_plan(counts_df)
    assert hot_keys_spy.call_count == 1


def test_interrupted_load_resumes_and_is_idempotent(
    spark, store_path, delivery, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(refresh, "add_games", inject_failure)
        Store(spark, store_path).load(*delivery)
    for _ in range(2):
        Store(spark, store_path).load(*delivery)
        assert_loaded(Store(spark, store_path))


def test_each_step_runs_independently_from_cli(spark, store_path, delivery, tmp_path):
    game_args = ("--inputMatchesPath", delivery[0])
    profile_args = ("--inputPlayersPath", delivery[1])
    for job_args in (
        ("refresh", *game_args),
        ("upsert", *profile_args),
        ("merge", *game_args),
    ):
        run_job(spark, *job_args, "--storePath", store_path)
    assert_loaded(Store(spark, store_path))
    for job_args in ("fold",), ("load", *game_args, *profile_args):
        run_job(spark, *job_args, "--storePath", store_path)
    assert_loaded(Store(spark, store_path))
    assert Store(spark, store_path).games.table.read_appended().isEmpty()

    run_job(
        spark,
        "validate",
        *game_args,
        *profile_args,
        "--outputPath",
        tmp_path / "checked",
    )
    tables = "games", "profiles", "quarantine"
    assert [spark.read.parquet(f"{tmp_path}/checked/{t}").count() for t in tables] == [
        3,
        2,
        3,
    ]


def test_ingest_output_loads_into_empty_store(spark, rough_dir, tmp_path):
    paths = str(tmp_path / "matches.json"), str(tmp_path / "players.json")
    source_args = "--payloadsPath", f"{rough_dir}/payloads.parquet", "--number", "all"
    run_job(
        spark,
        "ingest",
        *source_args,
        "--matchesFile",
        paths[0],
        "--playersFile",
        paths[1],
    )
    store = Store(spark, str(tmp_path / "store"))
    store.load(*paths)
    fields = "white.username", "black.username", "pgn"
    ingested_df = spark.read.json(paths[0]).select(*fields)
    stored_df = store.games.read().select(*fields)
    assert sorted(stored_df.collect()) == sorted(set(ingested_df.collect())) != []


def test_merge_does_not_rewrite_stored_pgn(spark, store_path, tmp_path):
    store = Store(spark, store_path)
    initial_files = set(store.games.table.read().inputFiles())
    for step, eco in enumerate("BAA"):
        write_jsonl(tmp_path / f"line{step}", {**KNOWN, "eco": eco, "step": step})
        store.merge(str(tmp_path / f"line{step}"))
        action = "updated" if step < 2 else "unchanged"
        assert to_tuples(store.games.read().select("eco", "pgn", "action")) == [
            (eco, "1", action)
        ]
    new_files = set(store.games.table.read().inputFiles()) ^ initial_files
    assert_same_rows(
        spark.read.parquet(*new_files).select("eco", "pgn"), [("B", None), ("A", None)]
    )
