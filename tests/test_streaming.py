"""Tests that streaming jobs match batch results regardless of arrival order or failures."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from gamegraph.sources.tables import table_path
from gamegraph.sources.versioned import VersionedTable
from gamegraph.streaming import jobs, landing, queries, reports
from gamegraph.streaming.target import Target
from tests.support import (
    assert_same_rows,
    at,
    run_sql_query,
    game,
    lines,
    with_game_defaults,
    runs,
    read_table_rows,
    write_part,
)


class StopsAfterWriting(Target):
    """Stream target that fails between writing and committing a micro-batch to force a replay."""

    def start(self, stream, write_batch, **options):
        def write_and_fail(batch_df, label):
            write_batch(batch_df, label)
            raise RuntimeError("stopped on purpose")

        return super().start(stream, write_and_fail, **options)


@pytest.fixture(scope="module")
def run_query(spark, tmp_path_factory):
    """Return a runner that streams three shuffled batches, one per run, failing the second run."""

    def run(query, data_dir):
        job = jobs.JOBS[query]
        work_dir = tmp_path_factory.mktemp(query)
        paths = {
            t: table_path(data_dir if t in job.fixed else str(work_dir), t)
            for t in job.tables
        }
        output = str(work_dir / "output")
        checkpoint = str(work_dir / "checkpoint")

        def write_input_and_run(batch_index, target_cls):
            for table in job.streamed:
                rows = read_table_rows(data_dir, table)
                write_part(
                    work_dir,
                    table,
                    Random(0).sample(rows, len(rows))[batch_index::3],
                    f"p{batch_index}",
                )
            job.start(spark, paths, target_cls(output, checkpoint)).awaitTermination()

        write_input_and_run(0, Target)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            write_input_and_run(1, StopsAfterWriting)
        write_input_and_run(2, Target)
        return job.result(spark, output).read()

    return run


def test_failure_between_sinks_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    write_part(tmp_path, "game_lines", lines([game("Ann", "Bob", pgn=""), "not JSON"]))
    output = str(tmp_path / "output")
    original_append = VersionedTable.append

    def append_games_only(table, df, label):
        if table.path.endswith("quarantine"):
            raise RuntimeError("stopped on purpose")
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "append", append_games_only)
        queries.stream_land_games(spark, str(tmp_path), output)
    landed_df = queries.stream_land_games(spark, str(tmp_path), output)
    assert_same_rows(landed_df.select("line_no", "src"), [(1, "ann")])
    quarantine_df = landing.rejected_lines(spark, output).read()
    assert_same_rows(
        quarantine_df.select("json_line", "reason"), [("not JSON", "malformed")]
    )


def test_existing_output_rejects_different_checkpoint(spark, tmp_path):
    paths = {"game_lines": table_path(str(tmp_path), "game_lines")}
    output = str(tmp_path / "output")

    def run_landing_job(checkpoint):
        jobs.LAND_GAMES.start(
            spark, paths, Target(output, str(checkpoint))
        ).awaitTermination()

    write_part(tmp_path, "game_lines", lines([game("Ann", "Bob", pgn="1")]), "first")
    run_landing_job(tmp_path / "old")
    write_part(tmp_path, "game_lines", lines([game("Ann", "Bob", pgn="2")]), "second")
    with pytest.raises(ValueError, match="another checkpoint"):
        run_landing_job(tmp_path / "new")
    run_landing_job(tmp_path / "old")
    assert_same_rows(
        landing.landed_games(spark, output).read().select("pgn"), [("1",), ("2",)]
    )


def test_state_store_holds_one_row_per_key_and_no_games(spark, rough_dir, tmp_path):
    def get_state_row_counts(job):
        target = Target(
            *(str(tmp_path / job.run.__name__ / name) for name in ("out", "state"))
        )
        streaming_query = job.start(
            spark, {t: table_path(rough_dir, t) for t in job.tables}, target
        )
        streaming_query.awaitTermination()
        return {
            op.operatorName: op.numRowsTotal
            for op in streaming_query.lastProgress.stateOperators
        }

    fetch_ids = {row["fetch_id"] for row in read_table_rows(rough_dir, "payloads")}
    assert get_state_row_counts(jobs.PROGRESS)["dedupe"] == len(fetch_ids)
    assert get_state_row_counts(jobs.CLOSURES) == {}


def test_late_and_undated_games_are_quarantined(spark, rough_dir, tmp_path):
    queries.stream_daily_openings(spark, rough_dir, str(tmp_path))
    expected = [
        row
        for row in read_table_rows(rough_dir, "games")
        if not row["ended_at"] or row["landed_at"] - row["ended_at"] > timedelta(days=1)
    ]
    assert_same_rows(reports.late_games(spark, str(tmp_path)).read(), expected)


def test_undecodable_groups_are_quarantined(spark, rough_dir, tmp_path):
    queries.stream_group_games(spark, rough_dir, str(tmp_path))
    expected_rejects = [
        row
        for row in run_sql_query("payload_rejects", rough_dir)
        if row["entity"] == "group"
    ]
    rejected_df = (
        landing.rejected_groups(spark, str(tmp_path))
        .read()
        .select("fetch_id", "reason")
    )
    assert_same_rows(
        rejected_df, [(row["fetch_id"], row["reason"]) for row in expected_rejects]
    )


def test_out_of_order_game_merges_two_sessions(spark, tmp_path):
    end_times = [at(f"2024-05-01 {hour}:00") for hour in (10, 12, 11)]
    games = with_game_defaults(
        game("ann", None, ended_at=ended_at, landed_at=end_times[1])
        for ended_at in end_times
    )
    target = Target(
        str(tmp_path / "output"), str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    write_part(tmp_path, "games", games[:2], "first")
    streaming_query = jobs.SESSIONS.start(
        spark, {"games": table_path(str(tmp_path), "games")}, target
    )
    try:
        streaming_query.processAllAvailable()
        assert jobs.SESSIONS.result(spark, target.output).read().count() == 2
        write_part(tmp_path, "games", games[2:], "second")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    sessions_df = jobs.SESSIONS.result(spark, target.output).read()
    assert_same_rows(sessions_df, [("ann", end_times[0], end_times[1], 3, 3)])
