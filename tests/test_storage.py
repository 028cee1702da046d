"""Tests for atomic versioned table commits and the shared checkpoint directory."""

import pytest
from pyspark.sql import functions as F

from gamegraph.plans import scratch
from gamegraph.sources import versioned
from gamegraph.sources.tables import write_table
from gamegraph.sources.versioned import SummaryTable, VersionedTable
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "odd [name]"), "id bigint")


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, open_table):
    assert open_table().read().isEmpty()
    open_table().append(spark.range(0, 1), "first")
    open_table().replace(spark.range(1, 2), "second")
    open_table().append(spark.range(2, 3), "third")
    open_table().append(spark.range(3, 4), "first")
    assert_same_rows(open_table().read(), [(1,), (2,)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, open_table):
    table = open_table()
    table.replace(spark.range(1), "old")
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(1).filter("raise_error('stopped on purpose') IS NULL"), "new"
        )
    assert to_tuples(open_table().read()) == [(0,)]
    table.replace(spark.range(5, 6), "new")
    assert to_tuples(open_table().read()) == [(5,)]


def test_detects_concurrent_writes(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    assert not second_writer.exists()
    first_writer.append(spark.range(1), "one")
    with pytest.raises(RuntimeError, match="at the same time"):
        second_writer.append(spark.range(2), "other")
    assert to_tuples(open_table().read()) == [(0,)]


def test_compaction_deletes_only_parts_from_current_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_PARTS_PER_MERGE", 3)
    monkeypatch.setattr(versioned, "_SECONDS_FOR_READERS", 0)

    def open_partitioned_table():
        return VersionedTable(
            spark, str(tmp_path), "id bigint, odd bigint", partition_by="odd"
        )

    for table, batch_ids in (open_partitioned_table(), [0]), (
        open_partitioned_table(),
        [*range(1, 10), 0, 5, 9],
    ):
        for n in batch_ids:
            table.append(
                spark.range(n, n + 1).selectExpr("id", "-(id % 2) AS odd"), f"batch-{n}"
            )
    assert_same_rows(
        open_partitioned_table().read().select("id"), [(n,) for n in range(10)]
    )
    assert_same_rows(
        open_partitioned_table().read([-1, 7]), [(n, -1) for n in range(1, 10, 2)]
    )
    assert open_partitioned_table().read([]).isEmpty()
    assert sorted(int(part_dir.name[:8]) for part_dir in tmp_path.glob("0*")) == [
        1,
        9,
        10,
    ]


def test_rejects_path_traversal_in_label(spark, open_table):
    with pytest.raises(ValueError, match="label"):
        open_table().append(spark.range(1), "../elsewhere")


def test_summary_compaction_preserves_aggregates(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = SummaryTable(spark, str(tmp_path), "id bigint", sum_ids, max_parts=2)
    for value in 1, 2, 4, 8, 1:
        table.update(spark.range(value, value + 1), f"batch-{value}")
    assert to_tuples(table.read()) == [(15,)]
    assert len(table.read().inputFiles()) == 2


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    for row_count in 3, 2:
        assert (
            write_table(spark.range(row_count), str(tmp_path / "table")).count()
            == row_count
        )
    (tmp_path / "notes.txt").write_text("keep me")
    for path in tmp_path, tmp_path / "notes.txt":
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path, configure):
    scratch.get_checkpoint_dir(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    materialized_df = scratch.materialize(spark.range(3, numPartitions=1))
    assert [str(tmp_path) in file for file in materialized_df.inputFiles()] == [True]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(spark)
