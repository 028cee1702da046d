"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gamegraph.sources import files
from gamegraph.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = files.make_temporary_folder(
            spark, Path(tempfile.gettempdir()).as_uri()
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str = "rows") -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    with _run_folders_lock:
        root = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _run_folders:
            _run_folders[cache_key] = files.make_temporary_folder(spark, root)
    return f"{_run_folders[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output: str | None, table: str) -> str:
    """Return the table's path under ``output``, or a scratch path if ``output`` is not set."""
    return f"{output}/{table}" if output else scratch_path(spark, table)


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write rows to a scratch Parquet table and read it back, using session ``reader`` if given.

    Downstream steps benefit from column pruning, and Spark plans joins from the actual table size.
    """
    return write_table(rows, scratch_path(rows.sparkSession), partition_by, reader)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write rows to a reliable checkpoint, which, unlike a table, preserves their partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Save rows, e.g. with `materialize` or `checkpoint`, and collect metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
