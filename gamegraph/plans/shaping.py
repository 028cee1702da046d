"""Control parallelism and avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

T = TypeVar("T")

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 5_000_000


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating them.

    Predicate pushdown through a projection inlines the referenced expressions, which would parse a
    document once per condition. A generator blocks the pushdown, even if it emits only one row.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_cols))))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` narrow rows: one per core, within per-task row limits."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, ceil(rows / _MAX_ROWS_PER_TASK))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
