"""Apply DataFrame transformations iteratively while keeping the query plan bounded."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from gamegraph.plans.scratch import checkpoint

Step = Callable[[DataFrame], DataFrame]

# All steps of a loop have the same plan shape and run on data that is already sized and balanced.
# These settings let them be planned once, run as one job per checkpoint, and reuse generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
_STEPS_PER_CHECKPOINT = 6


def get_loop_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Return a separate session tuned for loops, with ``tasks`` shuffle partitions.

    The configuration of ``spark`` is left unchanged.
    """
    session = _get_cached_session(spark, tasks)
    target_conf = {
        **spark.conf.getAll,
        **_LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": str(tasks),
    }
    for key, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def chain(state: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply steps in order, checkpointing periodically. The final result is left unevaluated.

    Each step should reference the state only once, or the plan doubles in size with every step.
    """
    for index, step in enumerate(steps):
        if index and index % _STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = step(state)
    return state


@lru_cache(maxsize=8)
def _get_cached_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Reuse one session per task count, because generated code is cached per session."""
    return spark.newSession()
