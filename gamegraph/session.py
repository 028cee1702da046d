"""Build and configure the Spark session for the command-line jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from gamegraph.sources.files import total_size

# These settings are for tuning only; the library returns the same results in any session.
# The startup settings can only be applied when the application starts.
STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark otherwise tracks only average block sizes, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the data, so use RocksDB rather than keeping it all in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 2**27
_MAX_PARTITIONS = 100_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from ``spark-submit``.

    ``DEFAULT_SETTINGS`` apply only to keys not already set by ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def configure_shuffle_partitions(spark: SparkSession, inputs: Iterable[str]) -> None:
    """Scale up the initial shuffle partition count to the input size, unless it is already set.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation
    or sort.
    """
    if spark.conf.get(_INITIAL_PARTITIONS, None) is None:
        num_partitions = (
            sum(total_size(spark, path) for path in inputs)
            // _INPUT_BYTES_PER_PARTITION
        )
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS, min(num_partitions, _MAX_PARTITIONS))
