"""Equi-joins for heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from gamegraph.plans.shaping import is_broadcastable, task_count

# Column name -> hot key hash -> number of salt buckets.
HotKeys = dict[str, dict[int, int]]

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
_TILES_PER_TASK = 32


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table so that Spark can always split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. This silently fails when a
    side was just grouped by the join key, or the result is grouped by it next. Also joining on the
    key's hash gives the join its own partitioning, so both conditions always hold. A table found
    to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (rows, table)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def salted_lookup(
    rows: DataFrame,
    how: str = "inner",
    hot_key_cache: HotKeys | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a `lookup` on each table, using its keyword as the join key and salting hot keys.

    Spark measures skew in compressed bytes, so it can miss a hot key made up of duplicate rows.
    This function detects hot keys by sampling, spreads their rows across salt buckets and
    replicates the matching table rows to each bucket. Broadcastable tables skip salting. ``rows``
    must be read from storage with no intervening shuffle, so that a retried task assigns the same
    salts. ``how`` may be any join type except right or full.

    Sampling costs a scan of the rows. Pass the same, initially empty, ``hot_key_cache`` to several
    lookups to sample only once.
    """
    hot_key_cache = {} if hot_key_cache is None else hot_key_cache
    shuffle_keys = [key for key, table in tables.items() if not is_broadcastable(table)]
    if uncached_keys := [key for key in shuffle_keys if key not in hot_key_cache]:
        hot_key_cache.update(_hot_keys(rows, uncached_keys))
    hot_keys = {key: hot_key_cache[key] for key in shuffle_keys if hot_key_cache[key]}
    if hot_keys:
        rows = rows.withColumn("_salt", F.hash(monotonically_increasing_id()))
    for key, table in tables.items():
        if key in hot_keys:
            num_buckets = salt_bucket_count(xxhash64(key), hot_keys[key])
            salted_df = rows.withColumn("_lane", pmod("_salt", num_buckets))
            replicated_df = table.withColumn(
                "_lane", explode(sequence(lit(0), num_buckets - 1))
            )
            rows = lookup(salted_df, replicated_df, [key, "_lane"], how)
        else:
            rows = lookup(rows, table, key, how)
    return rows.drop("_salt", "_lane")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, output_fraction: Column, num_tasks: int
) -> DataFrame:
    """Run a many-to-many inner join with its output spread evenly over ``num_tasks`` tasks.

    Spark only detects skew in a join's inputs, which here may be tiny. ``output_fraction`` is the
    fraction of the total output that a left row produces. A hot key's pairs are split into a grid
    of tiles: each side is salted along one dimension and replicated along the other. The fractions
    sum to 1, so at most 32 hot keys per task are broadcast. Each side's rows must be distinct.
    """
    if num_tasks == 1:
        return left.join(right, key)
    num_tiles = ceil(F.sum(output_fraction) * num_tasks * _TILES_PER_TASK).alias(
        "tiles"
    )
    hot_keys = (
        left.groupBy(key).agg(num_tiles, F.count("*").alias("rows")).filter("tiles > 1")
    )
    # Square tiles minimise replication.
    left_buckets = least(ceil(sqrt(expr("tiles * rows / count"))), "tiles", "rows")
    grid_sizes = hot_keys.join(right.groupBy(key).count(), key).select(
        key,
        left_buckets.alias("_left"),
        least(ceil(col("tiles") / left_buckets), "count").alias("_right"),
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        grid_df = rows.join(broadcast(grid_sizes), key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salt = when(
            col(salt_col) > 1, pmod(xxhash64(*rows.columns), salt_col)
        ).otherwise(0)
        replica_ids = explode(sequence(lit(0), col(replica_col) - 1))
        salted_df = grid_df.withColumn(salt_col, salt).withColumn(
            replica_col, replica_ids
        )
        return salted_df.repartition(num_tasks, key, "_left", "_right")

    sides = salt_and_replicate(left, "_left", "_right"), salt_and_replicate(
        right, "_right", "_left"
    )
    return DataFrame.join(*sides, [key, "_left", "_right"]).drop("_left", "_right")


def salt_bucket_count(key: Column, hot_keys: Mapping[object, int]) -> Column:
    """Return a key's number of salt buckets from ``hot_keys``, defaulting to 1."""
    bucket_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(key.isin(*hot_keys), bucket_counts[key]).otherwise(1)


def _hot_keys(rows: DataFrame, columns: list[str]) -> HotKeys:
    """Sample each column for keys that need multiple tasks, and map their hashes to task counts."""
    hashes = posexplode(array(*map(xxhash64, columns))).alias("column", "key")
    counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("column", "key")
        .count()
    )
    hot_keys = {column: {} for column in columns}
    for col_index, key, count in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS):
        num_buckets = task_count(rows.sparkSession, round(count / _SAMPLE_FRACTION))
        if num_buckets == 1:
            break
        hot_keys[columns[col_index]][key] = num_buckets
    return hot_keys
