"""Read Parquet tables in batch or streaming mode, and write unversioned output tables."""

from __future__ import annotations

import posixpath
import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gamegraph.schemas import LINE_COLUMNS, TABLE_SCHEMAS
from gamegraph.sources.files import count_matching, escape_glob, exists, file_size

_RAW_JSON_TABLES = ("payloads", "game_lines", "player_lines")
_MIN_BYTES_PER_TASK = 2**19
_MIN_BYTES_PER_SPLIT = 2**22
_MAX_BYTES_PER_BATCH = 2**38

# Matches part files, partition directories, marker files and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, table: str, parsed: bool = False
) -> DataFrame:
    """Read the Parquet data at a path with the declared schema of ``table``.

    Set ``parsed`` if expensive text processing follows; this is implied for raw JSON tables. A
    single file too small for Spark to split across all cores is then repartitioned for parallelism.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if not (parsed or table in _RAW_JSON_TABLES):
        return df
    cores = spark.sparkContext.defaultParallelism
    size_bytes = file_size(spark, path)
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < cores * _MIN_BYTES_PER_SPLIT:
        return df.repartition(min(cores, size_bytes // _MIN_BYTES_PER_TASK))
    return df


def load(
    spark: SparkSession, data_dir: str, table: str, parsed: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``; see `read_table`."""
    return read_table(spark, table_path(data_dir, table), table, parsed)


def load_all_games(
    spark: SparkSession, data_dir: str, parsed: bool = False
) -> DataFrame:
    """Return the union of site and league games, with each row's table name in ``source``."""
    site_games, league_games = (
        load(spark, data_dir, table, parsed).withColumn("source", lit(table))
        for table in ("games", "league_games")
    )
    return site_games.union(league_games)


def is_text_source(path: str) -> bool:
    """Return whether a JSON Lines source is text files rather than a ``.parquet`` landing table."""
    return not path.rstrip("/").endswith(".parquet")


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at a path, using the declared schema of ``table``.

    JSON Lines may also arrive as text files, in which case ``line_no`` is null and ``landed_at`` is
    the file modification time. Each micro-batch is limited to ``files_per_batch`` files if set, or
    to 256 GiB otherwise.
    """
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
    # A file stream requires a directory or a glob. Use a glob so that single files work too.
    parent, name = posixpath.split(escape_glob(path.rstrip("/")))
    pattern = posixpath.join(parent, f"{{{name}}}")
    if TABLE_SCHEMAS[table] == LINE_COLUMNS and is_text_source(path):
        columns = lit(None).cast("long"), "value", "_metadata.file_modification_time"
        return (
            reader.text(pattern)
            .select(*columns)
            .toDF("line_no", "json_line", "landed_at")
        )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(pattern)


def create_writer(rows: DataFrame, path: str, mode: str) -> DataFrameWriter:
    """Create a writer for a path in ``append`` or ``overwrite`` mode; call ``save`` to run it.

    Only a directory that looks like Spark output can be overwritten, which catches most mistyped
    paths. Each writer also gets its own attempt ID. Hadoop commits all completed task files under
    that ID, so an append would otherwise also publish files left behind by a killed run.
    """
    if mode == "overwrite" and not _is_output_or_absent(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} is not a folder of earlier output, and won't be replaced"
        )
    attempt_conf = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
    }
    return rows.write.mode(mode).options(path=path, **attempt_conf)


def count_committed_tasks(spark: SparkSession, path: str) -> int:
    """Count the committed tasks of an in-progress write to a path."""
    return count_matching(spark, path, "_temporary/*/task_*")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write rows as a Parquet table, overwriting any existing one, and read it back.

    The table is read with the ``reader`` session, which defaults to the session that wrote it.
    """
    create_writer(rows, path, "overwrite").save(
        format="parquet", partitionBy=list(partition_by) or None
    )
    return read_written_table(reader or rows.sparkSession, path, rows.schema)


def read_written_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table back in its original column order, regardless of partitioning."""
    df = spark.read.schema(schema).parquet(escape_glob(path))
    return df if df.columns == schema.names else df.select(*schema.names)


def _is_output_or_absent(spark: SparkSession, path: str) -> bool:
    count_entries = partial(count_matching, spark, path)
    return not exists(spark, path) or (
        file_size(spark, path) == 0
        and count_entries("*") == count_entries(_SPARK_OUTPUT_GLOB)
    )
