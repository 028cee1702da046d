"""Read, validate and write game and profile files in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gamegraph.functions import records
from gamegraph.functions.text import is_blank
from gamegraph.plans.scratch import materialize
from gamegraph.plans.shaping import with_pushdown_barrier
from gamegraph.schemas import GAME_SCHEMA, LINE_COLUMNS, PROFILE_SCHEMA
from gamegraph.sources.tables import is_text_source, read_table, create_writer

REJECTED_SCHEMA = f"{LINE_COLUMNS}, reason string, bad_field string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``json_line`` from text files or a ``.parquet`` landing table.

    A landing table also provides each line's ``line_no`` and ``landed_at``.
    """
    if is_text_source(path):
        return spark.read.text(path, recursiveFileLookup=True).toDF("json_line")
    return read_table(spark, path, "game_lines")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding ``line_no`` and ``landed_at`` for text files.

    Lines are numbered from 1 across all part files in name order, regardless of how Spark splits
    them. ``landed_at`` is the file modification time. The single-partition window processes only
    one row per input split.
    """
    if not is_text_source(path):
        return read_lines(spark, path)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("json_line"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )
    lines = materialize(lines)
    splits = lines.groupBy("split").agg(
        count("*").alias("lines"), F.max("row").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("split")) - col("last")
    # Materialize the offsets so all consumers reuse them and Spark can broadcast them if small.
    numbered = lines.join(
        materialize(splits.select("split", offset.alias("shift"))), "split"
    )
    return numbered.select(
        expr("row + shift").alias("line_no"), "json_line", "landed_at"
    )


def decode_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines permissively, skipping blank lines and setting unparseable values to null."""
    non_blank = _with_raw_fields(lines.filter(~is_blank(col("json_line"))), schema)
    parsed = with_pushdown_barrier(
        non_blank, record=records.typed_record(col("raw"), schema)
    )
    return parsed.select(*lines.drop("json_line").columns, "record.*")


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines strictly, returning every line with its fields, ``reason`` and ``bad_field``.

    ``reason`` is null for a valid record. Otherwise it is ``blank``, ``malformed`` (not a single
    complete JSON object) or ``field``, in which case ``bad_field`` names the first invalid field.
    Only invalid lines keep their ``json_line``, so the result is no larger than the input.
    """
    raw = col("raw")
    parsed = with_pushdown_barrier(
        _with_raw_fields(lines, schema),
        is_object=raw.isNotNull(),
        record=records.typed_record(raw, schema),
        bad_field=when(raw.isNotNull(), records.first_invalid_field(raw, schema)),
    )
    parse_error = when(is_blank(col("json_line")), "blank").otherwise("malformed")
    reason = when(~col("is_object"), parse_error).when(
        col("bad_field").isNotNull(), "field"
    )
    validated = parsed.select(
        *lines.columns, "record.*", reason.alias("reason"), "bad_field"
    )
    return validated.withColumn(
        "json_line", when(col("reason").isNotNull(), col("json_line"))
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of `validate_lines`."""
    return validated.filter(col("reason").isNull()).drop(
        "json_line", "reason", "bad_field"
    )


def filter_rejected(validated: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines rejected by `validate_lines`, with their raw text and rejection reason."""
    return validated.filter(col("reason").isNotNull()).drop(*schema.fieldNames())


def decode_valid_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines and return only the valid records."""
    return filter_accepted(validate_lines(lines, schema))


def compute_delivery_fingerprint(lines: DataFrame) -> str:
    """Compute a content-based fingerprint used to detect duplicate deliveries."""
    checksum = F.sum(xxhash64("line_no", "json_line").cast("decimal(38, 0)"))
    line_count, hash_sum = lines.agg(count("*"), checksum).first()
    return f"delivery-{line_count}-{int(hash_sum or 0) % 2**64:016x}"


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read a game file, tolerating malformed lines."""
    return decode_lines(read_lines(spark, path), GAME_SCHEMA)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile file, tolerating malformed lines."""
    return decode_lines(read_lines(spark, path), PROFILE_SCHEMA)


def write_records(rows: DataFrame, schema: StructType, path: str, mode: str) -> int:
    """Write rows as UTF-8 JSON Lines in the given save mode and return the row count."""
    observation = Observation()
    lines = rows.select(records.json_line(schema))
    create_writer(
        lines.observe(observation, count("*").alias("lines")), path, mode
    ).save(format="text")
    return observation.get["lines"]


def _with_raw_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.withColumn(
        "raw", records.raw_fields(records.parse_strict_json(col("json_line")), schema)
    )
