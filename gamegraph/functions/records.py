"""Strictly typed decoding of JSON records against a declared schema.

``from_json`` coerces numbers to strings, accepts trailing content and cannot distinguish a missing
field from a type mismatch. These expressions use Spark's VARIANT type instead, which preserves
each value's JSON type. Parse the text with `parse_strict_json`, extract its `raw_fields`, and then
pass those to `typed_record` and `first_invalid_field`.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    timestamp_seconds,
    to_json,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Randomly generated on each run so that input data cannot spoof it.
_END_SENTINEL = secrets.token_hex(12)
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

# Expected VARIANT type for each Spark field type. Timestamps are encoded as epoch seconds.
_JSON_TYPES = {
    StringType(): "STRING",
    LongType(): "BIGINT",
    BooleanType(): "BOOLEAN",
    TimestampType(): "BIGINT",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as a VARIANT; null unless it is exactly one complete JSON value."""
    # The parser stops after the first value. Wrapping it in an array forces a read to the sentinel.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_valid = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    # Avoid wrapping the value in `when`: Spark only reuses the parse across unconditional uses.
    return get(array(try_variant_get(wrapped, "$[0]", "variant")), when(is_valid, 0))


def raw_type(data_type: DataType) -> str:
    """Return the DDL for a type with every non-struct field replaced by VARIANT."""
    if not isinstance(data_type, StructType):
        return "variant"
    fields = ", ".join(
        f"`{field.name}`: {raw_type(field.dataType)}" for field in data_type
    )
    return f"struct<{fields}>"


def raw_fields(value: Column, schema: StructType) -> Column:
    """Extract the schema's fields from a parsed value as VARIANTs; null if it is not an object."""
    return try_variant_get(value, "$", raw_type(schema))


def matches_type(raw: Column, data_type: DataType) -> Column:
    """Check that a raw value is present and has the given type. Never returns null."""
    if isinstance(data_type, StructType):
        return raw.isNotNull()
    return schema_of_variant(raw).eqNullSafe(_JSON_TYPES[data_type])


def typed_record(raw: Column, schema: StructType) -> Column:
    """Cast raw fields to a typed struct, with null for missing fields and type mismatches."""
    return struct(
        *[_cast_or_null(raw[f.name], f.dataType).alias(f.name) for f in schema]
    )


def first_invalid_field(raw: Column, schema: StructType, prefix: str = "") -> Column:
    """Return the dotted path of the first field that is wrongly typed, or required but missing."""
    error_paths = []
    for field in schema:
        value, path = raw[field.name], prefix + field.name
        is_valid = matches_type(value, field.dataType)
        if field.nullable:
            is_valid |= value.isNull() | is_variant_null(value)
        error_paths.append(when(~is_valid, path))
        if isinstance(field.dataType, StructType):
            error_paths.append(first_invalid_field(value, field.dataType, f"{path}."))
    return coalesce(*error_paths)


def is_complete(schema: StructType, prefix: str = "") -> Column:
    """Check that a row has a non-null value in every field that the schema requires."""
    condition = lit(True)
    for field in schema:
        if isinstance(field.dataType, StructType):
            condition &= is_complete(field.dataType, f"{prefix}{field.name}.")
        elif not field.nullable:
            condition &= col(prefix + field.name).isNotNull()
    return condition


def json_line(schema: StructType) -> Column:
    """Serialise a row as one JSON line, with timestamps as epoch seconds and nulls omitted."""
    fields = [
        (
            unix_seconds(f.name).alias(f.name)
            if f.dataType == TimestampType()
            else col(f.name)
        )
        for f in schema
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def _cast_or_null(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return when(raw.isNotNull(), typed_record(raw, data_type))
    if data_type == TimestampType():
        seconds = _cast_or_null(raw, LongType())
        in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
        return when(in_range, timestamp_seconds(seconds))
    return when(matches_type(raw, data_type), raw.cast(data_type))
