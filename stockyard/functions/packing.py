"""SQL expressions that serialize scalar values to bytes and back, for a lossless round trip through Python."""

from __future__ import annotations

from pyspark.sql.types import StructField, TimestampType


def packed(field: StructField) -> str:
    value_sql = (
        f"unix_micros(`{field.name}`)"
        if isinstance(field.dataType, TimestampType)
        else f"`{field.name}`"
    )
    return f"binary(string({value_sql}))"


def unpack_field_sql(field: StructField, bytes_sql: str) -> str:
    """Return SQL that deserializes the field's value from the binary expression `bytes_sql`."""
    if isinstance(field.dataType, TimestampType):
        return f"timestamp_micros(bigint(string({bytes_sql})))"
    return f"CAST(string({bytes_sql}) AS {field.dataType.simpleString()})"
