"""Small helpers around Spark's JSON and variant functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    make_valid_utf8,
    map_from_arrays,
    schema_of_variant,
    substring,
    to_json,
    when,
)

# Maps Spark types to JSON scalar types. The first three letters of each key are unique.
_SCALAR_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def encode_json(record: Column) -> Column:
    """Serialise a struct as UTF-8 JSON, preserving field order and null fields."""
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def fingerprint(*columns: str) -> Column:
    """Compute a null-safe 32-byte hash of string ``columns`` to shuffle in place of their exact values."""
    length_prefixed_sql = ", ".join(
        f"coalesce(octet_length(`{name}`), -1), `{name}`" for name in columns
    )
    return expr(f"unhex(sha2(concat_ws(':', {length_prefixed_sql}), 256))")


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def json_type(variant: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``, or SQL null if missing.

    Objects and arrays are detected by casting. ``schema_of_variant`` would traverse them recursively, and a
    few hundred levels of nesting in one message would overflow the stack and crash the executor.
    """
    scalar_type_map = map_from_arrays(
        lit([name[:3] for name in _SCALAR_TYPES]), lit(list(_SCALAR_TYPES.values()))
    )
    return (
        when(variant.try_cast("map<string, variant>").isNotNull(), "object")
        .when(variant.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(scalar_type_map[substring(schema_of_variant(variant), 1, 3)])
    )
