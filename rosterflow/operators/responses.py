"""Flattening of API responses into user profiles. All operators support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    get,
    isnull,
    lit,
    replace,
    when,
)

from rosterflow.functions.address import format_address
from rosterflow.operators.documents import extract_json_path, with_parsed_json
from rosterflow.operators.rows import evaluate_once
from rosterflow.schemas import build_profile_type

# Source JSON paths for each user field. Every path is required in a profile.
FIELD_PATHS = {
    "first_name": ("name.first",),
    "last_name": ("name.last",),
    "gender": ("gender",),
    "address": (
        "location.street.number",
        "location.street.name",
        "location.city",
        "location.state",
        "location.country",
    ),
    "post_code": ("location.postcode",),
    "email": ("email",),
    "username": ("login.username",),
    "dob": ("dob.date",),
    "registered_date": ("registered.date",),
    "phone": ("phone",),
    "picture": ("picture.medium",),
}
REQUIRED_PATHS = tuple(path for paths in FIELD_PATHS.values() for path in paths)

REJECT_REASONS = ("transport", "http_error", "bad_json", "no_result", "missing_path")

# Variant type checks. Cast first, as ``schema_of_variant`` would fully traverse a deeply nested value.
_IS_STRING = "try_cast({0} AS binary) IS NOT NULL"
_IS_WHOLE_NUMBER = (
    "try_cast({0} AS bigint) IS NOT NULL AND schema_of_variant({0}) = 'BIGINT'"
)
_IS_ORDINARY = f"({_IS_STRING} OR is_variant_null({{0}}) OR {_IS_WHOLE_NUMBER})"


def request_failed() -> Column:
    """Return true if a request received no response or an HTTP error status."""
    return expr("status IS NULL OR status >= 400")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` once and check that it contains a valid profile.

    Adds ``document`` (the parsed body), ``profile`` (its first result; later ones are ignored),
    ``reason`` (the first of :data:`REJECT_REASONS` that applies, null if accepted) and, for
    ``missing_path``, the comma-separated ``missing_paths``. The leaf fields of ``profile`` are variants,
    which distinguishes a JSON null (accepted) from a missing key (rejected).
    """
    parsed = with_parsed_json(
        responses, "document", when(~request_failed(), col("body"))
    )
    path_checks = ", ".join(
        f"IF(profile.{path} IS NULL, '{path}', NULL)" for path in REQUIRED_PATHS
    )
    missing_paths = expr(f"concat_ws(',', {path_checks})")
    reason = (
        when(isnull("status"), "transport")
        .when(request_failed(), "http_error")
        .when(isnull("document"), "bad_json")
        .when(missing_paths == "", None)
        .when(isnull(first_result()), "no_result")
        .otherwise("missing_path")
    )
    return (
        parsed.transform(
            evaluate_once, "profile", first_result(build_profile_type("variant"))
        )
        .transform(evaluate_once, "reason", reason)
        .withColumn(
            "missing_paths", when(col("reason") == "missing_path", missing_paths)
        )
    )


def first_result(as_type: str = "variant") -> Column:
    """The first element of ``results`` in the ``document`` of a judged response."""
    return extract_json_path("document", ".results[0]", as_type)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return accepted responses with ``body`` replaced by the 11 user fields as string columns."""
    return _with_user_fields(_parse_accepted_responses(responses)).selectExpr(
        *responses.drop("body").columns, *FIELD_PATHS
    )


def build_profile_messages(responses: DataFrame) -> DataFrame:
    """Build one unkeyed message per accepted response, with ``sequence`` (its request id) and ``msg_value``.

    The value is a JSON object of the 11 user fields. Leaf values keep the JSON type returned by the
    API, so a numeric post code stays a number.
    """
    # Compact JSON contains no newlines, so a newline is a safe delimiter for merging the single-field objects.
    field_objects = concat_ws("\n", *map(_json_object, FIELD_PATHS))
    return _with_user_fields(_parse_accepted_responses(responses)).select(
        col("request_id").alias("sequence"),
        replace(field_objects, lit("}\n{"), lit(",")).cast("binary").alias("msg_value"),
    )


def flatten_typed(records: DataFrame) -> DataFrame:
    """Replace a typed ``results`` array by the user fields of its first element.

    Typed data cannot tell a missing leaf from a null one, so a record is dropped only if it has no
    first element or one of the structs above a leaf is null.
    """
    parents = dict.fromkeys(
        path.rpartition(".")[0] for path in REQUIRED_PATHS if "." in path
    )
    valid_records = records.withColumn("typed", get("results", 0)).filter(
        " AND ".join(f"typed.{parent} IS NOT NULL" for parent in parents)
    )
    return _with_user_fields(valid_records).selectExpr(
        *records.drop("results").columns, *FIELD_PATHS
    )


def _parse_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return accepted responses with the profile added as ``typed``, a struct with string leaf fields.

    Strings, nulls and integers are read from the parsed document. The body is reparsed only if a leaf has
    another type, since a variant sorts object keys and turns ``1.0`` into ``1``.
    """
    schema = build_profile_type("string")
    is_lossless = expr(
        " AND ".join(_IS_ORDINARY.format(f"profile.{path}") for path in REQUIRED_PATHS)
    )
    reparsed = from_json(
        get(from_json("body", "results array<string>")["results"], 0), schema
    )
    accepted = validate_responses(responses).filter("reason IS NULL")
    return evaluate_once(
        accepted, "typed", when(is_lossless, first_result(schema)).otherwise(reparsed)
    )


def _with_user_fields(profiles: DataFrame) -> DataFrame:
    address = format_address(
        *(expr(f"typed.{path}") for path in FIELD_PATHS["address"])
    )
    field_exprs = [
        f"typed.{paths[0]} AS {field}"
        for field, paths in FIELD_PATHS.items()
        if field != "address"
    ]
    return profiles.selectExpr("*", *field_exprs).withColumn("address", address)


def _json_object(field: str) -> Column:
    """Encode a field as ``{"<field>":<value>}``. Values other than strings and nulls are already JSON text."""
    as_string = f"to_json(struct({field}), map('ignoreNullFields', 'false'))"
    if field == "address":
        return expr(as_string)
    (path,) = FIELD_PATHS[field]
    is_string = _IS_STRING.format(f"profile.{path}")
    # A number that overflows a double is parsed as Infinity, which is not valid JSON.
    as_json = f"CASE {field} WHEN 'Infinity' THEN '1e999' WHEN '-Infinity' THEN '-1e999' ELSE {field} END"
    return expr(
        f"""IF({is_string} OR {field} IS NULL, {as_string}, concat('{{"{field}":', {as_json}, '}}'))"""
    )
