"""Intermediate output of each producer and consumer stage, for tracing a record through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length, to_json

from rosterflow.functions.json_values import decode_text
from rosterflow.operators.messages import (
    account_updates,
    assign_ids,
    parse_ids,
    parse_messages,
)
from rosterflow.operators.responses import (
    first_result,
    flatten_responses,
    validate_responses,
    build_profile_messages,
)
from rosterflow.operators.rows import (
    conform_to_schema,
    latest_per_key,
    with_reject_reason,
)
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS, USER_FIELDS, USER_SCHEMA
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.streaming.quarantine import default_rules


def read_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received responses that have a status below 400 and a JSON body."""
    return (
        _read_validated_responses(spark, data_dir)
        .filter("document IS NOT NULL")
        .select("request_id", "status", "body")
        .distinct()
    )


def extract_first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first element of each successful response's ``results``, as JSON with sorted keys."""
    with_result = _read_validated_responses(spark, data_dir).filter(
        "reason IS NULL OR reason = 'missing_path'"
    )
    return with_result.select(
        "request_id", to_json(first_result()).alias("profile")
    ).distinct()


def check_required_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``complete`` flag and the missing required paths for each response that has a result."""
    with_result = _read_validated_responses(spark, data_dir).filter(
        "reason IS NULL OR reason = 'missing_path'"
    )
    return with_result.selectExpr(
        "request_id", "reason IS NULL AS complete", "missing_paths"
    ).distinct()


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into the 11 user fields."""
    return (
        flatten_responses(read_table(spark, data_dir, "api_responses"))
        .select("request_id", *USER_FIELDS)
        .distinct()
    )


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload the producer would send for each valid response, with its size in bytes."""
    return (
        build_profile_messages(read_table(spark, data_dir, "api_responses"))
        .distinct()
        .select(
            col("sequence").alias("request_id"),
            decode_text(col("msg_value")).alias("payload"),
            octet_length("msg_value").alias("value_bytes"),
        )
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value as text."""
    return read_messages(spark, data_dir).select(
        *POSITION_COLUMNS,
        decode_text(col("msg_key")).alias("key_text"),
        decode_text(col("msg_value")).alias("payload"),
    )


def validate_supplied_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw id with its canonical form (null if invalid) and its message count."""
    grouped_by_id = _read_messages_with_ids(spark, data_dir).groupBy(
        "raw_id", col("supplied_id").alias("canonical_id")
    )
    return grouped_by_id.agg(count("*").alias("messages")).filter("raw_id IS NOT NULL")


def get_assigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id under which the consumer stores each message."""
    return _read_messages_with_ids(spark, data_dir).select(
        *POSITION_COLUMNS, "id", "id_generated"
    )


def checked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position and the quarantine rule it violates as ``reason`` (null if valid)."""
    parsed = parse_messages(read_messages(spark, data_dir), ["email"])
    return with_reject_reason(parsed, default_rules()).select(
        *POSITION_COLUMNS, "reason"
    )


def last_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each account, which is the one the upsert keeps."""
    return latest_per_key(
        account_updates(read_messages(spark, data_dir)), ["id"], LOG_ORDER
    )


def conform_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy export to the user table's schema: column names, order and types."""
    return conform_to_schema(
        read_table(spark, data_dir, "legacy_users"), f"export_id bigint, {USER_SCHEMA}"
    ).distinct()


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_responses(read_table(spark, data_dir, "api_responses"))


def _read_messages_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_ids(parse_ids(read_messages(spark, data_dir)))
