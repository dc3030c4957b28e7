"""Batch merges of the retained log into the user table.

A stored user is treated as a version without a position, which sorts before every message. Each
merge shuffles a row at most once, by id, and hot keys are partially aggregated before the shuffle.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.functions.dates import as_utc
from rosterflow.operators.messages import (
    extract_account_events,
    account_updates,
    assign_ids,
    parse_messages,
    user_ref,
)
from rosterflow.operators.rows import non_null_value_by, latest_per_key
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS, USER_COLUMNS, USER_FIELDS
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.storage import make_scratch_path, save

RESTORE_TIMESTAMP = datetime(2024, 1, 15, tzinfo=UTC)


def merge_messages(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert all messages into ``users`` as the consumer would, and add each row's ``outcome``."""
    fields_struct = f"struct({', '.join(USER_FIELDS)})"
    incoming = latest_per_key(assign_ids(parse_messages(messages)), ["id"], LOG_ORDER)
    outcome = "CASE WHEN sent IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'overwritten' END"
    return (
        incoming.selectExpr(
            "id", "id_generated", *POSITION_COLUMNS, f"{fields_struct} AS sent"
        )
        .join(users.selectExpr("id", f"{fields_struct} AS stored"), "id", "full")
        .selectExpr("*", "coalesce(sent, stored) AS merged", f"{outcome} AS outcome")
        .select(user_ref(), "id", "merged.*", "outcome")
    )


def upsert_stored_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a new table by merging the entire retained log into the stored users.

    Produces the same rows and ids as the consumer, in batch mode. Returns every user, with the
    ``outcome`` relative to the stored table: ``kept``, ``overwritten`` or ``inserted``.
    """
    merged = merge_messages(
        read_table(spark, data_dir, "stored_users"), read_messages(spark, data_dir)
    )
    return save(merged, output or make_scratch_path(spark, "merged-users"))


def get_users_as_of(
    users: DataFrame, messages: DataFrame, moment: datetime
) -> DataFrame:
    """Apply the account updates timestamped before ``moment``, keeping the position of each user's last one."""
    updates = account_updates(messages.filter(col("msg_ts") < as_utc(moment))).drop(
        "msg_ts"
    )
    return latest_per_key(
        updates.unionByName(users, allowMissingColumns=True), ["id"], LOG_ORDER
    )


def restore_users_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    moment: datetime = RESTORE_TIMESTAMP,
) -> DataFrame:
    """Restore the users as of ``moment`` to a new table, for example to before a faulty producer started.

    Each account uses its last message in log order among those with an earlier timestamp. That message's
    position is also returned, and is null for an unchanged user. Sign-ups without an id are excluded.
    """
    restored = get_users_as_of(
        read_table(spark, data_dir, "stored_users"),
        read_messages(spark, data_dir),
        moment,
    )
    return save(restored, output or make_scratch_path(spark, "restored-users"))


def patch_users(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's last non-null value per field, so partial updates preserve existing values."""
    versions = account_updates(messages).unionByName(users, allowMissingColumns=True)
    return versions.groupBy("id").agg(
        *(non_null_value_by("max", field, LOG_ORDER) for field in USER_FIELDS)
    )


def patch_merge_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new table with the log merged into the stored users field by field.

    Use it for producers that send partial updates: a missing or null field keeps its value, whereas the
    consumer would set it to null. An empty string does overwrite. Messages without a valid id are excluded.
    """
    patched = patch_users(
        read_table(spark, data_dir, "stored_users"), read_messages(spark, data_dir)
    )
    return save(patched, output or make_scratch_path(spark, "patched-users"))


def merge_with_deletes(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply all account events to ``users``; a tombstone (null value) deletes the account with that key."""
    versions = extract_account_events(messages).unionByName(
        users, allowMissingColumns=True
    )
    return (
        latest_per_key(versions, ["id"], LOG_ORDER)
        .filter("deleted IS NOT TRUE")
        .select(*USER_COLUMNS)
    )


def apply_deletes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new table with account deletions applied; its files contain no data for deleted users.

    A tombstone (a null value keyed by account id) deletes the account, and a later update recreates it.
    Returns the remaining users. Messages that do not identify an account are excluded.
    """
    remaining = merge_with_deletes(
        read_table(spark, data_dir, "stored_users"), read_messages(spark, data_dir)
    )
    return save(remaining, output or make_scratch_path(spark, "remaining-users"))
