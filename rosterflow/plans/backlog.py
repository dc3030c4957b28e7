"""Batch jobs that apply the consumer's unread backlog and the messages it skipped."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from rosterflow.operators.messages import (
    DEFAULT_ID_SALT,
    account_updates,
    assign_ids,
    id_from_origin,
    parse_messages,
)
from rosterflow.operators.rows import latest_per_key
from rosterflow.plans.consumption import find_consumption_anomalies
from rosterflow.plans.ingesting import copy_stored_users
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS, USER_COLUMNS, VERSION_ORDER
from rosterflow.sources.batches import COMPACTION_THRESHOLD, KeyedTable
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.sources.user_tables import (
    VERSION_COLUMNS,
    UserTable,
    register_log,
    flag_stored,
)
from rosterflow.storage import make_scratch_path, materialize

# The pushed-down filter has one predicate per bucket of partitions.
_NUM_OFFSET_BUCKETS = 64
_REPORT_COLUMNS = (*POSITION_COLUMNS, "supplied_id", *USER_COLUMNS, "was_stored")


def open_offsets_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table where :func:`catch_up` stores the first unread offset of each partition."""
    schema = "msg_partition int, next_offset bigint"
    return KeyedTable(
        spark, path, schema, ["msg_partition"], ["next_offset"], COMPACTION_THRESHOLD
    )


def filter_unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ``next_offset``, or the whole partition if it has none.

    Partitions with similar offsets are bucketed, and the scan skips everything below a bucket's minimum
    offset, which bounds the number of pushed-down predicates. ``offsets`` must have one row per partition.
    """
    sorted_offsets = sorted(offsets.select("next_offset", "msg_partition").collect())
    skip_predicates = [
        f"msg_partition IN ({', '.join(str(row.msg_partition) for row in bucket)}) AND msg_offset < {bucket[0][0]}L"
        for bucket in batched(
            sorted_offsets, math.ceil(len(sorted_offsets) / _NUM_OFFSET_BUCKETS) or 1
        )
    ]
    return (
        messages.filter(f"NOT ({' OR '.join(skip_predicates) or 'false'})")
        .join(broadcast(offsets), "msg_partition", "left")
        .filter("next_offset IS NULL OR msg_offset >= next_offset")
        .select(*messages.columns)
    )


def catch_up(
    user_table: UserTable,
    messages: DataFrame,
    offsets_table: KeyedTable,
    id_salt: str = DEFAULT_ID_SALT,
) -> DataFrame:
    """Upsert the unread messages, then save the new offsets. Returns the rows written.

    The topic is read once, so the saved offsets correspond exactly to the messages that were applied.
    """
    backlog = materialize(filter_unread_messages(messages, offsets_table.read()))
    next_offsets = backlog.groupBy("msg_partition").agg(
        expr("max(msg_offset) + 1 AS next_offset")
    )
    upserts = materialize(
        flag_stored(_get_latest_user_versions(user_table, backlog, id_salt), user_table)
    )
    if not backlog.isEmpty():
        user_table.upsert(upserts)
        offsets_table.write(next_offsets)
    return upserts.select(*_REPORT_COLUMNS)


def catch_up_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply only the consumer's uncommitted backlog to a copy of the stored users.

    After downtime this is far cheaper than a backfill, because each partition is read from the highest
    committed offset in the progress log. Returns the upserted users, each with its message's partition and
    offset and whether the id already existed in the table.
    """
    output = output or make_scratch_path(spark, "catch-up")
    offsets_table = open_offsets_table(spark, f"{output}/positions")
    committed_batches = read_table(spark, data_dir, "consumer_batches").filter(
        "committed_at IS NOT NULL"
    )
    offsets_table.write(
        committed_batches.groupBy("msg_partition").agg(
            F.max("until_offset").alias("next_offset")
        )
    )
    return catch_up(
        copy_stored_users(spark, data_dir, output),
        read_messages(spark, data_dir),
        offsets_table,
    )


def recover_skipped(
    user_table: UserTable,
    messages: DataFrame,
    progress: DataFrame,
    id_salt: str = DEFAULT_ID_SALT,
) -> DataFrame:
    """Upsert the messages that the consumer advanced past without committing. Returns the rows written.

    A skipped update is excluded if its account has a later message, so stale values cannot overwrite
    newer ones in a last-write-wins database.
    """
    skipped_offsets = materialize(
        find_consumption_anomalies(messages, progress)
        .filter("verdict = 'skipped'")
        .select(*POSITION_COLUMNS)
    )
    users = _get_latest_user_versions(
        user_table,
        messages.join(skipped_offsets, list(POSITION_COLUMNS), "left_semi"),
        id_salt,
    )
    log_position = f"struct({', '.join(LOG_ORDER)})"
    latest_updates = latest_per_key(
        account_updates(messages, []), ["id"], LOG_ORDER
    ).selectExpr("id", f"{log_position} AS last")
    current_versions = (
        users.join(latest_updates, "id", "left")
        .filter(f"last IS NULL OR last <= {log_position}")
        .drop("last")
    )
    upserts = materialize(flag_stored(current_versions, user_table))
    user_table.upsert(upserts)
    return upserts.select(*_REPORT_COLUMNS)


def recover_skipped_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the messages that the consumer skipped to a copy of the stored users.

    These messages precede a committed offset, so neither a restart nor a catch-up would read them. Returns
    the upserted users, with the same schema as :func:`catch_up_backlog`.
    """
    user_table = copy_stored_users(
        spark, data_dir, output or make_scratch_path(spark, "recovered-users")
    )
    return recover_skipped(
        user_table,
        read_messages(spark, data_dir),
        read_table(spark, data_dir, "consumer_batches"),
    )


def _get_latest_user_versions(
    user_table: UserTable, messages: DataFrame, id_salt: str
) -> DataFrame:
    add_log_positions = register_log(user_table, messages, id_salt)
    users = add_log_positions(
        assign_ids(parse_messages(messages), id_from_origin(messages, id_salt))
    )
    return latest_per_key(users.select(*VERSION_COLUMNS), ["id"], VERSION_ORDER)
