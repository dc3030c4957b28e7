"""Change tracking for user upserts: change feed, version history and values overwritten with null."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rosterflow.functions.json_values import fingerprint
from rosterflow.operators.messages import account_updates
from rosterflow.operators.rows import latest_per_key
from rosterflow.operators.windows import offset_block, with_previous_row
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS, USER_FIELDS
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.storage import make_scratch_path, save


def find_pending_changes(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return accounts whose latest message would insert or change a row in ``users``, with the changed fields."""
    latest_updates = latest_per_key(
        account_updates(messages).drop("msg_ts"), ["id"], LOG_ORDER
    )
    stored_users = users.select("id", struct(*USER_FIELDS).alias("stored"))
    changed_fields_sql = ", ".join(
        f"IF({field} <=> stored.{field}, NULL, '{field}')" for field in USER_FIELDS
    )
    return (
        latest_updates.join(stored_users, "id", "left")
        .selectExpr(
            "id",
            "IF(stored IS NULL, 'insert', 'update') AS change_type",
            f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
            *POSITION_COLUMNS,
        )
        .filter("change_type = 'insert' OR changed_fields != ''")
    )


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and updates that the retained log would apply to the stored users.

    No-op updates are omitted because downstream systems do not need them. Returns one row per account that
    is new or whose latest message differs from its stored row, with the names of the ``changed_fields`` and
    that message's partition and offset. Messages without a valid id are excluded.
    """
    return find_pending_changes(
        read_table(spark, data_dir, "stored_users"), read_messages(spark, data_dir)
    )


def build_user_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account, with validity intervals and versions numbered in log order.

    Consecutive identical messages collapse into one version. Full rows are shuffled once, by account and
    offset block, so a high-volume account is spread across tasks. Cross-block state comes from one small
    summary row per block.
    """
    block_window = Window.partitionBy("id", "block").orderBy(*LOG_ORDER)
    values = struct(*USER_FIELDS)
    version_starts = (
        account_updates(messages)
        .withColumn("block", offset_block())
        .withColumn("repeats", values.eqNullSafe(lag(values).over(block_window)))
        .filter("NOT repeats")
        .withColumns(
            {
                "no": row_number().over(block_window),
                "next_ts": lead("msg_ts").over(block_window),
            }
        )
    )
    return (
        version_starts.join(_compute_block_boundaries(version_starts), ["id", "block"])
        .filter("no > continued")
        .selectExpr(
            "id",
            "versions_before + no - continued AS version_no",
            *USER_FIELDS,
            *POSITION_COLUMNS,
            "msg_ts AS valid_from",
            "coalesce(next_ts, next_block_ts) AS valid_to",
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def _compute_block_boundaries(version_starts: DataFrame) -> DataFrame:
    """Return, per block, the number of earlier versions and the start time of the first version after it.

    ``continued`` is 1 if the block's first values equal the previous block's last values, otherwise 0.
    """
    with_digests = version_starts.withColumn(
        "digest", when(expr("no = 1 OR next_ts IS NULL"), fingerprint(*USER_FIELDS))
    )
    block_summaries = with_digests.groupBy("id", "block").agg(
        count("*").alias("starts"),
        expr("max(IF(no = 1, digest, NULL)) AS opens_with"),
        expr("max(IF(next_ts IS NULL, digest, NULL)) AS ends_with"),
        expr("max(IF(no = 1, msg_ts, NULL)) AS first_ts"),
        expr("max(IF(no = 2, msg_ts, NULL)) AS second_ts"),
    )
    account_window = Window.partitionBy("id").orderBy("block")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("block"))
    is_continuation = (
        col("opens_with").eqNullSafe(lag("ends_with").over(account_window)).cast("int")
    )
    return block_summaries.withColumn("continued", is_continuation).select(
        "id",
        "block",
        "continued",
        coalesce(
            F.sum(expr("starts - continued")).over(preceding_window), lit(0)
        ).alias("versions_before"),
        last(expr("IF(continued = 1, second_ts, first_ts)"), True)
        .over(following_window)
        .alias("next_block_ts"),
    )


def user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of every account to a history table.

    An upsert keeps only the latest version. Here each message that differs from the account's previous one
    starts a version, valid from its timestamp (``valid_from``) until the next version's (``valid_to``).
    Versions follow log order, even when clock skew puts producer timestamps out of order.
    """
    return save(
        build_user_history(read_messages(spark, data_dir)),
        output or make_scratch_path(spark, "user-history"),
    )


def find_erased_values(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Find previously populated fields that end up null, with the last value and the message that erased it.

    Only the few messages that change a field to or from null matter. A value is lost if its field's
    latest such transition was to null.
    """
    user_versions = (
        account_updates(messages)
        .drop("msg_ts")
        .unionByName(users, allowMissingColumns=True)
    )
    null_transitions = {
        field: f"isnull({field}) != isnull(previous.{field})" for field in USER_FIELDS
    }
    stack_args = ", ".join(
        f"'{field}', {condition}, previous.{field}"
        for field, condition in null_transitions.items()
    )
    return (
        with_previous_row(
            user_versions,
            ["id"],
            USER_FIELDS,
            expr(" OR ".join(null_transitions.values())),
        )
        .selectExpr(
            "id",
            *POSITION_COLUMNS,
            f"stack({len(null_transitions)}, {stack_args}) AS (field_name, toggled, lost_value)",
        )
        .filter("toggled")
        .transform(latest_per_key, ["id", "field_name"], LOG_ORDER)
        .filter("lost_value IS NOT NULL")
        .select("id", "field_name", "lost_value", *POSITION_COLUMNS)
    )


def erased_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that full-row upserts overwrote with null, so they can be restored.

    A producer that omits a field sets it to null. Returns one row per account and field that was once
    populated and ends up null: the ``lost_value`` and the partition and offset of the message that erased it.
    """
    return find_erased_values(
        read_table(spark, data_dir, "stored_users"), read_messages(spark, data_dir)
    )
