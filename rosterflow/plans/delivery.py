"""Topic delivery checks: volumes, offset gaps, lost sends, retry duplicates and misrouted messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, max_by, when

from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from rosterflow.operators.messages import account_updates, parse_ids, supplied_id
from rosterflow.operators.windows import with_previous_row
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS
from rosterflow.sources.tables import read_messages, read_table

RETRY_SECONDS = 10
ACK_SECONDS = 10

_VALUE_BYTES = "coalesce(octet_length(msg_value), 0)"


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Compute each partition's counts, offset range, time range, bytes and share of its topic's messages."""
    return (
        messages.groupBy("topic", "msg_partition")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            expr("max(msg_offset) - min(msg_offset) - count(*) + 1").alias(
                "missing_offsets"
            ),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            count("msg_key").alias("keyed"),
            F.sum(expr(_VALUE_BYTES)).alias("value_bytes"),
        )
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
        )
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message statistics for each partition of each topic.

    Spark's Kafka sink returns no delivery receipts, so use this report to verify delivery and check for
    partition skew. Returns one row per partition, with its counts, offset and time ranges, bytes and
    ``share`` of the topic's messages.
    """
    return summarize_partitions(read_table(spark, data_dir, "topic_messages"))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the adjacent messages."""
    follows_gap = expr("msg_offset - 1 > previous.msg_offset")
    return with_previous_row(
        messages, ["topic", "msg_partition"], ["msg_offset", "msg_ts"], follows_gap
    ).selectExpr(
        "topic",
        "msg_partition",
        "previous.msg_offset + 1 AS gap_from",
        "msg_offset - 1 AS gap_to",
        "msg_offset - 1 - previous.msg_offset AS missing",
        "previous.msg_ts AS before_ts",
        "msg_ts AS after_ts",
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition of the retained log.

    A gap can indicate message loss. Returns one row per range of missing offsets, with the timestamps of
    the messages before and after it to show when it occurred.
    """
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def find_delivery_failures(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Find sends that ``failed``, were ``lost``, or were stored with a different size (``size_differs``)."""
    stored_sizes = messages.selectExpr(
        "topic", *POSITION_COLUMNS, f"{_VALUE_BYTES} AS stored_bytes"
    )
    columns = [
        "send_id",
        "producer",
        "topic",
        *POSITION_COLUMNS,
        "value_bytes",
        "stored_bytes",
        "problem",
    ]
    is_acked = expr("msg_partition IS NOT NULL AND msg_offset IS NOT NULL")
    problem = when(isnull("stored_bytes"), "lost").when(
        expr("value_bytes != stored_bytes"), "size_differs"
    )
    # Failed sends bypass the join: their null join keys would all go to one task and cause skew.
    failed_sends = receipts.filter(~is_acked).withColumn("problem", lit("failed"))
    reconciled = (
        receipts.filter(is_acked)
        .join(stored_sizes, ["topic", *POSITION_COLUMNS], "left")
        .withColumn("problem", problem)
    )
    problems = reconciled.filter("problem IS NOT NULL").unionByName(
        failed_sends, allowMissingColumns=True
    )
    return problems.select(*columns).distinct()


def reconcile_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer receipts against the topic to verify that no send was lost.

    Returns one row per send with a ``problem``: ``failed`` if the broker reported no position, ``lost``
    if there is no message at that position, and ``size_differs`` if the stored value's size does not match.
    """
    return find_delivery_failures(
        read_table(spark, data_dir, "send_receipts"),
        read_table(spark, data_dir, "topic_messages"),
    )


def aggregate_daily_sends(
    receipts: DataFrame, ack_seconds: float = ACK_SECONDS
) -> DataFrame:
    """Aggregate sends, failures, the most common error and acknowledgement latency by producer and day.

    A send failed if the broker reported no position. An acknowledgement is slow if it came more than
    ``ack_seconds`` after the send, by which time a producer has usually timed out and retried.
    """
    is_failed = expr("msg_partition IS NULL OR msg_offset IS NULL")
    sends = receipts.select(
        "send_id",
        "producer",
        utc_day("sent_at").alias("send_day"),
        is_failed.alias("failed"),
        when(is_failed, col("error_text")).alias("error"),
        when(~is_failed, micros_between("sent_at", "acked_at")).alias("wait"),
    ).distinct()
    stats_by_error = sends.groupBy("producer", "send_day", "error").agg(
        count("*").alias("sends"),
        count_if("failed").alias("failures"),
        count_if(col("wait") > int(ack_seconds * MICROS_PER_SECOND)).alias("slow_acks"),
        count("wait").alias("acks"),
        F.sum(col("wait").cast("double")).alias("total_wait"),
        F.max("wait").alias("longest_wait"),
    )
    return stats_by_error.groupBy("producer", "send_day").agg(
        *(F.sum(name).alias(name) for name in ("sends", "failures", "slow_acks")),
        expr("min(IF(error IS NULL, NULL, struct(-sends, error))).error AS top_error"),
        expr("try_divide(sum(total_wait), 1000 * sum(acks)) AS mean_ack_ms"),
        expr("max(longest_wait) / 1000 AS max_ack_ms"),
    )


def producer_health(
    spark: SparkSession, data_dir: str, ack_seconds: float = ACK_SECONDS
) -> DataFrame:
    """Report send failures, their main cause and broker acknowledgement latency by producer and day.

    Use it to trace lost and duplicate messages to a producer or a day. ``slow_acks`` counts the
    acknowledgements that took more than ``ack_seconds``, and ``top_error`` is the most common failure cause.
    """
    return aggregate_daily_sends(
        read_table(spark, data_dir, "send_receipts"), ack_seconds
    )


def find_resent_messages(
    messages: DataFrame, within_seconds: float = RETRY_SECONDS
) -> DataFrame:
    """Find messages timestamped within ``within_seconds`` of the previous identical one in their partition.

    Duplicates are matched by SHA-256 hash to avoid shuffling message values.
    """
    content_hash = expr(
        "unhex(sha2(concat_ws(':', sha2(msg_value, 256), hex(msg_key)), 256))"
    )
    hashed_messages = parse_ids(messages.filter("msg_value IS NOT NULL")).select(
        *POSITION_COLUMNS,
        "msg_ts",
        content_hash.alias("content"),
        isnull(supplied_id()).alias("makes_extra_user"),
    )
    in_retry_window = F.abs(micros_between("previous.msg_ts", "msg_ts")) <= int(
        within_seconds * MICROS_PER_SECOND
    )
    return with_previous_row(
        hashed_messages,
        ["msg_partition", "content"],
        ["msg_offset", "msg_ts"],
        in_retry_window,
    ).selectExpr(
        *POSITION_COLUMNS, "previous.msg_offset AS previous_offset", "makes_extra_user"
    )


def retry_duplicates(
    spark: SparkSession, data_dir: str, within_seconds: float = RETRY_SECONDS
) -> DataFrame:
    """Find duplicates caused by producer retries and flag those that would create an extra user.

    A retry has the key and value of an earlier message in its partition, and a timestamp within
    ``within_seconds`` of the nearest such message. Returns one row per retry. ``makes_extra_user`` is true
    if it has no valid id, since the consumer then generates a new id for every duplicate.
    """
    return find_resent_messages(read_messages(spark, data_dir), within_seconds)


def find_multi_partition_accounts(messages: DataFrame) -> DataFrame:
    """Find accounts whose updates span multiple partitions and so have no ordering guarantee.

    ``wrong_keys`` counts the updates whose key is not exactly the canonical id, which is the usual
    cause. ``stale`` is true if the upsert does not pick the newest of the partitions' last updates.
    """
    log_order_struct = f"struct({', '.join(LOG_ORDER)}, msg_ts)"
    partition_stats = (
        account_updates(messages, [], keep=["msg_key"])
        .groupBy("id", "msg_partition")
        .agg(
            count("*").alias("messages"),
            expr("count_if(msg_key IS DISTINCT FROM binary(id)) AS wrong_keys"),
            F.max("msg_offset").alias("msg_offset"),
            max_by("msg_ts", "msg_offset").alias("msg_ts"),
        )
    )
    return (
        partition_stats.groupBy("id")
        .agg(
            count("*").alias("partitions"),
            F.sum("messages").alias("messages"),
            F.sum("wrong_keys").alias("wrong_keys"),
            expr(f"max({log_order_struct}).msg_ts < max(msg_ts) AS stale"),
        )
        .filter("partitions > 1")
    )


def misrouted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose updates were sent to multiple partitions and may be applied out of order.

    The upsert relies on producers keying each update by its id. Returns one row per account for which that
    failed, with its ``wrong_keys`` count and whether its stored row is likely to be ``stale``.
    """
    return find_multi_partition_accounts(read_messages(spark, data_dir))
