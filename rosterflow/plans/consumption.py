"""Consumer monitoring from the progress log: lag, skipped and replayed messages, and commit latency.

A progress row covers a range of offsets, and ranges can overlap or span a whole partition. These
jobs avoid joining each message to every range that covers it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, percentile_approx, when

from rosterflow.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_hour,
)
from rosterflow.operators.ranges import range_join_min
from rosterflow.operators.windows import RunningAggregate, with_running_aggregates
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import read_messages, read_table

_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
_QUANTILE_ACCURACY = 2000  # The relative rank error is at most 1 / 2000.


def compute_hourly_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute arrivals, committed offset and backlog for each partition and hour with traffic.

    A message is in the backlog from its arrival hour until the first hour with a commit past its offset.
    Emitting +1 and -1 at those two hours turns the backlog into a running sum over a few rows per partition.
    """
    commits = (
        progress.filter("committed_at IS NOT NULL")
        .groupBy("msg_partition", utc_hour("committed_at").alias("commit_hour"))
        .agg(F.max("until_offset").alias("msg_offset"))
    )
    arrivals = messages.select(
        *POSITION_COLUMNS, utc_hour("msg_ts").alias("arrival_hour")
    )
    # Commit offsets are exclusive. A commit's null arrival hour sorts it before the message at the same offset.
    events = with_running_aggregates(
        arrivals.unionByName(commits, allowMissingColumns=True),
        ["msg_partition"],
        {"cleared_hour": RunningAggregate(F.min, "commit_hour", "after")},
        ties=["arrival_hour"],
    )
    backlog_exit_hour = expr(
        "IF(cleared_hour < arrival_hour, arrival_hour, cleared_hour)"
    )
    deltas = events.withColumn(
        "leaving_hour", when(isnotnull("arrival_hour"), backlog_exit_hour)
    ).selectExpr(
        "msg_partition",
        """stack(3, arrival_hour, 1, 1, NULL,
                    leaving_hour, 0, -1, NULL,
                    commit_hour, 0, 0, msg_offset) AS (hour_start, arrived, change, committed)""",
    )
    running_window = Window.partitionBy("msg_partition").orderBy("hour_start")
    return (
        deltas.filter("hour_start IS NOT NULL")
        .groupBy("msg_partition", "hour_start")
        .agg(
            F.sum("arrived").alias("arrived"),
            F.sum("change").alias("change"),
            F.max("committed").alias("committed"),
        )
        .withColumns(
            {
                "saved_offset": F.max("committed").over(running_window),
                "backlog": F.sum("change").over(running_window),
            }
        )
        .filter("arrived > 0")
        .drop("change", "committed")
    )


def consumer_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly consumer lag for each partition.

    Returns one row per partition and hour with traffic: the number of messages that ``arrived``, the highest
    offset committed by the end of the hour, and the ``backlog`` at that time. The backlog counts messages,
    not offsets, so offset gaps do not inflate it.
    """
    return compute_hourly_lag(
        read_messages(spark, data_dir), read_table(spark, data_dir, "consumer_batches")
    )


def find_consumption_anomalies(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return messages that were ``skipped``, ``replayed`` or are still ``pending``, with their read counts.

    Each range emits +1 at its start and -1 at its end, so a running sum in offset order gives the
    number of ranges covering each message.
    """
    offset_ranges = progress.selectExpr(
        "batch_id",
        "attempt",
        "msg_partition",
        "from_offset",
        "until_offset",
        "committed_at IS NOT NULL AS committed",
    ).distinct()
    boundaries = offset_ranges.withColumn(
        "covers", expr("int(from_offset < until_offset)")
    ).selectExpr(
        "msg_partition",
        "committed",
        "stack(2, from_offset, covers, false, until_offset, -covers, committed) AS (msg_offset, step, saves)",
    )
    events = messages.selectExpr(*POSITION_COLUMNS, "true AS is_message").unionByName(
        boundaries, allowMissingColumns=True
    )
    aggregates = {
        "reads": RunningAggregate(F.sum, "step"),
        "commits": RunningAggregate(F.sum, expr("IF(committed, step, NULL)")),
        "passed": RunningAggregate(F.max, "saves", "after"),
    }
    anomaly_type = expr(
        "CASE WHEN commits = 0 THEN IF(passed, 'skipped', 'pending') WHEN reads > 1 THEN 'replayed' END"
    )
    return (
        with_running_aggregates(
            events, ["msg_partition"], aggregates, ties=["is_message"]
        )
        .filter("is_message")
        .fillna(0, ["reads", "commits"])
        .select(*POSITION_COLUMNS, "reads", "commits", anomaly_type.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def consumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that the consumer did not read and commit exactly once.

    A message is ``skipped`` if the committed offset advanced past it but no committed range covers it,
    ``pending`` if no commit has reached it, and ``replayed`` if it was committed and read more than once.
    Returns one row per such message, with its ``reads`` and ``commits`` counts.
    """
    return find_consumption_anomalies(
        read_messages(spark, data_dir), read_table(spark, data_dir, "consumer_batches")
    )


def compute_commit_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute the ``seconds`` from each message's timestamp to its first commit, excluding uncommitted messages."""
    committed_ranges = progress.filter(
        "committed_at IS NOT NULL AND from_offset < until_offset"
    ).selectExpr(
        "msg_partition",
        "from_offset AS low",
        "until_offset - 1 AS high",
        "committed_at AS value",
    )
    message_offsets = messages.selectExpr("msg_partition", "msg_offset AS at", "msg_ts")
    latency_seconds = micros_between("msg_ts", "value") / MICROS_PER_SECOND
    return range_join_min(message_offsets, committed_ranges, "msg_partition").select(
        "msg_partition",
        col("at").alias("msg_offset"),
        "msg_ts",
        latency_seconds.alias("seconds"),
    )


def approx_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from a message's timestamp to its first commit.

    This measures how long a new user takes to appear in the table. Returns one row per day; the count and
    the maximum are exact. A producer whose clock runs ahead yields negative latencies, which are kept.
    """
    latencies = compute_commit_latency(
        read_messages(spark, data_dir), read_table(spark, data_dir, "consumer_batches")
    )
    percentiles = percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return latencies.groupBy(utc_day("msg_ts").alias("msg_day")).agg(
        count("*").alias("messages"),
        *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("seconds").alias("max_seconds"),
    )
