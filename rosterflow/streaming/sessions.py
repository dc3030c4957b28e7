"""Sessionization of account updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from rosterflow.functions.dates import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from rosterflow.operators.messages import account_updates
from rosterflow.sources.batches import BatchTable
from rosterflow.streaming.run import Batch, Run

SESSION_GAP_SECONDS = 30 * MINUTE


class EditSessions:
    """Groups each account's updates into sessions separated by more than ``gap_seconds`` of inactivity.

    Every micro-batch appends its own sessions, and adjacent ones are merged on read. Spark's
    ``session_window`` would have to drop late messages and hold back open sessions; here an arbitrarily
    late message can still merge two sessions, and no streaming state accumulates.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        schema = (
            "id string, session_start timestamp, session_end timestamp, messages bigint"
        )
        self._sessions = BatchTable(spark, path, schema)
        self.gap_seconds = gap_seconds

    def run(self, messages: DataFrame, run: Run) -> None:
        intervals = account_updates(messages, []).selectExpr(
            "id", "msg_ts AS session_start", "msg_ts AS session_end", "1L AS messages"
        )
        run.batches(intervals, self._append)

    def read(self) -> DataFrame:
        return merge_intervals(self._sessions.read(), self.gap_seconds)

    def _append(self, intervals: DataFrame, batch: Batch) -> None:
        self._sessions.write(merge_intervals(intervals, self.gap_seconds), batch.label)


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge an account's time intervals that overlap or are at most ``gap_seconds`` apart.

    Intervals that start in the same time bucket of width ``gap_seconds`` always share a session. Pre-aggregating
    those limits the window function to one row per bucket, even for a very active account.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
    ]
    account_window = Window.partitionBy("id").orderBy("slot")
    previous_max_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("id", time_bucket("session_start", gap_seconds).alias("slot"))
        .agg(*session_aggs)
        .withColumn(
            "after_gap",
            micros_between(previous_max_end, "session_start")
            > gap_seconds * MICROS_PER_SECOND,
        )
        .withColumn("session", count_if("after_gap").over(account_window))
        .groupBy("id", "session")
        .agg(*session_aggs)
        .drop("session")
    )
