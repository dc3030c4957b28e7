"""Streaming reconciliation of send receipts against the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from rosterflow.functions.dates import time_bucket
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.streaming.copies import deduplicate_stream, with_watermark
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Run

CONFIRM_SECONDS = 10

_SCHEMA = (
    "send_id bigint, producer string, topic string, msg_partition int, msg_offset bigint, "
    "sent_at timestamp, msg_ts timestamp"
)


class ConfirmedSends:
    """Finds sends whose reported position holds a message timestamped within ``within_seconds`` of the send.

    This is a stream-stream join, so either side may arrive first. Without ``max_delay`` the state of both
    sides is never evicted; it holds only positions and timestamps, never message values.

    Receipts for the same position are distributed by time bucket, and over ``num_salts`` tasks within a bucket.
    Each message is replicated once per salt, so raise that only if stuck producers still cause skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within_seconds: int = CONFIRM_SECONDS,
        max_delay: str | None = None,
        num_salts: int = 4,
    ):
        self.spark = spark
        self.path = path
        self.within_seconds = within_seconds
        self.max_delay = max_delay
        self.salts = num_salts

    def run(self, receipts: DataFrame, log: DataFrame, run: Run) -> None:
        tolerance = expr(f"INTERVAL {self.within_seconds} SECONDS")
        # A time bucket in the join key reduces skew from a stuck producer, whose sends all report one position.
        # Buckets are wide enough that only one message in ten has to be replicated into two of them.
        bucket_seconds = 20 * max(1, self.within_seconds)
        time_buckets = sequence(
            time_bucket(col("msg_ts") - tolerance, bucket_seconds),
            time_bucket(col("msg_ts") + tolerance, bucket_seconds),
        )

        sends = receipts.select(
            "send_id", "producer", "topic", *POSITION_COLUMNS, "sent_at"
        ).dropna(subset=POSITION_COLUMNS)
        sends = deduplicate_stream(
            with_watermark(sends, "sent_at", self.max_delay), ["send_id", "sent_at"]
        )
        messages = with_watermark(
            log.select("topic", *POSITION_COLUMNS, "msg_ts"), "msg_ts", self.max_delay
        )
        messages = messages.withColumn(
            "salt", explode(sequence(lit(0), lit(self.salts - 1)))
        )
        salt = pmod(F.hash("send_id"), lit(self.salts))
        confirmed = (
            sends.withColumns(
                {"slot": time_bucket("sent_at", bucket_seconds), "salt": salt}
            )
            .join(
                messages.withColumn("slot", explode(time_buckets)),
                ["topic", *POSITION_COLUMNS, "slot", "salt"],
            )
            .filter(
                col("msg_ts").between(
                    col("sent_at") - tolerance, col("sent_at") + tolerance
                )
            )
            .drop("slot", "salt")
        )
        run.to_files(confirmed, self.path, settings=LARGE_STATE_SETTINGS)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
