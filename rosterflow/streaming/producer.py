"""The producer, which executes a stream of API requests and publishes the valid profiles."""

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterflow.functions.dates import MICROS_PER_SECOND, micros_between
from rosterflow.operators.responses import build_profile_messages
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.http import Endpoint
from rosterflow.sources.topics import Topic
from rosterflow.streaming.run import Batch, Run

RUN_SECONDS = 300


@dataclass(frozen=True)
class Producer:
    """Stores the responses to each micro-batch of requests in ``answers`` and publishes from that table.

    The API returns a different profile on every call. Because the raw responses are stored first, a
    retried batch publishes the same profiles and makes no new requests. Use a ``TopicWithDeadLetters``,
    or a single message that the broker rejects would fail its batch on every retry.
    """

    endpoint: Endpoint
    answers: BatchTable
    topic: Topic

    def run(self, requests: DataFrame, run: Run) -> None:
        run.batches(requests, self._publish)

    def _publish(self, requests: DataFrame, batch: Batch) -> None:
        self.answers.write(self.endpoint.fetch(requests), batch.label)
        self.topic.append(
            build_profile_messages(self.answers.read_batch(batch.label)), batch.label
        )


def stream_polling_requests(
    spark: SparkSession, url: str, requests_per_batch: int, run_id: int
) -> DataFrame:
    """Return an unbounded stream of requests for one URL.

    Request ids resume from the checkpoint after a restart, and downtime leaves no backlog of requests.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", requests_per_batch)
        .load()
    )
    return rate_stream.select(
        col("value").alias("request_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        lit(url).alias("url"),
    )


def stream_rate_limited_requests(
    spark: SparkSession, url: str, requests_per_second: float, interval_seconds: float
) -> DataFrame:
    """Return :func:`stream_polling_requests` for a run that starts now, with batches sized to the rate limit.

    The start time is the run id and prefixes each request id, so ids stay unique even for a run with
    a new checkpoint.
    """
    requests = stream_polling_requests(
        spark, url, math.ceil(requests_per_second * interval_seconds), int(time.time())
    )
    return requests.withColumn("request_id", col("run_id") * 10**9 + col("request_id"))


def filter_requests_in_run_window(
    requests: DataFrame, runs: DataFrame, limit_seconds: float = RUN_SECONDS
) -> DataFrame:
    """Return the scheduled requests that are due between their run's start and ``limit_seconds`` after it."""
    elapsed_micros = micros_between("started_at", "due_at")
    return (
        requests.join(runs.select("run_id", "started_at"), "run_id")
        .filter(elapsed_micros.between(0, int(limit_seconds * MICROS_PER_SECOND)))
        .drop("started_at")
    )
