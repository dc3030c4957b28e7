"""End-to-end deployment of the pipeline, with the producer and consumer running concurrently."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.batches import BatchTable
from rosterflow.sources.dead_letters import TopicWithDeadLetters
from rosterflow.sources.http import RESPONSE_SCHEMA, LIVE_REQUESTS_PER_SECOND, Endpoint
from rosterflow.sources.tables import read_table, stream_table
from rosterflow.sources.topics import open_topic
from rosterflow.sources.user_tables import ParquetUserTable, open_user_table
from rosterflow.storage import make_scratch_path
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.producer import (
    RUN_SECONDS,
    Producer,
    filter_requests_in_run_window,
    stream_rate_limited_requests,
)
from rosterflow.streaming.run import Drain, Timed
from rosterflow.streaming.service import run_service


def run_live_services(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    topic: str | None = None,
    table: str | None = None,
    requests_per_second: float = LIVE_REQUESTS_PER_SECOND,
    interval_seconds: float = Timed.interval_seconds,
    limit_seconds: float = RUN_SECONDS,
) -> DataFrame:
    """Poll the API (300 seconds by default), publish and upsert concurrently, and return the user table.

    Pass an address to use a live service: ``url`` for the profile API, ``topic`` as ``kafka://HOST:PORT``
    and ``table`` as ``cassandra://CATALOG``. A service without an address uses a local fallback, so a
    deployment can be tested or rolled out one service at a time. The topic and table fall back to
    directories under ``output``, and the API to recorded responses for each run's planned requests.
    """
    output = output or make_scratch_path(spark, "service")
    if url:
        endpoint = Endpoint.live(requests_per_second)
        poll_schedule = Timed(interval_seconds, limit_seconds)
        requests = stream_rate_limited_requests(
            spark, url, requests_per_second, interval_seconds
        )
    else:
        endpoint = Endpoint.recorded(read_table(spark, data_dir, "api_responses"))
        poll_schedule = Drain()
        planned_requests = stream_table(spark, data_dir, "api_requests")
        requests = filter_requests_in_run_window(
            planned_requests, read_table(spark, data_dir, "poll_runs"), limit_seconds
        )

    response_table = BatchTable(spark, f"{output}/answers", RESPONSE_SCHEMA)
    topic_with_dlq = TopicWithDeadLetters(
        spark, open_topic(spark, topic or f"{output}/topic"), f"{output}/dead-letters"
    )
    producer = Producer(endpoint, response_table, topic_with_dlq)
    user_table = (
        open_user_table(spark, table)
        if table
        else ParquetUserTable.private(spark, output)
    )
    run_service(
        producer,
        requests,
        Consumer(user_table),
        f"{output}/checkpoints",
        poll_schedule,
        interval_seconds,
    )
    return user_table.read()
