"""Producer jobs that fetch profiles, validate the API responses and publish the valid ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, from_json, lit

from rosterflow.functions.ids import deterministic_uuid
from rosterflow.functions.json_values import decode_text, json_type
from rosterflow.operators.messages import parse_messages
from rosterflow.operators.responses import (
    flatten_responses,
    flatten_typed,
    validate_responses,
    build_profile_messages,
    request_failed,
)
from rosterflow.operators.rows import cached, force_evaluation
from rosterflow.schemas import USER_FIELDS
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.daily import DailyUserTable
from rosterflow.sources.dead_letters import TopicWithDeadLetters
from rosterflow.sources.http import RESPONSE_SCHEMA, Endpoint
from rosterflow.sources.tables import read_table, stream_table
from rosterflow.sources.topics import FolderTopic, Topic
from rosterflow.storage import make_scratch_path, save
from rosterflow.streaming.copies import deduplicate_stream
from rosterflow.streaming.producer import (
    RUN_SECONDS,
    Producer,
    filter_requests_in_run_window,
)
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Batch, Drain, Run


def publish_responses(
    responses: DataFrame, topic: Topic, label: str | None = None
) -> None:
    """Publish one message per accepted request, deduplicating after encoding to avoid shuffling response bodies."""
    topic.append(
        build_profile_messages(responses.filter(~request_failed())).distinct(), label
    )


def publish_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid stored API responses and return the topic's messages.

    This is the batch version of the producer. Each valid response becomes one unkeyed JSON message with the
    11 user fields; invalid responses are skipped. Returns each message as text and as columns, with the JSON
    type of its post code. The ``publish`` command does the same for any source and topic.
    """
    topic = FolderTopic(spark, output or make_scratch_path(spark, "topic"))
    publish_responses(read_table(spark, data_dir, "api_responses"), topic)
    payload = decode_text(col("msg_value"))
    return parse_messages(topic.read(), USER_FIELDS).select(
        col("msg_offset").alias("request_id"),
        "topic",
        payload.alias("payload"),
        *USER_FIELDS,
        json_type(from_json(payload, "post_code variant")["post_code"]).alias(
            "post_code_type"
        ),
    )


def publish_with_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_value_bytes: int = 450,
) -> DataFrame:
    """Stream the stored API responses to a topic, routing oversized messages to a dead-letter table.

    A message larger than ``max_value_bytes`` is dead-lettered without truncation, and the rest of its batch
    is published. Returns one row per accepted request, read back from its ``destination``. The ``publish``,
    ``poll`` and ``live`` commands protect a real broker in the same way.
    """
    output = output or make_scratch_path(spark, "producer")
    topic = FolderTopic(spark, f"{output}/topic")
    sink = TopicWithDeadLetters(spark, topic, f"{output}/dead-letters", max_value_bytes)

    def publish_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            force_evaluation(
                messages
            )  # Update the deduplication state even if this batch was already written.
            sink.append(messages, batch.label)

    messages = deduplicate_stream(
        build_profile_messages(stream_table(spark, data_dir, "api_responses")),
        ["sequence"],
    )
    Run(f"{output}/checkpoint", Drain()).batches(
        messages, publish_batch, settings=LARGE_STATE_SETTINGS
    )

    published = topic.read().selectExpr(
        "msg_offset AS request_id", "'topic' AS destination", "msg_value"
    )
    dead_letters = sink.dead_letters.read().withColumn(
        "destination", lit("dead_letter")
    )
    return parse_messages(
        published.unionByName(dead_letters, allowMissingColumns=True), USER_FIELDS
    ).selectExpr(
        "request_id",
        "destination",
        "reason",
        "bigint(octet_length(msg_value)) AS value_bytes",
        *USER_FIELDS,
    )


def poll_and_publish_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit_seconds: float = RUN_SECONDS,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Stream the scheduled requests through the producer, using recorded API responses.

    A run sends only the requests scheduled within ``limit_seconds`` of its start. Returns one row
    per request sent, with the user that was published for it, if any.
    """
    output = output or make_scratch_path(spark, "producer")
    producer = Producer(
        Endpoint.recorded(
            read_table(spark, data_dir, "api_responses"), requests_per_second
        ),
        BatchTable(spark, f"{output}/answers", RESPONSE_SCHEMA),
        FolderTopic(spark, f"{output}/topic"),
    )
    scheduled_requests = stream_table(spark, data_dir, "api_requests")
    requests = filter_requests_in_run_window(
        scheduled_requests, read_table(spark, data_dir, "poll_runs"), limit_seconds
    )
    producer.run(requests, Run(f"{output}/checkpoint", Drain()))

    published = producer.topic.read().selectExpr(
        "msg_offset AS request_id", "msg_value"
    )
    request_results = (
        producer.answers.read()
        .select("request_id", "run_id", "status")
        .join(published, "request_id", "left")
    )
    return parse_messages(request_results, USER_FIELDS).selectExpr(
        "request_id",
        "run_id",
        "status",
        "msg_value IS NOT NULL AS published",
        *USER_FIELDS,
    )


def http_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Send each scheduled request once and store the raw responses; a failed request yields a row of nulls.

    Uses the recorded responses by default. Pass ``Endpoint.live()`` to make real HTTP requests.
    """
    endpoint = endpoint or Endpoint.recorded(
        read_table(spark, data_dir, "api_responses")
    )
    responses = endpoint.fetch(read_table(spark, data_dir, "api_requests"))
    return save(responses, output or make_scratch_path(spark, "answers")).drop("run_id")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that fail validation, with the rejection reason and raw body."""
    return (
        validate_responses(responses)
        .filter("reason IS NOT NULL")
        .select("request_id", "run_id", "status", "reason", "missing_paths", "body")
        .distinct()
    )


def response_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the responses that the producer rejects to a quarantine table.

    Returns one row per rejected request with its raw body, so that it can be inspected and reprocessed later.
    ``reason`` is ``transport``, ``http_error``, ``bad_json``, ``no_result`` or ``missing_path``; the last
    also populates ``missing_paths``.
    """
    rejects = rejected_responses(read_table(spark, data_dir, "api_responses"))
    return save(rejects, output or make_scratch_path(spark, "rejected-responses"))


def flatten_nested_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived profiles that are already typed records into the user fields.

    Uses the producer's field mapping. Returns one row per record whose first result has all of its
    nested structs; null values inside those structs are allowed.
    """
    return flatten_typed(read_table(spark, data_dir, "nested_profiles")).distinct()


def load_days(
    responses: DataFrame,
    runs: DataFrame,
    table: DailyUserTable,
    dates: Sequence[date] | None = None,
) -> None:
    """Overwrite the partitions for the given run dates (all by default) with the users their runs fetched.

    Ids are derived from the request id, so they are stable when a day is reloaded.
    """
    if dates is not None:
        runs = runs.filter(col("run_date").isin(list(dates)))
    dated_responses = responses.join(runs.select("run_id", "run_date"), "run_id")
    users = flatten_responses(
        dated_responses.select("request_id", "run_date", "status", "body")
    ).distinct()
    table.replace(
        runs.select("run_date").distinct(),
        users.withColumn("id", deterministic_uuid("api", "request_id")),
    )


def daily_run_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the polling runs into one partition per run date and report daily load metrics.

    The latest day is then reloaded, as it would be for late-arriving responses, without affecting other days.
    Returns one row per run date with counts of runs, responses, and loaded and dropped users, plus a running
    total of users. The ``load-days`` command loads specific dates.
    """
    responses = read_table(spark, data_dir, "api_responses")
    runs = read_table(spark, data_dir, "poll_runs")
    table = DailyUserTable(spark, output or make_scratch_path(spark, "daily-users"))
    load_days(responses, runs, table)
    response_counts = responses.groupBy("run_id").agg(
        count_distinct("request_id").alias("responses")
    )
    latest_date = (
        runs.join(response_counts, "run_id", "left_semi")
        .agg(F.max("run_date"))
        .first()[0]
    )
    if latest_date is not None:
        load_days(responses, runs, table, [latest_date])

    loaded_counts = (
        table.read().groupBy("run_date").agg(count("*").alias("users_loaded"))
    )
    return (
        runs.join(response_counts, "run_id", "left")
        .groupBy("run_date")
        .agg(count("*").alias("runs"), F.sum("responses").alias("responses"))
        .join(loaded_counts, "run_date", "left")
        .fillna(0)
        .withColumn("dropped", expr("responses - users_loaded"))
        .withColumn(
            "users_total", F.sum("users_loaded").over(Window.orderBy("run_date"))
        )  # Unpartitioned, but only one row per day.
    )
