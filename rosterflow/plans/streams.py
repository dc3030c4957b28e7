"""Jobs that run the :mod:`rosterflow.streaming` queries until all stored input has been processed.

Rerunning a job with the same ``output`` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnull

from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import (
    read_messages,
    read_table,
    stream_messages,
    stream_table,
)
from rosterflow.storage import make_scratch_path
from rosterflow.streaming.archive import TopicArchive
from rosterflow.streaming.counts import ApiErrorRate, HourlySignups
from rosterflow.streaming.emails import EmailChanges, EmailLookup
from rosterflow.streaming.lateness import LATE_SECONDS, LatenessRouter
from rosterflow.streaming.receipts import ConfirmedSends
from rosterflow.streaming.replay import Replay, split_log_stream
from rosterflow.streaming.run import Drain, Run
from rosterflow.streaming.sessions import EditSessions
from rosterflow.streaming.signups import DistinctSignups, ReturningSignups


def stream_archive_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw messages of all topics so they can be replayed after broker retention expires.

    The stream is stopped halfway and restarted from its checkpoint. Returns archive statistics per
    topic and day; ``distinct_positions`` equals ``messages`` if the archive has no duplicates.
    """
    output = output or make_scratch_path(spark, "archive")
    archive = TopicArchive(spark, f"{output}/archive")
    for messages in split_log_stream(spark, data_dir):
        archive.run(messages, _build_available_now_run(output))
    return (
        archive.read()
        .groupBy("topic", "msg_day")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_value")).alias("null_values"),
            expr("sum(coalesce(octet_length(msg_value), 0))").alias("value_bytes"),
            count_distinct(*POSITION_COLUMNS).alias("distinct_positions"),
        )
    )


def stream_signups_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly sign-up counts by country.

    Returns one row per hour and country, with the total number of sign-ups and the number without an
    email. Late messages are always counted in their event-time hour.
    """
    output = output or make_scratch_path(spark, "hourly-signups")
    counts = HourlySignups(spark, f"{output}/counts")
    counts.run(stream_messages(spark, data_dir), _build_available_now_run(output))
    return counts.read()


def stream_api_error_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Monitor the API's error rate and latency over sliding windows.

    Returns one row per non-empty one-minute window, sliding every 15 seconds. Duplicate rows are counted
    once. Late rows are always included, unless ``max_delay`` (e.g. ``3 days``) bounds the state.
    """
    output = output or make_scratch_path(spark, "api-error-rate")
    rates = ApiErrorRate(spark, f"{output}/rates", max_delay)
    rates.run(
        stream_table(spark, data_dir, "api_responses"), _build_available_now_run(output)
    )
    return rates.read()


def stream_distinct_signups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sign-ups, deduplicating resent messages even across restarts.

    Sign-ups are duplicates only if their values are byte-identical. Returns one user per distinct
    value, with the SHA-256 ``digest`` of that value.
    """
    output = output or make_scratch_path(spark, "distinct-signups")
    users = DistinctSignups(spark, f"{output}/users")
    users.run(stream_messages(spark, data_dir), _build_available_now_run(output))
    return users.read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each account's updates, closing a session after more than 30 minutes of inactivity.

    Returns one row per session, including open ones, with its first and last timestamps and its message
    count. A late message can still merge two sessions.
    """
    output = output or make_scratch_path(spark, "edit-sessions")
    sessions = EditSessions(spark, f"{output}/sessions")
    sessions.run(stream_messages(spark, data_dir), _build_available_now_run(output))
    return sessions.read()


def stream_match_receipts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Confirm deliveries with a stream-stream join of send receipts and topic messages.

    Returns one row per send whose reported partition and offset match a message timestamped within
    10 seconds of it. Join state is retained indefinitely, unless ``max_delay`` (e.g. ``3 days``) bounds it.
    """
    output = output or make_scratch_path(spark, "confirmed-sends")
    sends = ConfirmedSends(spark, f"{output}/confirmed", max_delay=max_delay)
    receipts, messages = (
        stream_table(spark, data_dir, name)
        for name in ("send_receipts", "topic_messages")
    )
    sends.run(receipts, messages, _build_available_now_run(output))
    return sends.read()


def stream_email_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_messages: int | None = None,
) -> DataFrame:
    """Emit an event whenever an account's email changes, for example to notify the old address.

    Returns one row per change, with both emails normalised. Case-only changes and updates without an
    email are ignored. Each account's latest email is persisted across restarts. The log is copied under
    ``output`` and replayed in order, in batches of about ``batch_messages`` messages.
    """
    output = output or make_scratch_path(spark, "email-changes")
    changes = EmailChanges(
        spark, output, expected_accounts=read_messages(spark, data_dir).count()
    )
    replay = Replay.in_log_order(spark, data_dir, f"{output}/replay", batch_messages)
    changes.run(replay.stream(), Run(f"{output}/checkpoint", replay))
    return changes.read()


def email_lookup_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an email lookup table for the stored users and keep it in sync with the topic.

    The user table can only be queried by id. Returns one row per account that has an email, keyed by the
    normalised email. When an email is changed or cleared, the old entry is deleted in the same batch.
    """
    output = output or make_scratch_path(spark, "email-lookup")
    users = read_table(spark, data_dir, "stored_users")
    lookup = EmailLookup(
        spark,
        output,
        expected_accounts=users.count() + read_messages(spark, data_dir).count(),
    )
    lookup.build(users)
    lookup.run(stream_messages(spark, data_dir), _build_available_now_run(output))
    return lookup.read()


def stream_returning_signups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag sign-ups whose email already belongs to a stored user.

    These users are more likely to have forgotten an account than to want a second one. Returns one row
    per flagged sign-up, with the number of matching stored accounts and their minimum id.
    """
    output = output or make_scratch_path(spark, "returning-signups")
    returning_signups = ReturningSignups(spark, f"{output}/flagged")
    returning_signups.run(
        stream_messages(spark, data_dir),
        read_table(spark, data_dir, "stored_users"),
        _build_available_now_run(output),
    )
    return returning_signups.read()


def stream_late_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_seconds: float = LATE_SECONDS,
    batch_messages: int | None = None,
) -> DataFrame:
    """Route late and on-time messages to separate tables, and return the late ones.

    A message is late if its timestamp is more than ``late_seconds`` behind the maximum seen so far in its
    partition. Each row includes that maximum (``high_mark``) and its lateness, which also indicates the
    watermark delay needed to accept it. The log is copied under ``output`` and replayed in order, in
    batches of about ``batch_messages`` messages.
    """
    output = output or make_scratch_path(spark, "late-messages")
    router = LatenessRouter(spark, output, late_seconds)
    replay = Replay.in_log_order(spark, data_dir, f"{output}/replay", batch_messages)
    router.run(replay.stream(), Run(f"{output}/checkpoint", replay))
    return router.late.read().select(
        *POSITION_COLUMNS, "msg_ts", "high_mark", "late_seconds"
    )


def _build_available_now_run(output: str) -> Run:
    return Run(f"{output}/checkpoint", Drain())
