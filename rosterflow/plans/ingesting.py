"""Consumer jobs that read the topic and stream it into the user table."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number

from rosterflow.functions.dates import utc_day
from rosterflow.operators.messages import (
    assign_ids,
    may_have_id,
    parse_messages,
    supplied_id,
)
from rosterflow.plans.producing import publish_responses
from rosterflow.schemas import POSITION_COLUMNS, USER_COLUMNS, USER_TOPIC
from rosterflow.sources.tables import read_messages, read_table, stream_messages
from rosterflow.sources.topics import FolderTopic
from rosterflow.sources.user_tables import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    ParquetUserTable,
    build_cql_ddl,
)
from rosterflow.storage import make_scratch_path, read_or_create_text
from rosterflow.streaming.audit import Audit
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.quarantine import Quarantine, default_rules
from rosterflow.streaming.replay import Replay, split_log_stream
from rosterflow.streaming.run import Batch, Drain, Run, Timed

PREVIEW_ROWS = 20
STORED_USERS_LABEL = (
    "stored-users"  # A fixed label prevents a reload from overwriting later upserts.
)


class PlannedCrash(RuntimeError):
    """Raised deliberately to simulate a crash during a recovery drill."""


def copy_stored_users(
    spark: SparkSession, data_dir: str, location: str
) -> ParquetUserTable:
    """Set up a user table at ``location`` and load the stored users without modifying the source files."""
    table = ParquetUserTable.private(spark, location)
    table.ensure()
    table.upsert(read_table(spark, data_dir, "stored_users"), STORED_USERS_LABEL)
    return table


def bootstrap_user_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    name: str = DEFAULT_TABLE,
) -> DataFrame:
    """Set up the user table, load the stored users, and rerun the setup as the consumer does on startup.

    The table name defaults to ``spark_streams.created_users``. Without ``output``, this starts from an
    empty trial table, which can replace an earlier trial table of the same name but never a real
    table.
    """
    if output:
        table = ParquetUserTable(spark, output, namespace, name)
    else:
        table = ParquetUserTable.on_trial(spark, namespace, name)
    table.ensure()
    table.upsert(read_table(spark, data_dir, "stored_users"), STORED_USERS_LABEL)
    table.ensure()
    return table.read()


def ingest_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    interval_seconds: float | None = None,
    limit_seconds: float | None = None,
) -> DataFrame:
    """Stream the retained log into an empty user table and return the table.

    Runs the consumer. The last message for each valid id replaces the whole row. Every message without a
    valid id, even a malformed one, becomes a user with a new id and the message's position as ``user_ref``.

    By default, the stream stops at the end of the log. If ``follow`` or either duration is set, it polls for
    new messages every ``interval_seconds`` (default 5) until ``limit_seconds`` (default 300) have elapsed.
    The ``ingest`` command runs the same consumer with any topic, table and checkpoint.
    """
    output = output or make_scratch_path(spark, "consumer")
    table = ParquetUserTable.private(spark, output)
    durations = {"interval_seconds": interval_seconds, "limit_seconds": limit_seconds}
    overrides = {
        name: seconds for name, seconds in durations.items() if seconds is not None
    }
    schedule = Timed(**overrides) if follow or overrides else Drain()
    Consumer(table).run(
        stream_messages(spark, data_dir), Run(f"{output}/checkpoint", schedule)
    )
    return table.read_with_refs()


def ingest_with_random_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the retained log into an empty user table, assigning unpredictable ids to new users.

    Anyone who knows an id can overwrite that user. These ids are derived from a secret stored with the
    checkpoint, so a replayed batch generates the same ones. Writes ``table.cql``, the Cassandra DDL for the
    table with a UUID primary key, and returns each new user with the position of their message. The
    ``ingest`` and ``live`` commands enable this with ``--random-ids``.
    """
    output = output or make_scratch_path(spark, "consumer")
    table = ParquetUserTable.private(spark, output)
    read_or_create_text(
        spark,
        output,
        "table.cql",
        "".join(f"{statement};\n" for statement in build_cql_ddl()),
    )
    Consumer(table, random_ids=True).run(
        stream_messages(spark, data_dir), Run(f"{output}/checkpoint", Drain())
    )
    return (
        table.versions.read()
        .filter("id_generated")
        .select(*POSITION_COLUMNS, *USER_COLUMNS)
    )


def api_to_user_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored API responses to a topic, then consume them into the user table.

    Returns one user per accepted response, with a new id and the ``request_id`` that fetched it. Identical
    profiles from different requests are not deduplicated.
    """
    output = output or make_scratch_path(spark, "api-to-users")
    # This topic uses request ids as offsets, so they identify the same users even if it is recreated.
    topic = FolderTopic(spark, f"{output}/topic", identity="requests")
    table = ParquetUserTable.private(spark, output)
    publish_responses(read_table(spark, data_dir, "api_responses"), topic)
    Consumer(table).run(topic.stream(), Run(f"{output}/checkpoint", Drain()))
    return table.versions.read().selectExpr("msg_offset AS request_id", *USER_COLUMNS)


def ingest_users_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a recovery drill: stream the log into the stored users, restarting after a clean stop and a crash.

    The crash is injected at the worst point, after a batch is written to the table but before it is
    committed to the checkpoint. The returned table matches that of an uninterrupted run.
    """
    output = output or make_scratch_path(spark, "recovery-drill")
    table = copy_stored_users(spark, data_dir, output)
    before_stop, after_stop = split_log_stream(spark, data_dir, USER_TOPIC)
    run = Run(f"{output}/checkpoint", Drain())

    Consumer(table).run(before_stop, run)
    try:
        Consumer(table, after_write=_crash).run(after_stop, run)
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
    else:
        if not read_messages(spark, data_dir).isEmpty():
            raise RuntimeError(
                f"The drill proved nothing: no batch was left to crash under {output}."
            )
    Consumer(table).run(after_stop, run)
    return table.read_with_refs()


def ingest_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Stream the log into an empty user table, quarantine invalid messages, and return rows from both tables.

    Without a quarantine, an invalid message creates an empty user or overwrites a valid one with nulls.
    ``rules`` maps each rejection reason to a condition that messages must satisfy; by default they must be
    parseable and have an email. Returns one row per rejected message and one per stored user,
    distinguished by ``destination``.
    """
    output = output or make_scratch_path(spark, "consumer")
    table = ParquetUserTable.private(spark, output)
    quarantine = Quarantine(
        spark, f"{output}/quarantine", default_rules() if rules is None else rules
    )
    Consumer(table, quarantine).run(
        stream_messages(spark, data_dir), Run(f"{output}/checkpoint", Drain())
    )

    rejected_messages = parse_messages(
        quarantine.read(), ["id", "email", "username"]
    ).withColumns({"destination": lit("quarantine"), "supplied_id": supplied_id()})
    users = table.versions.read().withColumns(
        {"destination": lit("table"), "supplied_id": expr("IF(id_generated, NULL, id)")}
    )
    return rejected_messages.unionByName(users, allowMissingColumns=True).select(
        *POSITION_COLUMNS, "destination", "reason", "supplied_id", "email", "username"
    )


def ingest_batch_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the log into an empty user table one day at a time, and return each batch's audit row.

    The audit records consumer metrics without logging personal data: how many messages were read, how
    many had a valid, missing or invalid id or only null user fields, and how many rows were written.
    """
    output = output or make_scratch_path(spark, "consumer")
    auditor = Audit(spark, f"{output}/audit")
    replay = Replay.by_day(read_messages(spark, data_dir), f"{output}/replay")
    consumer = Consumer(ParquetUserTable.private(spark, output), audit=auditor)
    consumer.run(replay.stream(), Run(f"{output}/checkpoint", replay))
    return auditor.read().select(
        "batch_day",
        "rows_in",
        "ids_valid",
        "ids_missing",
        "ids_invalid",
        "rows_written",
        "rows_all_null",
    )


def parse_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into 12 string columns, as the consumer does.

    No messages are filtered out, and ids are not validated. ``form`` indicates whether the value was a JSON
    ``object``, ``empty`` or ``unreadable``; the last two produce 12 nulls.
    """
    return parse_messages(read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "form", *USER_COLUMNS
    )


def find_changed_ids(messages: DataFrame) -> DataFrame:
    """Find messages whose supplied id is normalised before storage, or replaced because it is invalid."""
    return (
        assign_ids(parse_messages(messages.filter(may_have_id()), ["id"]))
        .filter("raw_id != '' AND raw_id IS DISTINCT FROM supplied_id")
        .selectExpr(
            *POSITION_COLUMNS,
            "raw_id",
            "IF(id_generated, 'replaced', 'respelled') AS outcome",
            "supplied_id AS canonical_id",
            "id",
        )
    )


def replaced_id_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each producer-supplied id that the consumer changes to the id it stores.

    Returns one row per message whose id was normalised to its canonical form (``respelled``), or
    ``replaced`` because it is not a UUID. The ids match those that the consumer assigns.
    """
    return find_changed_ids(read_messages(spark, data_dir))


def preview_daily_messages(messages: DataFrame, rows: int) -> DataFrame:
    """Parse the first ``rows`` messages of each day, by partition and offset.

    Spark applies the limit in every task before the shuffle, and only the selected rows are parsed.
    """
    row_no = row_number().over(
        Window.partitionBy("batch_day").orderBy(*POSITION_COLUMNS)
    )
    ranked = messages.withColumn("batch_day", utc_day("msg_ts")).withColumn(
        "row_no", row_no
    )
    return parse_messages(ranked.filter(col("row_no") <= rows)).select(
        "batch_day", "row_no", *POSITION_COLUMNS, *USER_COLUMNS
    )


def preview_messages(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the first ``rows`` messages of each day's batch, parsed and untruncated.

    Use it to spot-check what producers send. Messages are selected by partition and then offset, and
    malformed ones are included.
    """
    return preview_daily_messages(read_messages(spark, data_dir), rows)


def _crash(batch: Batch) -> None:
    raise PlannedCrash(f"Batch {batch.number} is written and will not be committed.")
