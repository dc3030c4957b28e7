"""Streaming jobs that track the email of each account.

Both jobs keep each account's latest email in Spark's state store. A Python call costs far more than processing
one account, so accounts are hashed into buckets, and a batch makes one call per bucket that it touches.
``expected_accounts`` sets the number of buckets for a new checkpoint; it affects performance, never the result.
Every task first pre-aggregates to the latest message per account, so a hot key cannot skew a state partition.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterflow.functions.text import normalise
from rosterflow.operators.messages import account_updates
from rosterflow.operators.rows import cached, force_evaluation, conform_to_schema
from rosterflow.operators.windows import with_previous_row
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS
from rosterflow.sources.batches import COMPACTION_THRESHOLD, BatchTable, KeyedTable
from rosterflow.storage import read_or_create_text
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Batch, Run

_EMAIL_SCHEMA = "email_key string, msg_partition int, msg_offset bigint"
_STORED_USERS_LABEL = "stored-users"

_ACCOUNTS_PER_BUCKET = 2048
_MIN_BUCKETS = 1024
_BUCKET_SCHEMA = pa.schema(
    {"id": pa.string(), **dict.fromkeys(LOG_ORDER, pa.int64()), "email": pa.string()}
)


class EmailChanges:
    """Emits an event whenever an account's normalised email differs from its previous one.

    Messages without an email are skipped. Batches must arrive in log order.
    """

    def __init__(self, spark: SparkSession, path: str, expected_accounts: int = 0):
        self.expected_accounts = expected_accounts
        schema = (
            "msg_partition int, msg_offset bigint, id string, old_email string, new_email string, "
            "changed_at timestamp"
        )
        self._changes = BatchTable(spark, f"{path}/changes", schema)

    def run(self, messages: DataFrame, run: Run) -> None:
        updates = account_updates(messages, ["email"]).withColumn(
            "email_key", normalise("email")
        )
        num_buckets = _resolve_bucket_count(
            messages.sparkSession, run, self.expected_accounts
        )
        emails = _with_previous_emails(
            updates.where("email_key IS NOT NULL").drop("email"), num_buckets
        )
        run.batches(emails, self._compare, settings=LARGE_STATE_SETTINGS)

    def read(self) -> DataFrame:
        return self._changes.read()

    def _compare(self, emails: DataFrame, batch: Batch) -> None:
        changes = with_previous_row(
            emails, ["id"], ["email_key"], expr("email_key != previous.email_key")
        )
        # A row from the state store sorts after a new row only if the new row arrived out of order.
        events = changes.where("NOT remembered").selectExpr(
            *POSITION_COLUMNS,
            "id",
            "previous.email_key AS old_email",
            "email_key AS new_email",
            "msg_ts AS changed_at",
        )
        _write_after_state_update(self._changes, events, batch)


class EmailLookup:
    """A lookup table of users by normalised email, kept in sync with the upserts by id.

    Entries carry the log position of their message, so messages may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, expected_accounts: int = 0):
        self.expected_accounts = expected_accounts
        schema = f"id string, {_EMAIL_SCHEMA}, username string, removed boolean"
        self._entries = KeyedTable(
            spark,
            f"{path}/entries",
            schema,
            ["email_key", "id"],
            LOG_ORDER,
            COMPACTION_THRESHOLD,
        )
        self._stored = BatchTable(
            spark, f"{path}/stored", "id string, email_key string"
        )

    def build(self, users: DataFrame) -> None:
        """Bootstrap the table from the stored users. Subsequent calls are no-ops."""
        entries = users.select(
            "id", normalise("email").alias("email_key"), "username"
        ).where("email_key IS NOT NULL")
        self._entries.write(
            conform_to_schema(entries, self._entries.schema).sortWithinPartitions(
                "email_key"
            ),
            _STORED_USERS_LABEL,
        )
        self._stored.write(entries.drop("username"), _STORED_USERS_LABEL)

    def run(self, messages: DataFrame, run: Run) -> None:
        updates = account_updates(messages, ["email", "username"]).withColumn(
            "email_key", normalise("email")
        )
        # Seed the state by streaming the stored emails once, as rows without a log position.
        emails = updates.drop("email", "msg_ts").unionByName(
            self._stored.stream(), allowMissingColumns=True
        )
        num_buckets = _resolve_bucket_count(
            messages.sparkSession, run, self.expected_accounts
        )
        run.batches(
            _with_previous_emails(emails, num_buckets),
            self._update,
            settings=LARGE_STATE_SETTINGS,
        )

    def read(self) -> DataFrame:
        return (
            self._entries.read()
            .where("removed IS NOT TRUE")
            .select("email_key", "id", "username")
        )

    def find(self, email: str) -> DataFrame:
        """Return the users with this email. The filter is pushed down to the scan, before versions are merged."""
        return self.read().where(col("email_key") == normalise(lit(email)))

    def _update(self, emails: DataFrame, batch: Batch) -> None:
        accounts = emails.groupBy("id").agg(
            F.max(struct(*LOG_ORDER, "remembered", "email_key", "username")).alias(
                "last"
            ),
            expr("max(IF(remembered, email_key, NULL)) AS remembered_key"),
            expr("max(IF(msg_offset IS NULL, email_key, NULL)) AS stored_key"),
        )
        entries = accounts.selectExpr(
            "id",
            *(f"last.{name}" for name in POSITION_COLUMNS),
            """stack(3, IF(last.remembered OR last.msg_offset IS NULL, NULL, last.email_key), last.username, false,
                        nullif(remembered_key, last.email_key), NULL, true,
                        nullif(nullif(stored_key, remembered_key), last.email_key), NULL, true)
               AS (email_key, username, removed)""",
        )
        entries = entries.where("email_key IS NOT NULL").sortWithinPartitions(
            "email_key"
        )
        _write_after_state_update(self._entries, entries, batch)


def _resolve_bucket_count(spark: SparkSession, run: Run, expected_accounts: int) -> int:
    """Return the checkpoint's initial bucket count, as changing it would hash accounts to the wrong bucket."""
    desired_buckets = max(_MIN_BUCKETS, expected_accounts // _ACCOUNTS_PER_BUCKET)
    return int(
        read_or_create_text(
            spark, run.checkpoint, "account-buckets", str(desired_buckets)
        )
    )


def _with_previous_emails(emails: DataFrame, num_buckets: int) -> DataFrame:
    """Add to each batch the previous email of its accounts from the state store, flagged as ``remembered``."""
    # Pass the email and its position through Python as one JSON string to preserve nulls and large offsets.
    encoded = emails.select(
        "id",
        *(coalesce(name, lit(-(2**63))).alias(name) for name in LOG_ORDER),
        to_json(struct("email_key", *POSITION_COLUMNS)).alias("email"),
    )
    schemas = "id string, email string", "accounts binary"
    previous_emails = (
        encoded.mapInArrow(
            lambda batches: map(_get_latest_per_account, batches), encoded.schema
        )
        .withColumn("bucket", pmod(xxhash64("id"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state, *schemas, "append", GroupStateTimeout.NoTimeout
        )
        .select(
            "id",
            inline(array(from_json("email", _EMAIL_SCHEMA))),
            lit(True).alias("remembered"),
        )
    )
    return emails.withColumn("remembered", lit(False)).unionByName(
        previous_emails, allowMissingColumns=True
    )


def _get_latest_per_account(*parts: pa.RecordBatch) -> pa.RecordBatch:
    latest_first = pa.concat_batches(parts).sort_by(
        [(name, "descending") for name in (*LOG_ORDER, "email")]
    )
    account_codes = latest_first["id"].dictionary_encode(null_encoding="encode").indices
    return latest_first.take(np.unique(account_codes, return_index=True)[1])


def _update_bucket_state(
    bucket: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the previous email of a bucket's incoming accounts, and store the latest email of each in the state."""
    existing = incoming = pa.RecordBatch.from_pylist([], _BUCKET_SCHEMA)
    if state.exists:
        existing = _deserialize_state(*state.get)
    for pdf in arrivals:
        incoming = _get_latest_per_account(
            incoming, pa.record_batch(dict(pdf.items()), schema=_BUCKET_SCHEMA)
        )
    state.update((_serialize_state(_get_latest_per_account(existing, incoming)),))
    yield existing.filter(pc.is_in(existing["id"], incoming["id"])).select(
        ["id", "email"]
    ).to_pandas(use_threads=False)


def _serialize_state(accounts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, accounts.schema, options=options) as writer:
        writer.write_batch(accounts)
    return sink.getvalue().to_pybytes()


def _deserialize_state(serialized: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _write_after_state_update(table: BatchTable, df: DataFrame, batch: Batch) -> None:
    # The state is updated only if the batch is evaluated, and the idempotent write skips a batch it already has.
    with cached(df):
        force_evaluation(df)
        table.write(df, batch.label)
