"""Streaming consumer that parses messages, assigns ids and upserts users into the user table."""

import logging
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rosterflow.functions.ids import random_uuid
from rosterflow.operators.messages import (
    DEFAULT_ID_SALT,
    assign_ids,
    id_from_origin,
    parse_messages,
)
from rosterflow.operators.rows import (
    cached,
    force_evaluation,
    latest_per_key,
    with_reject_reason,
)
from rosterflow.schemas import POSITION_COLUMNS, USER_COLUMNS, VERSION_ORDER
from rosterflow.sources.user_tables import VERSION_COLUMNS, UserTable, register_log
from rosterflow.storage import read_or_create_text
from rosterflow.streaming.audit import Audit
from rosterflow.streaming.quarantine import Quarantine
from rosterflow.streaming.run import Batch, Run

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Consumer:
    """Streams messages into ``table``, reading and parsing each once.

    The latest message per id, in log order, wins. Any message without a valid id, even a malformed one,
    creates a new user unless ``quarantine`` rejects it. A failed write fails its batch, which is
    retried idempotently after a restart.

    Generated ids are derived from the message's log and position. With ``random_ids`` they also depend on a
    random secret stored in the checkpoint. Senders cannot predict such ids, but replaying a log with a new
    checkpoint duplicates its sign-ups.

    ``preview_rows`` prints the first rows of each batch and is off by default because they contain
    personal data. ``after_write`` is called after a batch has written rows, before it is committed.
    """

    table: UserTable
    quarantine: Quarantine | None = None
    audit: Audit | None = None
    preview_rows: int = 0
    id_salt: str = DEFAULT_ID_SALT
    random_ids: bool = False
    after_write: Callable[[Batch], None] | None = None

    def run(self, messages: DataFrame, run: Run) -> None:
        self.table.ensure()
        generated_id = id_from_origin(messages, self.id_salt)
        if self.random_ids:
            secret = read_or_create_text(
                messages.sparkSession,
                run.checkpoint,
                "id-secret",
                secrets.token_hex(32),
            )
            generated_id = random_uuid(secret, generated_id)
        run.batches(
            messages,
            partial(
                self._consume,
                generated_id,
                register_log(self.table, messages, self.id_salt),
            ),
        )

    def _consume(
        self,
        generated_id: Column,
        with_version: Transform,
        messages: DataFrame,
        batch: Batch,
    ) -> None:
        if self.preview_rows:
            self._preview(messages)
        df = assign_ids(parse_messages(messages), generated_id)
        df = with_reject_reason(df, self.quarantine.rules if self.quarantine else {})
        if self.quarantine:
            # Cache so both writes share one parse. Only rejected rows need to keep their raw payload.
            with cached(
                df.withColumn("msg_value", expr("IF(reason IS NULL, NULL, msg_value)"))
            ) as cached_df:
                written = self.quarantine.set_aside(cached_df, batch) | self._upsert(
                    with_version(cached_df), batch
                )
        else:
            written = self._upsert(with_version(df), batch)
        log.info(
            "Batch %d %s", batch.number, "is written" if written else "adds nothing"
        )
        if written and self.after_write:
            self.after_write(batch)

    def _preview(self, messages: DataFrame) -> None:
        with cached(
            messages.orderBy(*POSITION_COLUMNS).limit(self.preview_rows)
        ) as head_df:
            if not head_df.isEmpty():
                parse_messages(head_df).select(*POSITION_COLUMNS, *USER_COLUMNS).show(
                    self.preview_rows, truncate=False
                )

    def _upsert(self, df: DataFrame, batch: Batch) -> bool:
        if not self.audit:
            users = df.filter("reason IS NULL").selectExpr(*VERSION_COLUMNS)
            return self.table.upsert(
                latest_per_key(users, ["id"], VERSION_ORDER), batch.label
            )
        latest_df = self.audit.last_per_user(
            self.audit.count_messages(df, VERSION_COLUMNS)
        )
        observed_df, observation = self.audit.observe(latest_df)
        users = observed_df.filter("reason IS NULL")
        written = self.table.upsert(users, batch.label)
        if not written:
            force_evaluation(
                users
            )  # A previous attempt may have written the users but not the audit row.
        self.audit.record(batch, observation)
        return written
