"""Quarantine for invalid messages, so that they neither fail a batch nor overwrite a user."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from rosterflow.operators.rows import conform_to_schema
from rosterflow.schemas import MESSAGE_SCHEMA
from rosterflow.sources.batches import BatchTable
from rosterflow.streaming.run import Batch


def default_rules() -> dict[str, Column]:
    """Return the default validation rules: a message must parse as an object and have an email."""
    return {"unreadable": col("form") == "object", "no_email": isnotnull("email")}


class Quarantine:
    """Validation rules and a table of the messages that failed one, stored raw so that they can be replayed.

    ``rules`` maps a rejection reason to the condition that a valid message meets. Conditions can use the
    message columns, ``form``, ``raw_id``, ``supplied_id`` and the user fields.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Mapping[str, Column]):
        self.rules = rules
        self._table = BatchTable(spark, path, f"{MESSAGE_SCHEMA}, reason string")

    def set_aside(self, validated: DataFrame, batch: Batch) -> bool:
        """Store the messages that have a ``reason``. Return False if there are none or the batch has run before."""
        return self._table.write(
            conform_to_schema(
                validated.filter("reason IS NOT NULL"), self._table.schema
            ),
            batch.label,
        )

    def read(self) -> DataFrame:
        return self._table.read()
