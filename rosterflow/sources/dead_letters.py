"""Dead-letter handling for messages the broker would reject, so they cannot block a producer indefinitely."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, octet_length

from rosterflow.operators.rows import cached, conform_to_schema, with_reject_reason
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.topics import Topic

# Kafka's default message size limit is about 1 MiB. This leaves room for the key, headers and framing.
MAX_VALUE_BYTES = 1_000_000

_SCHEMA = "request_id bigint, reason string, msg_key binary, msg_value binary"


class TopicWithDeadLetters:
    """A topic wrapper that routes values larger than ``max_value_bytes`` to a dead-letter table, untruncated.

    Spark's Kafka sink fails the whole batch if one message is rejected, and would fail again on every
    restart. The limit is therefore enforced before sending, and must not exceed the broker's limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        path: str,
        max_value_bytes: int = MAX_VALUE_BYTES,
    ):
        self.topic = topic
        self.dead_letters = BatchTable(spark, path, _SCHEMA)
        self.max_value_bytes = max_value_bytes

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        within_size_limit = isnull("msg_value") | (
            octet_length("msg_value") <= self.max_value_bytes
        )
        with cached(
            with_reject_reason(messages, {"too_large": within_size_limit})
        ) as validated:
            rejected = validated.filter("reason IS NOT NULL").withColumnRenamed(
                "sequence", "request_id"
            )
            rejected = conform_to_schema(rejected, self.dead_letters.schema)
            if label is None:
                rejected = rejected.join(
                    self.dead_letters.read(), "request_id", "left_anti"
                )
            self.dead_letters.write(rejected, label)
            self.topic.append(validated.filter("reason IS NULL").drop("reason"), label)

    def read(self, skip_before: Mapping[int, int] | None = None) -> DataFrame:
        return self.topic.read(skip_before)

    def stream(self, in_log_order: bool = False) -> DataFrame:
        return self.topic.stream(in_log_order)
