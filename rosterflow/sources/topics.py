"""Topic implementations: Kafka, and a file-based substitute for environments without a broker.

Reads return the ``MESSAGE_SCHEMA`` columns plus ``origin``. Writes require ``msg_value`` and optionally
accept ``msg_key``, ``origin`` and ``sequence``. Both implementations tag their output with the log
identity, so a recreated topic is never mistaken for its predecessor.
"""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    expr,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from rosterflow.operators.messages import filter_by_topic, with_log_identity
from rosterflow.operators.rows import conform_to_schema
from rosterflow.schemas import MESSAGE_SCHEMA, ORIGIN_TYPE, USER_TOPIC
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.tables import UNLIMITED_BATCH_OPTIONS
from rosterflow.storage import (
    exists,
    is_file,
    list_names_descending,
    read_or_create_text,
)

KAFKA_SCHEME = "kafka://"
PROBE_TOPIC = "test_topic"

# By default Spark reads each Kafka partition in one task. Allow splitting, as partitions can be heavily skewed.
KAFKA_CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "maxRecordsPerPartition": "500000",
    "includeHeaders": "true",
}

# Wait for all replicas, and keep one request in flight so that a retry cannot reorder messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.request.timeout.ms": "10000",
}

_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}

_TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, origin {ORIGIN_TYPE}"
_IDENTITY_FILE = "_identity"


class Topic(Protocol):
    def append(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages. If they have a ``sequence``, retrying with the same label creates no duplicate users."""

    def read(self, skip_before: Mapping[int, int] | None = None) -> DataFrame:
        """Read all retained messages. Implementations may skip each partition's offsets below ``skip_before``."""

    def stream(self, in_log_order: bool = False) -> DataFrame:
        """Stream the topic from its earliest offset, unless resuming from a checkpoint.

        With ``in_log_order``, each partition's offset order is preserved across micro-batches.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once, so the ``origin`` header carries each message's origin, falling back to its
    label and sequence number. The consumer uses it to assign the same id to all duplicates.
    """

    spark: SparkSession
    servers: str
    name: str = USER_TOPIC
    max_offsets_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        default_origin = struct(
            lit(label or uuid.uuid4().hex),
            lit(self.name),
            lit(0),
            "sequence",
            lit(None),
        )
        origin = coalesce(
            "origin", when(isnotnull("sequence"), default_origin.cast(ORIGIN_TYPE))
        )
        header = struct(
            lit("origin").alias("key"), to_json(origin).cast("binary").alias("value")
        )
        records = conform_to_schema(
            messages,
            f"msg_key binary, msg_value binary, sequence bigint, origin {ORIGIN_TYPE}",
        )
        records = records.select(
            "msg_key", "msg_value", when(origin.isNotNull(), array(header))
        )
        options = self._options({"topic": self.name, **KAFKA_PRODUCER_OPTIONS})
        records.toDF("key", "value", "headers").write.save(
            format="kafka", mode="append", **options
        )

    def read(self, skip_before: Mapping[int, int] | None = None) -> DataFrame:
        if not skip_before:
            return self._load(self.spark.read, {})
        # The connector requires an offset for every partition; -2 means earliest.
        offsets = {
            p: skip_before.get(p, -2)
            for p in range(len(self._description().partitions()))
        }
        return self._load(
            self.spark.read, {"startingOffsets": json.dumps({self.name: offsets})}
        )

    def stream(self, in_log_order: bool = False) -> DataFrame:
        limit = self.max_offsets_per_batch
        return self._load(
            self.spark.readStream, {"maxOffsetsPerTrigger": str(limit)} if limit else {}
        )

    def _load(self, reader, extra_options: Mapping[str, str]) -> DataFrame:
        options = self._options(
            {"subscribe": self.name, **KAFKA_CONSUMER_OPTIONS, **extra_options}
        )
        origin = from_json(
            expr("string(get(filter(headers, h -> h.key = 'origin'), 0).value)"),
            ORIGIN_TYPE,
        )
        records = (
            reader.load(format="kafka", **options)
            .withColumn("origin", origin)
            .drop("headers")
        )
        return with_log_identity(
            records.withColumnsRenamed(_KAFKA_COLUMNS),
            self._description().topicId().toString(),
        )

    def _description(self):
        """Fetch topic metadata with the connector's bundled AdminClient, since Spark has no API for it."""
        options = self._options({}).items()
        admin_config = {
            key.removeprefix("kafka."): value
            for key, value in options
            if key.startswith("kafka.")
        }
        with closing(
            self.spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
                admin_config
            )
        ) as admin:
            return admin.describeTopics([self.name]).allTopicNames().get()[self.name]

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


class FolderTopic:
    """A topic stored as Parquet files.

    Without a broker, offsets are assigned on write. Messages with a ``sequence`` number use it as their
    offset in partition 0. A labelled batch must use new sequence numbers; unlabelled batches are
    deduplicated against existing offsets. Messages without a sequence number are appended to partition 1,
    after its highest offset. Partitions are purely logical and do not limit parallelism.

    A topic that starts empty generates an ``identity``, unless one is supplied, and persists it in its folder.
    An externally written log has no identity.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = USER_TOPIC,
        max_files_per_batch: int | None = None,
        identity: str | None = None,
    ):
        self.name = name
        self.max_files_per_batch = max_files_per_batch
        self._log = BatchTable(spark, path, _TOPIC_SCHEMA)
        self._first_identity = identity

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        if "sequence" in messages.columns:
            partition, offset = 0, col("sequence")
            if label is None and self._log.has_batches():
                existing_offsets = (
                    self.read()
                    .filter("msg_partition = 0")
                    .selectExpr("msg_offset AS sequence")
                )
                messages = messages.join(existing_offsets, "sequence", "left_anti")
        else:
            max_offset = (
                self.read()
                .filter("msg_partition = 1")
                .agg(F.max("msg_offset"))
                .first()[0]
            )
            partition = 1
            offset = monotonically_increasing_id() + (
                0 if max_offset is None else max_offset + 1
            )
        position = {"msg_partition": lit(partition), "msg_offset": offset}
        self.append_placed(
            messages.withColumns(
                {**position, "msg_ts": current_timestamp(), "ts_type": lit(0)}
            ),
            label,
        )

    def append_placed(self, messages: DataFrame, label: str | None = None) -> None:
        """Append messages with preassigned timestamps, partitions and offsets. The positions must be unused."""
        self._identity()
        self._log.write(
            conform_to_schema(
                messages.withColumn("topic", lit(self.name)), _TOPIC_SCHEMA
            ),
            label,
        )

    def read(self, skip_before: Mapping[int, int] | None = None) -> DataFrame:
        identity = self._identity() if exists(self._log.spark, self._log.path) else ""
        return with_log_identity(filter_by_topic(self._log.read(), self.name), identity)

    def stream(self, in_log_order: bool = False) -> DataFrame:
        options = (
            UNLIMITED_BATCH_OPTIONS
            if in_log_order
            else {"maxFilesPerTrigger": self.max_files_per_batch}
        )
        return with_log_identity(
            filter_by_topic(self._log.stream(**options), self.name), self._identity()
        )

    def _identity(self) -> str:
        spark, path = self._log.spark, self._log.path
        has_messages = is_file(spark, path) or next(
            list_names_descending(spark, path, "[!_.]*"), None
        )
        if has_messages and not exists(spark, f"{path}/{_IDENTITY_FILE}"):
            return ""
        return read_or_create_text(
            spark, path, _IDENTITY_FILE, self._first_identity or uuid.uuid4().hex
        )


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = USER_TOPIC,
    max_per_batch: int | None = None,
) -> Topic:
    """Open the topic at ``kafka://HOST:PORT`` or a folder. ``max_per_batch`` limits offsets or files, respectively."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(KAFKA_SCHEME), name, max_per_batch
        )
    return FolderTopic(spark, address, name, max_per_batch)


def send_probe(spark: SparkSession, address: str) -> None:
    """Send one message to the probe topic from an executor. Raises if the write fails."""
    probe = spark.range(0, 1, numPartitions=1).select(
        lit(b"Test message").alias("msg_value")
    )
    open_topic(spark, address, PROBE_TOPIC).append(probe)
