"""Replay of a stored log as a stream, in chunks: in two halves, by day, or by offset range."""

import math
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.functions.dates import utc_day
from rosterflow.operators.key_ranges import range_partition_id, compute_range_boundaries
from rosterflow.schemas import LOG_ORDER, MESSAGE_SCHEMA
from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.tables import (
    UNLIMITED_BATCH_OPTIONS,
    read_table,
    stream_messages,
    stream_parquet,
    stream_table,
)
from rosterflow.storage import (
    PARQUET_OPTIONS,
    exists,
    make_folder,
    list_names_descending,
    rename,
)
from rosterflow.streaming.run import Batch, Drain, Run

_MESSAGES_PER_TASK = 250_000
_MIN_FILE_ROWS = 4096
_FILES_PER_TASK = 32


def split_log_stream(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return two streams for one checkpoint: the log up to its middle offset, and the complete log.

    No data is copied. Both streams have one source per half over the same files, and in the first
    stream the glob filter of the upper half matches no files. Without ``topic``, all topics are read.
    """
    topic_filter = lit(True) if topic is None else col("topic") == topic
    log = read_table(spark, data_dir, "topic_messages").filter(topic_filter)
    min_offset, last_position = log.agg(
        F.min("msg_offset"), F.max(struct(*LOG_ORDER))
    ).first()
    max_offset, last_partition = last_position or (0, 0)
    # The last message always belongs to the upper half, even if all offsets are equal.
    is_last = (col("msg_offset") == max_offset) & (
        col("msg_partition") == last_partition
    )
    is_lower = (col("msg_offset") <= ((min_offset or 0) + max_offset) // 2) & ~is_last

    def build_stream(upper_glob: str) -> DataFrame:
        lower = stream_table(spark, data_dir, "topic_messages").filter(is_lower)
        upper = stream_table(
            spark, data_dir, "topic_messages", pathGlobFilter=upper_glob
        ).filter(~is_lower)
        return lower.union(upper).filter(topic_filter)

    return build_stream("_none"), build_stream("*")


class Replay:
    """A streaming source for a log, and the schedule that replays it as one micro-batch per chunk.

    A single pass, without a shuffle, copies the log into one folder per chunk. A chunk is delivered by
    moving its folder into the stream's source directory, so a failure affects only the chunk in progress.
    """

    def __init__(self, spark: SparkSession, replay_dir: str):
        self._spark = spark
        self._waiting = f"{replay_dir}/waiting"
        self._delivered = f"{replay_dir}/delivered"
        make_folder(spark, self._delivered)

    @classmethod
    def by_day(cls, log: DataFrame, replay_dir: str) -> "Replay":
        """Create a replay with one chunk per UTC day."""
        replay = cls(log.sparkSession, replay_dir)
        replay._add(0, log, utc_day("msg_ts"), log.count() // _FILES_PER_TASK)
        return replay

    @classmethod
    def in_log_order(
        cls,
        spark: SparkSession,
        data_dir: str,
        replay_dir: str,
        messages_per_batch: int | None = None,
    ) -> "Replay":
        """Create a replay of the user topic in ascending offset ranges, regardless of file order.

        A range holds about ``messages_per_batch``, which by default scales with the shuffle partition count.
        When ``replay_dir`` is reused, only new files are added, and these must hold later offsets.
        """
        replay = cls(spark, replay_dir)
        add_ranges = partial(
            replay._add_ranges,
            messages_per_batch or _MESSAGES_PER_TASK * get_shuffle_partitions(spark),
        )
        Run(f"{replay_dir}/checkpoint", Drain()).batches(
            stream_messages(spark, data_dir, in_log_order=True), add_ranges
        )
        return replay

    def stream(self) -> DataFrame:
        options = {"recursiveFileLookup": True, **UNLIMITED_BATCH_OPTIONS}
        return stream_parquet(self._spark, self._delivered, MESSAGE_SCHEMA, **options)

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(processingTime="0 seconds")

    def wait(self, query: StreamingQuery) -> None:
        query.processAllAvailable()
        for batch_dir in sorted(
            list_names_descending(self._spark, self._waiting, "[0-9]*")
        ):
            make_folder(self._spark, f"{self._delivered}/{batch_dir}")
            for chunk_dir in sorted(
                list_names_descending(
                    self._spark, f"{self._waiting}/{batch_dir}", "instalment=*"
                )
            ):
                rename(
                    self._spark,
                    f"{self._waiting}/{batch_dir}/{chunk_dir}",
                    f"{self._delivered}/{batch_dir}/{chunk_dir}",
                )
                query.processAllAvailable()

    def _add_ranges(
        self, messages_per_batch: int, log: DataFrame, batch: Batch
    ) -> None:
        if num_ranges := math.ceil(log.count() / messages_per_batch):
            range_id = range_partition_id(
                col("msg_offset"),
                compute_range_boundaries(log, "msg_offset", num_ranges),
            )
            self._add(
                batch.number,
                log,
                lpad(range_id.cast("string"), 10, "0"),
                messages_per_batch,
            )

    def _add(
        self, batch_id: int, log: DataFrame, chunk_key: Column, expected_chunk_size: int
    ) -> None:
        target_dir = f"{self._waiting}/{batch_id:010d}"
        staging_dir = f"{self._waiting}/_staging-{uuid.uuid4().hex}"
        if exists(self._spark, target_dir):
            return
        # Cap the file size: in a sorted log, a chunk could otherwise land in a single file and be read by one task.
        rows_per_file = max(
            _MIN_FILE_ROWS, expected_chunk_size // get_shuffle_partitions(self._spark)
        )
        writer = log.withColumn("instalment", chunk_key).write.options(
            **PARQUET_OPTIONS
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, partitionBy="instalment"
        )
        rename(self._spark, staging_dir, target_dir)
