"""Readers for the input tables in a data directory. Each is a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.messages import filter_by_topic
from rosterflow.schemas import TABLE_SCHEMAS
from rosterflow.session import get_shuffle_partitions
from rosterflow.storage import is_file

# Stream options that process all available files in a single micro-batch.
UNLIMITED_BATCH_OPTIONS = {"maxBytesPerTrigger": None}

_BATCH_BYTES_PER_TASK = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], **options
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained messages of the user topic."""
    return filter_by_topic(read_table(spark, data_dir, "topic_messages"))


def stream_messages(
    spark: SparkSession, data_dir: str, in_log_order: bool = False
) -> DataFrame:
    """Stream the retained messages of the user topic.

    Offsets may be out of order across files, so ``in_log_order`` reads all available files in a single
    micro-batch. Files that arrive later must contain higher offsets.
    """
    options = UNLIMITED_BATCH_OPTIONS if in_log_order else {}
    return filter_by_topic(stream_table(spark, data_dir, "topic_messages", **options))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet data from a folder or a single file.

    Unless ``options`` sets another limit, a backlog is split into micro-batches sized by the shuffle
    partition count, so a failure reprocesses one batch rather than the whole backlog.
    """
    if is_file(spark, path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    if not options.get("maxFilesPerTrigger"):
        options.setdefault(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
        )
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.readStream.schema(schema).options(**reader_options).parquet(path)
