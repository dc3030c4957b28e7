"""Helpers to build the CLI's SparkSession and determine the parallelism of any session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession configured for these jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("rosterflow").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles Spark cannot size itself, from the config or core count."""
    for config_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS_KEY,
    ):
        if config_value := spark.conf.get(config_key, None):
            return int(config_value)
    cores = spark.sparkContext.defaultParallelism
    # On a cluster the executors may not have started yet, so use Spark's default as a lower bound.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )
