"""Streaming deduplication and watermark helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from rosterflow.operators.joins import NUM_SALT_BUCKETS


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, across micro-batches and restarts.

    Unlike aggregation, streaming deduplication has no map-side combine, so a hot key would overload one
    task. Rows are therefore first deduplicated with a salt derived from the input partition. State is
    retained indefinitely unless ``key_columns`` includes a watermarked column.
    """
    salted_df = stream.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )


def with_watermark(
    stream: DataFrame, time_column: str, max_delay: str | None
) -> DataFrame:
    """Apply a watermark if ``max_delay`` (e.g. ``"3 days"``) is set, bounding state but dropping late rows."""
    return stream.withWatermark(time_column, max_delay) if max_delay else stream
