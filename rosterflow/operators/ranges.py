"""Point-in-interval range joins for ranges of any length, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    shiftleft,
    shiftright,
)

_BLOCK_BITS = 7
_BLOCK_WIDTH = 1 << _BLOCK_BITS


def range_join_min(points: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Join each point to the minimum ``value`` of the ranges that contain it; drop unmatched points.

    ``points`` has distinct rows with ``key`` and ``at``. ``ranges`` has ``key``, ``value`` and the
    inclusive bounds ``low`` and ``high``; ranges can overlap and have any length.

    A range is joined directly only in the two 128-position blocks that contain its endpoints. The full
    blocks between them form a range over block indices, which is joined recursively. Each range thus
    costs two rows per level regardless of length, and no join key has more than 128 points.
    """
    ranges = ranges.filter("low <= high")
    max_block_span = ranges.agg(
        F.max(shiftright("high", _BLOCK_BITS) - shiftright("low", _BLOCK_BITS))
    ).first()[0]
    return _range_join_by_block(points, ranges, key, max_block_span or 0)


def _range_join_by_block(
    points: DataFrame, ranges: DataFrame, key: str, max_block_span: int
) -> DataFrame:
    first_block = shiftright("low", _BLOCK_BITS)
    last_block = shiftright("high", _BLOCK_BITS)
    block_start = shiftleft("block", _BLOCK_BITS)
    block_end = block_start + (_BLOCK_WIDTH - 1)
    points = points.withColumn("block", shiftright("at", _BLOCK_BITS))
    segments = ranges.withColumn(
        "block", explode(array_distinct(array(first_block, last_block)))
    ).withColumns(
        {"low": greatest("low", block_start), "high": least("high", block_end)}
    )
    if max_block_span > 1:
        point_blocks = points.select(key, col("block").alias("at")).distinct()
        inner_ranges = ranges.withColumns(
            {"low": first_block + 1, "high": last_block - 1}
        ).filter("low <= high")
        covered_blocks = _range_join_by_block(
            point_blocks, inner_ranges, key, -(-(max_block_span - 2) // _BLOCK_WIDTH)
        )
        full_blocks = covered_blocks.withColumnRenamed("at", "block").withColumns(
            {"low": block_start, "high": block_end}
        )
        segments = segments.unionByName(full_blocks)
    segments = segments.groupBy(key, "block", "low", "high").agg(
        F.min("value").alias("value")
    )
    return (
        points.join(segments, [key, "block"])
        .filter("at BETWEEN low AND high")
        .groupBy(*points.columns)
        .agg(F.min("value").alias("value"))
        .drop("block")
    )
