"""Range partitioning of a table by an integer id, without evaluating its other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    percentile_approx,
    split,
    when,
)


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the minimum ``key`` of each of up to ``num_ranges`` ranges with similar row counts, ascending."""
    keys = df.select(col(key).cast("long").alias("key")).filter("key IS NOT NULL")
    probabilities = _literal_array(
        [i / num_ranges for i in range(num_ranges)], "double"
    )
    quantiles = keys.agg(
        percentile_approx("key", probabilities, max(10_000, 10 * num_ranges))
    ).first()[0]
    if not quantiles:
        return []
    # Quantiles are computed in floating point, so a very large one may not match an actual key.
    bucketed_keys = keys.withColumn(
        "range", range_partition_id(col("key"), sorted(set(quantiles)))
    )
    return sorted(
        min_key for _, min_key in bucketed_keys.groupBy("range").min("key").collect()
    )


def range_partition_id(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the last lower bound <= ``key``, or 0 if there is none or ``key`` is null."""
    if len(lower_bounds) < 2:
        return lit(0)
    bounds = _literal_array(lower_bounds, "long")
    steps = array(
        *(
            lit(1 << exponent)
            for exponent in reversed(range(len(lower_bounds).bit_length()))
        )
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )


def _literal_array(values: Sequence[float], element_type: str) -> Column:
    # Use a single string literal: ``lit`` on a list would create one expression per element.
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
