"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Maximum number of tasks that the rows of one key are spread across.
NUM_SALT_BUCKETS = 1024


def salt_bucket(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS)).cast("int")


def look_up(rows: DataFrame, table: DataFrame, key: str, *spread_by: str) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` that has few rows per ``key``.

    The join key is salted by the ``spread_by`` columns. Lookup rows are replicated only for the salts
    that occur with their key, so rare keys add no overhead. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", salt_bucket(*spread_by))
    replicated_lookup = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
