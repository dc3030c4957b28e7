"""A distributed Bloom filter stored as a table of 4 KB shards, so it need not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    coalesce,
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

_SHARD_BITS = 4096 * 8  # The size of Spark's bitmaps.
_BITS_PER_KEY = 16
_NUM_HASHES = 8  # With 16 bits per key, the false positive rate is about 0.06%.


def build_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for ``capacity`` keys at two bytes each, as rows of ``shard`` and ``bits``."""
    num_shards = max(1, -(-capacity * _BITS_PER_KEY // _SHARD_BITS))
    bitmaps = (
        df.select(xxhash64(key).alias("_hash"))
        .distinct()
        .withColumn("shard", _shard_id(num_shards))
        # Shuffling hashes is far cheaper than shuffling one nearly empty bitmap per task and shard.
        .repartition("shard")
        .select("shard", explode(_bit_positions()).alias("position"))
        .groupBy("shard")
        .agg(bitmap_construct_agg("position").alias("bits"))
    )
    return (
        df.sparkSession.range(num_shards).toDF("shard").join(bitmaps, "shard", "left")
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false only if ``key`` is definitely not in the filter."""

    def is_bit_set(position: Column) -> Column:
        byte = substr(col("bits"), shiftright(position, 3) + 1, lit(1))
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

    return (
        df.withColumn("_hash", xxhash64(key))
        .withColumn("shard", _shard_id(bloom_filter.count()))
        .join(bloom_filter, "shard")
        .select(
            *df.columns,
            coalesce(forall(_bit_positions(), is_bit_set), lit(False)).alias(
                output_col
            ),
        )
    )


def _shard_id(num_shards: int) -> Column:
    return pmod("_hash", lit(num_shards))


def _bit_positions() -> Column:
    return array(
        *(
            expr(f"pmod(xxhash64({seed}, _hash), {_SHARD_BITS})")
            for seed in range(_NUM_HASHES)
        )
    )
