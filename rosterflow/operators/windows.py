"""Window operations that stay parallel on heavily skewed keys.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which does not scale to a topic
partition or a high-volume account. These operators split each key into blocks, process the blocks
independently, and combine only one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    struct,
)

from rosterflow.operators.joins import salt_bucket
from rosterflow.schemas import LOG_ORDER
from rosterflow.session import get_shuffle_partitions

# A block spans 4,096 offsets, so it holds at most that many messages of a topic partition.
BLOCK_BITS = 12

Aggregate = Callable[[Column | str], Column]


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the rows ``before`` or ``after`` the current row."""

    aggregate: Aggregate
    value: Column | str
    side: Literal["before", "after"] = "before"


def offset_block() -> Column:
    """Return the block number of ``msg_offset``. Null offsets map to a block that sorts first."""
    return expr(f"coalesce(shiftright(msg_offset, {BLOCK_BITS}), {-(2**63)}L)")


def with_previous_row(
    messages: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Add a ``previous`` struct with ``value_cols`` from the preceding row of the same key, in log order.

    Returns the rows that have a predecessor and satisfy ``condition``. The first window resolves rows
    within a block, so only matching rows and each block's first and last row reach the second shuffle.
    """
    values = struct(*value_cols)
    block_window = Window.partitionBy(*key_cols, "_block").orderBy(*LOG_ORDER)
    is_boundary = (
        lag(values).over(block_window).isNull()
        | lead(values).over(block_window).isNull()
    )
    scope_window = Window.partitionBy(*key_cols, "_scope").orderBy(*LOG_ORDER)
    return (
        messages.withColumn("_block", offset_block())
        .withColumns(
            {"previous": lag(values).over(block_window), "_is_end": is_boundary}
        )
        .filter(col("_is_end") | condition)
        .withColumn("_scope", expr("IF(_is_end, NULL, _block)"))
        .withColumn("previous", coalesce("previous", lag(values).over(scope_window)))
        .filter(isnotnull("previous") & condition)
        .drop("_block", "_is_end", "_scope")
    )


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per key, ordered by ``msg_offset`` with ``ties`` as tiebreakers.

    The current row is excluded, and an aggregate over no values is null. ``df`` is evaluated twice,
    once only for the per-block aggregates, so it should be cheap to compute.
    """
    with_blocks = df.withColumn("_block", offset_block())
    block_aggregates = with_blocks.groupBy(*key_cols, "_block").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_block_exprs, merged_exprs = {}, {}
    for name, (aggregate, value, side) in aggregates.items():
        cross_block_exprs[name] = aggregate(name).over(
            _exclusive_window(key_cols, ["_block"], side)
        )
        within_block = aggregate(value).over(
            _exclusive_window([*key_cols, "_block"], ["msg_offset", *ties], side)
        )
        merged_exprs[name] = _MERGE_FUNCTIONS[aggregate](col(name), within_block)
    # Offsets compress so well that, without an explicit count, AQE would coalesce too many blocks into one task.
    repartitioned = with_blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *key_cols, "_block"
    )
    return (
        repartitioned.join(
            block_aggregates.withColumns(cross_block_exprs), [*key_cols, "_block"]
        )
        .withColumns(merged_exprs)
        .drop("_block")
    )


def find_duplicate_groups(
    df: DataFrame, key_cols: Sequence[str], member: str, rank: Column | str
) -> DataFrame:
    """Return rows with a duplicate key, adding the group's ``size`` and minimum rank (``least``).

    Group statistics use a regular aggregate with map-side partial aggregation. For the join back, each
    group is salted by ``member`` into a bounded number of buckets, and its statistics are replicated only
    to the salts it uses. Neither step shuffles a large group to a single task. Null keys never match.
    """
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key_cols)
    salted = df.filter(key_not_null).withColumn("_salt", salt_bucket(member))
    group_stats = (
        salted.groupBy(*key_cols)
        .agg(
            count("*").alias("size"),
            F.min(rank).alias("least"),
            collect_set("_salt").alias("_salt"),
        )
        .filter("size > 1")
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(group_stats, [*key_cols, "_salt"]).drop("_salt")


def _exclusive_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], side: str
) -> WindowSpec:
    direction = asc if side == "before" else desc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _add, F.min: least, F.max: greatest}
