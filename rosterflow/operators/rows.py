"""General row-level operators: schema conformance, rule validation and deduplication."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, when
from pyspark.sql.types import StructType


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a regular column's expression into every pushed-down filter, so a JSON parse
    would run once per condition. A single-element ``explode`` blocks that predicate pushdown.
    """
    return rows.withColumn(name, explode(array(value)))


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row and discard the output."""
    rows.write.save(format="noop", mode="append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so that it is read and parsed only once across jobs."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns by name to match ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)
    casts = []
    for field in StructType.fromDDL(schema):
        source = f"`{field.name}`" if field.name in existing_columns else "NULL"
        casts.append(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return rows.selectExpr(*casts)


def with_reject_reason(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reason``: the name of the first rule whose condition is false or null, or null if all pass."""
    violations = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return rows.withColumn("reason", coalesce(*violations, lit(None).cast("string")))


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order``; nulls sort first.

    Spark deduplicates within each task before the shuffle (a partial ``WindowGroupLimit`` in the
    plan), so a hot key shuffles only one row per task.
    """
    order_by_desc = ", ".join(f"`{name}` DESC" for name in order)
    rank = f"row_number() OVER (PARTITION BY {_quote_columns(key)} ORDER BY {order_by_desc}) AS _rank"
    return rows.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def latest_with_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Like :func:`latest_per_key`, but compute the columns in ``agg_exprs`` as SQL aggregates per key."""
    value_columns = _quote_columns(
        [name for name in rows.columns if name not in key and name not in agg_exprs]
    )
    latest_row = F.expr(
        f"max_by(struct({value_columns}), struct({_quote_columns(order)})) AS _winner"
    )
    aggregates = F.expr(
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in agg_exprs.items())}) AS _totals"
    )
    return (
        rows.groupBy(*key)
        .agg(latest_row, aggregates)
        .selectExpr(*key, "_winner.*", "_totals.*")
    )


def non_null_value_by(
    agg_fn: Literal["min", "max"], name: str, order: Sequence[str]
) -> Column:
    """Return an aggregate for the first (``min``) or last (``max``) non-null value of ``name`` by ``order``."""
    return F.expr(
        f"{agg_fn}(IF(`{name}` IS NULL, NULL, struct({_quote_columns([*order, name])}))).`{name}` AS `{name}`"
    )


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
