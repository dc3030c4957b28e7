"""Health reports for the profile API: request funnel and outage detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    spark_partition_id,
    struct,
    when,
)

from rosterflow.operators.responses import (
    REJECT_REASONS,
    validate_responses,
    request_failed,
)
from rosterflow.sources.tables import read_table

MIN_OUTAGE_FAILURES = 3

_FUNNEL_STAGES = ("unanswered", *REJECT_REASONS, "accepted")


def build_request_funnel(
    runs: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each run's planned requests and how many ended at each funnel stage."""
    outcomes = validate_responses(responses).selectExpr(
        "request_id", "coalesce(reason, 'accepted') AS stage"
    )
    stage_counts = (
        requests.join(outcomes.distinct(), "request_id", "left")
        .fillna("unanswered", ["stage"])
        .groupBy("run_id")
        .agg(
            count("*").alias("planned"),
            *(expr(f"count_if(stage = '{s}') AS {s}") for s in _FUNNEL_STAGES),
        )
    )
    return (
        runs.select("run_id", "run_date", "run_state")
        .join(stage_counts, "run_id", "left")
        .fillna(0)
    )


def poll_run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each polling run's requests dropped out before reaching the topic.

    The producer silently skips invalid responses, so a run can appear healthy yet publish few messages.
    Returns one row per run. Each planned request is counted at the first stage it failed, or as
    ``accepted``, so the stages sum to ``planned``.
    """
    table_names = ("poll_runs", "api_requests", "api_responses")
    return build_request_funnel(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def find_failure_streaks(
    responses: DataFrame,
    min_failures: int = MIN_OUTAGE_FAILURES,
    slices: int | None = None,
) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed responses in each run.

    Responses are range-partitioned evenly into ``slices`` partitions (chosen by Spark by default),
    regardless of run size. Each streak, including the success that ends it, is aggregated within its
    partition. Only the first and last streak of each partition are grouped per run to be merged.
    """
    order_cols = ("run_id", "fetched_at", "request_id")
    outcomes = responses.select(
        *order_cols,
        request_failed().alias("failed"),
        isnull("status").alias("no_answer"),
    )
    partitioned = outcomes.repartitionByRange(
        *filter(None, [slices]), *order_cols
    ).distinct()
    failure = when(col("failed"), struct("fetched_at", "request_id"))
    partial_streaks = (
        partitioned.withColumns(
            {
                "slice": spark_partition_id(),
                "recovered_at": expr("IF(failed, NULL, fetched_at)"),
            }
        )
        .withColumn(
            "piece",
            _count_prior_recoveries(["run_id", "slice"], ["fetched_at", "request_id"]),
        )
        .groupBy("run_id", "slice", "piece")
        .agg(
            *_streak_aggregates(
                failure,
                failure["fetched_at"],
                expr("int(failed)"),
                expr("int(no_answer)"),
            )
        )
        .withColumn("scope", expr("IF(piece = 0 OR recovered_at IS NULL, NULL, slice)"))
        .filter(isnull("scope") | (col("failures") >= min_failures))
    )
    return (
        partial_streaks.withColumn(
            "streak", _count_prior_recoveries(["run_id", "scope"], ["slice", "piece"])
        )
        .groupBy("run_id", "scope", "streak")
        .agg(*_streak_aggregates("first", "ended_at", "failures", "transport_failures"))
        .filter(col("failures") >= min_failures)
        .selectExpr(
            "run_id",
            "first.request_id AS first_request_id",
            "first.fetched_at AS started_at",
            "ended_at",
            "failures",
            "transport_failures",
            "recovered_at",
        )
    )


def _count_prior_recoveries(partition_cols: list[str], order_cols: list[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return count("recovered_at").over(preceding_window)


def _streak_aggregates(
    first_failure: Column | str,
    ended_at: Column | str,
    failures: Column | str,
    transport_failures: Column | str,
) -> list[Column]:
    return [
        F.min(first_failure).alias("first"),
        F.max(ended_at).alias("ended_at"),
        F.sum(failures).alias("failures"),
        F.sum(transport_failures).alias("transport_failures"),
        F.max("recovered_at").alias("recovered_at"),
    ]


def api_outages(
    spark: SparkSession, data_dir: str, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Detect API outages and their recovery times.

    An outage is ``min_failures`` or more consecutive requests in one run with no response or an error
    status. Returns one row per outage; ``recovered_at`` is null if it lasted until the run ended.
    """
    return find_failure_streaks(
        read_table(spark, data_dir, "api_responses"), min_failures
    )
