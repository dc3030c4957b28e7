"""Event-time streaming aggregations, stored in tables that are updated by each micro-batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    window,
)

from rosterflow.functions.address import extract_address_component
from rosterflow.functions.dates import utc_hour
from rosterflow.operators.messages import signups
from rosterflow.operators.responses import request_failed
from rosterflow.operators.rows import force_evaluation
from rosterflow.sources.batches import COMPACTION_THRESHOLD, KeyedTable
from rosterflow.streaming.copies import deduplicate_stream, with_watermark
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Batch, Run


class StreamingAggregate:
    """The materialized result of a streaming aggregation. Each micro-batch upserts only the changed groups."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._table = KeyedTable(
            spark,
            path,
            f"{schema}, update_no bigint",
            key,
            ["update_no"],
            COMPACTION_THRESHOLD,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("update_no")

    def _follow(
        self,
        aggregated_df: DataFrame,
        run: Run,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        run.batches(aggregated_df, self._update, "update", settings)

    def _update(self, updates: DataFrame, batch: Batch) -> None:
        update_no = lit(self._table.next_number()).cast("bigint")
        if not self._table.write(
            updates.withColumn("update_no", update_no), batch.label
        ):
            force_evaluation(
                updates
            )  # A previous attempt wrote these rows, but state commits only on evaluation.


class HourlySignups(StreamingAggregate):
    """Counts sign-ups per hour and country. State is small enough to accept late data without a watermark."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "hour_start timestamp, country string, signups bigint, without_email bigint"
        )
        super().__init__(spark, path, schema, ["hour_start", "country"])

    def run(self, messages: DataFrame, run: Run) -> None:
        country = coalesce(
            extract_address_component("address", "country"), lit("unknown")
        )
        counts = (
            signups(messages)
            .groupBy(utc_hour("msg_ts").alias("hour_start"), country.alias("country"))
            .agg(
                count("*").alias("signups"),
                count_if(isnull("email")).alias("without_email"),
            )
        )
        self._follow(counts, run)


class ApiErrorRate(StreamingAggregate):
    """Tracks API failure rate and mean response time over 60-second windows that slide every 15 seconds."""

    def __init__(self, spark: SparkSession, path: str, max_delay: str | None = None):
        schema = "window_start timestamp, responses bigint, failures bigint, failure_rate double, mean_elapsed_ms double"
        super().__init__(spark, path, schema, ["window_start"])
        self.max_delay = max_delay

    def run(self, responses: DataFrame, run: Run) -> None:
        outcomes = responses.select(
            "request_id", "fetched_at", "elapsed_ms", request_failed().alias("failed")
        )
        rates = (
            deduplicate_stream(
                with_watermark(outcomes, "fetched_at", self.max_delay),
                ["request_id", "fetched_at"],
            )
            .groupBy(window("fetched_at", "60 seconds", "15 seconds"))
            .agg(
                count("*").alias("responses"),
                count_if("failed").alias("failures"),
                (count_if("failed") / count("*")).alias("failure_rate"),
                avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
        )
        self._follow(
            rates.withColumn("window_start", col("window.start")).drop("window"),
            run,
            LARGE_STATE_SETTINGS,
        )
