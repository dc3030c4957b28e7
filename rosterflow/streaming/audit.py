"""The consumer's audit trail: one row of metrics per micro-batch, with no personal data."""

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from rosterflow.functions.dates import utc_day
from rosterflow.operators.messages import has_user_fields
from rosterflow.operators.rows import latest_with_aggregates
from rosterflow.schemas import VERSION_ORDER
from rosterflow.storage import exists, make_folder, write_text
from rosterflow.streaming.run import Batch


class Audit:
    """Collects batch metrics during the write job and stores them in one small JSON file per batch.

    Each message gets a 0/1 flag per metric. The flags are summed during deduplication, and the totals are
    observed while the users are written. This avoids a second pass and keeps the observation in the job's
    final stage, the only one where Spark does not double-count retried tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        conditions = {
            "rows_in": lit(True),
            "ids_valid": expr("NOT id_generated"),
            "ids_missing": expr("coalesce(raw_id, '') = ''"),
            "ids_invalid": expr("id_generated AND coalesce(raw_id, '') != ''"),
            "rows_all_null": ~has_user_fields(),
            "rows_rejected": isnotnull("reason"),
        }
        flags = {
            name: condition.cast("bigint") for name, condition in conditions.items()
        }
        self._per_message = {"batch_day": utc_day("msg_ts"), **flags}
        self._per_user = {
            "batch_day": "min(batch_day)",
            **{name: f"sum({name})" for name in conditions},
        }
        batch_aggs = {**self._per_user, "rows_written": "count_if(reason IS NULL)"}
        self._per_batch = [
            expr(f"{agg_expr} AS {name}") for name, agg_expr in batch_aggs.items()
        ]
        metrics_schema = ", ".join(
            f"{name} bigint" for name in [*conditions, "rows_written"]
        )
        self._schema = (
            f"query_id string, batch_no bigint, batch_day date, {metrics_schema}"
        )

    def count_messages(
        self, validated_df: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        """Select ``columns``, ``reason`` and the per-message metrics from the validated messages."""
        return validated_df.withColumns(self._per_message).selectExpr(
            *columns, "reason", *self._per_message
        )

    def last_per_user(self, df: DataFrame) -> DataFrame:
        """Return the latest message per id and ``reason``, with metrics aggregated over the whole group."""
        return latest_with_aggregates(
            df, ["id", "reason"], VERSION_ORDER, self._per_user
        )

    def observe(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Return the same rows and an Observation whose batch totals are available after an action runs."""
        observation = Observation()
        return df.observe(observation, *self._per_batch), observation

    def record(self, batch: Batch, observation: Observation) -> None:
        """Write the audit row for a non-empty batch. A retried batch keeps its original row."""
        filename = f"{batch.label}.json"
        if observation.get.get("rows_in") and not exists(
            self.spark, f"{self.path}/{filename}"
        ):
            row = {
                "query_id": batch.query_id,
                "batch_no": batch.number,
                **observation.get,
            }
            write_text(
                self.spark, self.path, filename, json.dumps(row, default=str) + "\n"
            )

    def read(self) -> DataFrame:
        """Return one audit row per batch. ``batch_day`` is the UTC date of its earliest message timestamp."""
        make_folder(self.spark, self.path)
        return self.spark.read.schema(self._schema).json(self.path, mode="FAILFAST")
