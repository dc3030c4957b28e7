"""Routing of late messages, whose event time lags far behind that of their partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from rosterflow.functions.dates import MICROS_PER_SECOND, MINUTE, micros_between
from rosterflow.operators.rows import cached, force_evaluation
from rosterflow.operators.windows import RunningAggregate, with_running_aggregates
from rosterflow.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from rosterflow.sources.batches import COMPACTION_THRESHOLD, BatchTable, KeyedTable
from rosterflow.streaming.run import Batch, Run

LATE_SECONDS = 10 * MINUTE


class LatenessRouter:
    """Writes each message of one topic to either ``on_time`` or ``late``.

    A message is late if its timestamp is more than ``late_seconds`` before its ``high_mark``, the
    maximum timestamp at a lower offset of its partition. Unlike a watermark, which is shared by all
    partitions and advances only between batches, this does not depend on batch boundaries. Batches
    must arrive in offset order within each partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_seconds: float = LATE_SECONDS
    ):
        self.on_time = BatchTable(spark, f"{path}/on_time", MESSAGE_SCHEMA)
        self.late = BatchTable(
            spark,
            f"{path}/late",
            f"{MESSAGE_SCHEMA}, high_mark timestamp, late_seconds bigint",
        )
        self.late_seconds = late_seconds
        schema = "msg_partition int, msg_offset bigint, msg_ts timestamp"
        self._marks = KeyedTable(
            spark,
            f"{path}/marks",
            schema,
            ["msg_partition"],
            ["msg_ts"],
            COMPACTION_THRESHOLD,
        )

    def run(self, messages: DataFrame, run: Run) -> None:
        run.batches(messages, self._route)

    def _route(self, messages: DataFrame, batch: Batch) -> None:
        with cached(messages.select(*POSITION_COLUMNS, "msg_ts")) as timestamps, cached(
            self._late_ones(timestamps, batch)
        ) as late:
            force_evaluation(
                late
            )  # Materialize first, so Spark knows the size and can broadcast it if small.
            self.late.write(messages.join(late, list(POSITION_COLUMNS)), batch.label)
            self.on_time.write(
                messages.join(late, list(POSITION_COLUMNS), "left_anti"), batch.label
            )
            high_marks = timestamps.groupBy("msg_partition").agg(
                *(F.max(c).alias(c) for c in ("msg_offset", "msg_ts"))
            )
            self._marks.write(high_marks, batch.label)

    def _late_ones(self, timestamps: DataFrame, batch: Batch) -> DataFrame:
        # Earlier batches are represented by one high-water mark row per partition.
        previous_marks = self._marks.read(before=batch.label).withColumn(
            "is_new", lit(False)
        )
        combined = timestamps.withColumn("is_new", lit(True)).unionByName(
            previous_marks
        )
        with_high_mark = with_running_aggregates(
            combined,
            ["msg_partition"],
            {"high_mark": RunningAggregate(F.max, "msg_ts")},
        )
        lag_micros = micros_between("msg_ts", "high_mark")
        return with_high_mark.filter(
            col("is_new") & (lag_micros > int(self.late_seconds * MICROS_PER_SECOND))
        ).select(
            *POSITION_COLUMNS,
            "high_mark",
            call_function("div", lag_micros, lit(MICROS_PER_SECOND)).alias(
                "late_seconds"
            ),
        )
