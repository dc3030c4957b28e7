"""A user table partitioned by run date, where each partition can be reloaded independently."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from rosterflow.schemas import USER_COLUMNS, USER_SCHEMA
from rosterflow.sources.batches import COMPACTION_THRESHOLD, KeyedTable
from rosterflow.storage import PARQUET_OPTIONS


class DailyUserTable:
    """Stores rows under ``users/run_date=<date>/load=<name>``; ``loads`` tracks each date's current load.

    A load is committed only after it is fully written. Readers therefore never see a partial partition,
    a failed load leaves the previous rows visible, and a partition can be replaced with an empty load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path}/users"
        schema = "run_date date, load string, load_no int"
        self._loads = KeyedTable(
            spark,
            f"{path}/loads",
            schema,
            ["run_date"],
            ["load_no"],
            COMPACTION_THRESHOLD,
        )

    def replace(self, run_dates: DataFrame, users: DataFrame) -> None:
        """Overwrite the partitions for the distinct ``run_date`` values in ``run_dates`` with ``users``."""
        load_id = lit(uuid.uuid4().hex).alias("load")
        df = users.select(*USER_COLUMNS, "run_date", load_id).hint(
            "rebalance", "run_date"
        )
        df.write.options(**PARQUET_OPTIONS).parquet(
            self.path, mode="append", partitionBy=["run_date", "load"]
        )
        self._loads.write(
            run_dates.select(
                "run_date", load_id, lit(self._loads.next_number()).alias("load_no")
            )
        )

    def read(self) -> DataFrame:
        """Return ``run_date`` and the 12 user columns. Partition pruning skips superseded loads."""
        schema = f"{USER_SCHEMA}, run_date date, load string"
        current_loads = (
            self._loads.read().selectExpr("concat_ws('/', run_date, load)").collect()
        )  # One row per date.
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(
                concat_ws("/", "run_date", "load").isin(
                    [row[0] for row in current_loads]
                )
            )
            .select("run_date", *USER_COLUMNS)
        )
