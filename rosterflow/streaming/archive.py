"""Raw topic archive that preserves messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.dates import utc_day
from rosterflow.functions.text import folder_name
from rosterflow.schemas import MESSAGE_SCHEMA
from rosterflow.streaming.run import Run


class TopicArchive:
    """Archives every message unmodified, partitioned by topic and by the UTC date of its timestamp.

    Spark's file sink records each batch's files in a commit log that readers use, so each log position is
    archived exactly once across restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def run(self, messages: DataFrame, run: Run) -> None:
        partition_columns = {
            "topic_folder": folder_name("topic"),
            "msg_day": utc_day("msg_ts"),
        }
        run.to_files(
            messages.withColumns(partition_columns), self.path, list(partition_columns)
        )

    def read(self) -> DataFrame:
        """Read the archive, returning the message columns and ``msg_day``."""
        schema = f"{MESSAGE_SCHEMA}, topic_folder string, msg_day date"
        return self.spark.read.schema(schema).parquet(self.path).drop("topic_folder")
