"""Streaming jobs that deduplicate sign-ups and flag those from existing users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    lit,
    lower,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from rosterflow.functions.ids import deterministic_uuid
from rosterflow.functions.text import mailbox
from rosterflow.operators.joins import look_up
from rosterflow.operators.messages import signups
from rosterflow.operators.rows import cached
from rosterflow.schemas import POSITION_COLUMNS, USER_FIELDS, USER_SCHEMA
from rosterflow.sources.batches import BatchTable
from rosterflow.storage import materialize
from rosterflow.streaming.copies import deduplicate_stream
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Batch, Run

_MAX_FOLDERS = 65_536


class DistinctSignups:
    """Emits one user per distinct sign-up payload, no matter how often or how late duplicates arrive.

    The state holds only the SHA-256 ``digest`` of each payload, from which the id is also derived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def run(self, messages: DataFrame, run: Run) -> None:
        hashed_signups = signups(messages).select(
            unhex(sha2("msg_value", 256)).alias("digest"), *USER_FIELDS
        )
        users = (
            deduplicate_stream(hashed_signups, ["digest"])
            .withColumn("digest", lower(F.hex("digest")))
            .withColumn("id", deterministic_uuid("signup", "digest"))
        )
        run.to_files(users, self.path, settings=LARGE_STATE_SETTINGS)

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"digest string, {USER_SCHEMA}").parquet(
            self.path
        )


class ReturningSignups:
    """Flags sign-ups whose email matches stored users, with the count and minimum id of those users."""

    def __init__(self, spark: SparkSession, path: str, users_per_folder: int = 50_000):
        self.users_per_folder = users_per_folder
        schema = "msg_partition int, msg_offset bigint, email_key string, stored_accounts bigint, stored_id string"
        self._flagged = BatchTable(spark, path, schema)

    def run(self, messages: DataFrame, users: DataFrame, run: Run) -> None:
        """Match sign-ups against ``users``, which is aggregated to one row per email once, at startup.

        The emails are partitioned by hash, and a batch reads only the partitions that its own emails hash to.
        """
        email_key = mailbox("email").alias("email_key")
        num_partitions = min(1 + users.count() // self.users_per_folder, _MAX_FOLDERS)
        partition_id = pmod(xxhash64("email_key"), lit(num_partitions)).cast("int")
        emails = users.groupBy(email_key).agg(
            count("*").alias("stored_accounts"), F.min("id").alias("stored_id")
        )
        email_lookup = materialize(
            emails.withColumn("folder", partition_id).repartition("folder"),
            partition_by=["folder"],
        )

        def flag_returning_signups(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df.filter("email_key IS NOT NULL")) as candidates:
                partition_ids = (
                    ",".join(
                        map(str, candidates.agg(collect_set(partition_id)).first()[0])
                    )
                    or "NULL"
                )
                joined = look_up(
                    candidates,
                    email_lookup.filter(f"folder IN ({partition_ids})").drop("folder"),
                    "email_key",
                    *POSITION_COLUMNS,
                )
                self._flagged.write(joined.filter("stored_id IS NOT NULL"), batch.label)

        run.batches(
            signups(messages).select(*POSITION_COLUMNS, email_key),
            flag_returning_signups,
        )

    def read(self) -> DataFrame:
        return self._flagged.read()
