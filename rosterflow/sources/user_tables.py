"""The user table, keyed by ``id`` and stored in Cassandra or as Parquet in the Spark catalog."""

import hashlib
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from rosterflow.operators.messages import get_log_identity, message_origin, user_ref
from rosterflow.operators.rows import cached, force_evaluation, conform_to_schema
from rosterflow.schemas import (
    POSITION_COLUMNS,
    USER_COLUMNS,
    USER_FIELDS,
    USER_SCHEMA,
    VERSION_ORDER,
)
from rosterflow.sources.batches import COMPACTION_THRESHOLD, KeyedTable
from rosterflow.storage import (
    make_folder,
    list_names_descending,
    qualify_path,
    get_shared_folder,
    write_text,
)

DEFAULT_NAMESPACE = "spark_streams"
DEFAULT_TABLE = "created_users"
CASSANDRA_SCHEME = "cassandra://"

# Columns of a user record derived from a message.
VERSION_COLUMNS = (*USER_COLUMNS, *VERSION_ORDER, "id_generated")

_VERSION_ORDER_SCHEMA = (
    "generation int, msg_offset bigint, msg_partition int, revision int"
)
_VERSION_SCHEMA = f"{USER_SCHEMA}, {_VERSION_ORDER_SCHEMA}, id_generated boolean"
_TRIAL_COMMENT = "Trial table; the next set-up under this name takes its place."


class UserTable(Protocol):
    """A user table that resolves conflicts between messages by latest log position, regardless of write order.

    A row from any other source overwrites the current row until a newer message supersedes it.
    """

    def ensure(self) -> None:
        """Create the namespace and table if they do not exist. Never modifies existing rows."""

    def admit(self, log_id: str) -> dict[str, int]:
        """Register a log as the newest generation unless already registered. Return every log's generation."""

    def upsert(self, users: DataFrame, label: str | None = None) -> bool:
        """Upsert whole rows by id; nulls overwrite existing values. Ids in ``users`` must be unique.

        Returns False if the implementation detects a no-op: ``users`` is empty, or the label has already
        been written, in which case ``users`` is not evaluated.
        """

    def read(self) -> DataFrame:
        """Return the current users: ``id`` and the 11 user fields."""


class TableSchemaMismatchError(RuntimeError):
    """Raised when a table with the requested name exists but is not the expected user table."""


class ParquetUserTable:
    """A Parquet-backed user table whose namespace is stored at ``location``.

    Upserts append batches, which are compacted once there are more than ``compact_after``. Live batches are
    registered as partitions of ``<name>_versions``. SQL users query ``<name>``, a view of the latest values of
    the 12 user columns. A ``trial`` table starts empty and is replaced by the next table set up under its name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = DEFAULT_NAMESPACE,
        name: str = DEFAULT_TABLE,
        compact_after: int = COMPACTION_THRESHOLD,
        trial: bool = False,
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.namespace = namespace
        self.name = name
        self.trial = trial
        path = (
            f"{self.location}/{name}-{uuid.uuid4().hex}"
            if trial
            else f"{self.location}/{name}"
        )
        self.versions = KeyedTable(
            spark, path, _VERSION_SCHEMA, ["id"], VERSION_ORDER, compact_after
        )
        self._view = _quote_identifier(namespace, name)
        self._table = _quote_identifier(namespace, f"{name}_versions")

    @classmethod
    def private(cls, spark: SparkSession, location: str) -> "ParquetUserTable":
        """Return a table in a namespace derived from ``location`` to avoid name collisions in the catalog."""
        suffix = hashlib.sha256(qualify_path(spark, location).encode()).hexdigest()[:12]
        return cls(spark, location, f"{DEFAULT_NAMESPACE}_{suffix}")

    @classmethod
    def on_trial(
        cls, spark: SparkSession, namespace: str, name: str
    ) -> "ParquetUserTable":
        """Return a trial table whose namespace has a fixed location in the shared folder."""
        return cls(
            spark,
            f"{get_shared_folder(spark)}/rosterflow/{namespace}",
            namespace,
            name,
            trial=True,
        )

    def ensure(self) -> None:
        make_folder(self.spark, self.versions.path)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} LOCATION {_quote_literal(self.location)}"
        )
        if self.spark.catalog.tableExists(self._table):
            self._claim_existing()
        elif self.spark.catalog.tableExists(self._view):
            raise TableSchemaMismatchError(
                f"{self._view} exists but is not a view of {self._table}."
            )
        comment = _TRIAL_COMMENT if self.trial else "The stored versions of each user."
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_VERSION_SCHEMA}) USING parquet PARTITIONED BY (batch string) "
            f"LOCATION {_quote_literal(self.versions.path)} COMMENT {_quote_literal(comment)}"
        )
        self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._view} AS
            SELECT id, latest.* FROM (
                SELECT id, max_by(struct({", ".join(USER_FIELDS)}), struct({", ".join(VERSION_ORDER)})) AS latest
                FROM {self._table} GROUP BY id)""")
        self._list_live_batches()

    def admit(self, log_id: str) -> dict[str, int]:
        folder = f"{self.versions.path}/_logs"
        entries = (
            name.split("-")
            for name in list_names_descending(self.spark, folder, "[0-9]*")
        )
        generations = {
            registered_id: int(generation) for generation, registered_id in entries
        }
        if log_id not in generations:
            generations[log_id] = len(generations)
            write_text(self.spark, folder, f"{generations[log_id]}-{log_id}", "")
        return generations

    def upsert(self, users: DataFrame, label: str | None = None) -> bool:
        if "msg_offset" not in users.columns and self.versions.has_batches():
            current_versions = self.versions.look_up(users, ["id_generated"])
            users = users.select(*USER_COLUMNS).join(current_versions, "id", "left")
            users = users.withColumn("revision", expr("coalesce(revision + 1, 0)"))
        written = self.versions.write(conform_to_schema(users, _VERSION_SCHEMA), label)
        self._list_live_batches()
        return written

    def compact(self) -> list[str]:
        """Compact all batches into one and return the obsolete folders."""
        obsolete_folders = self.versions.compact()
        self.ensure()
        return obsolete_folders

    def read(self) -> DataFrame:
        return self.versions.read().select(*USER_COLUMNS)

    def read_with_refs(self) -> DataFrame:
        """Return the current users with a leading ``user_ref`` column, the identifier their senders use."""
        return self.versions.read().select(user_ref(), *USER_COLUMNS)

    def _claim_existing(self) -> None:
        _check_columns(self.spark, self._table, f"{_VERSION_SCHEMA}, batch string")
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self._table}").collect()
        }
        if (
            "Location" in details
            and qualify_path(self.spark, details["Location"]) == self.versions.path
        ):
            return
        if (details.get("Type"), details.get("Comment")) != (
            "EXTERNAL",
            _TRIAL_COMMENT,
        ):
            raise TableSchemaMismatchError(
                f"{self._table} exists but is not stored at {self.versions.path}."
            )
        self.spark.sql(
            f"DROP TABLE {self._table}"
        )  # Dropping an external table keeps its data files.

    def _list_live_batches(self) -> None:
        """Sync catalog partitions with the live batches. Snapshots are added first so the view stays consistent."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        registered = {row[0].removeprefix("batch=") for row in partitions}
        live = set(self.versions.live_folders())
        if add_specs := " ".join(
            f"PARTITION (batch = {_quote_literal(batch)}) LOCATION {_quote_literal(f'{self.versions.path}/{batch}')}"
            for batch in live - registered
        ):
            self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {add_specs}")
        if drop_specs := ", ".join(
            f"PARTITION (batch = {_quote_literal(batch)})"
            for batch in registered - live
        ):
            self.spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS {drop_specs}")


@dataclass(frozen=True)
class CassandraUserTable:
    """A Cassandra-backed user table with a UUID primary key, written from the executors.

    ``catalog`` names a Spark catalog provided by the Cassandra connector. Cassandra is last-write-wins, so
    ``<name>_places`` tracks the log position of each account's latest message and stale rows are skipped.
    Deriving write timestamps from offsets would avoid that table, but they would be in the future and
    shadow writes from every other client. Run only one writer job at a time.
    """

    spark: SparkSession
    catalog: str
    namespace: str = DEFAULT_NAMESPACE
    name: str = DEFAULT_TABLE
    replication_factor: int = 1

    def ensure(self) -> None:
        # Spark has no UUID type, so create the tables with CQL.
        prefix = f"spark.sql.catalog.{self.catalog}."
        conf = self.spark.sparkContext.getConf()
        for key, value in sorted(
            self.spark.conf.getAll.items(), key=lambda item: item[0].startswith(prefix)
        ):
            conf.set(key.removeprefix(prefix), value)
        connector = (
            self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply(
                conf._jconf
            )
        )
        with closing(connector.openSession()) as session:
            for statement in build_cql_ddl(
                self.namespace, self.name, self.replication_factor
            ):
                session.execute(statement)
        _check_columns(self.spark, self._table(), USER_SCHEMA)

    def admit(self, log_id: str) -> dict[str, int]:
        generations = dict(
            self.spark.table(self._table("_logs")).select("log", "generation").collect()
        )
        if log_id not in generations:
            generations[log_id] = len(generations)
            entry = self.spark.range(1).select(
                lit(log_id).alias("log"), lit(generations[log_id]).alias("generation")
            )
            entry.writeTo(self._table("_logs")).append()
        return generations

    def upsert(self, users: DataFrame, label: str | None = None) -> bool:
        if "msg_offset" not in users.columns:
            users.select(*USER_COLUMNS).writeTo(self._table()).append()
            return True
        position = struct(*VERSION_ORDER)
        with cached(conform_to_schema(users, _VERSION_SCHEMA)) as versions:
            force_evaluation(versions)
            # The connector runs an inner join on the primary key as a direct join, fetching only matching rows.
            stored_positions = versions.select("id").join(
                self.spark.table(self._table("_places")), "id"
            )
            stored_positions = stored_positions.select(
                col("id").alias("known_id"), position.alias("known_place")
            )
            is_stale = (col("id") == col("known_id")) & (position <= col("known_place"))
            with cached(
                versions.join(stored_positions, is_stale, "left_anti")
            ) as updates:
                updates.select(*USER_COLUMNS).writeTo(self._table()).append()
                updates.filter("NOT id_generated").select("id", *VERSION_ORDER).writeTo(
                    self._table("_places")
                ).append()
        return True

    def read(self) -> DataFrame:
        return self.spark.table(self._table()).select(*USER_COLUMNS)

    def _table(self, suffix: str = "") -> str:
        return _quote_identifier(self.catalog, self.namespace, self.name + suffix)


def build_cql_ddl(
    namespace: str = DEFAULT_NAMESPACE,
    name: str = DEFAULT_TABLE,
    replication_factor: int = 1,
) -> list[str]:
    """Build idempotent CQL statements that create the keyspace, the user table and its two metadata tables."""
    tables = {
        name: f"id UUID PRIMARY KEY, {', '.join(f'{field} TEXT' for field in USER_FIELDS)}",
        f"{name}_places": f"id UUID PRIMARY KEY, {_VERSION_ORDER_SCHEMA}",
        f"{name}_logs": "log TEXT PRIMARY KEY, generation int",
    }
    keyspace = _quote_cql_identifier(namespace)
    replication = (
        f"{{'class': 'SimpleStrategy', 'replication_factor': {replication_factor:d}}}"
    )
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication}",
        *(
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{_quote_cql_identifier(table)} ({columns})"
            for table, columns in tables.items()
        ),
    ]


def register_log(
    table: UserTable, messages: DataFrame, id_salt: str
) -> Callable[[DataFrame], DataFrame]:
    """Register the source log of ``messages`` and return a transform that adds the version ordering columns.

    Logs are keyed by identity and salt. A newly registered log, such as a recreated topic, takes precedence
    over all earlier ones regardless of offsets. A copied or repaired message keeps its original position, so
    it cannot overwrite a later update.
    """
    log_id = hashlib.sha256(
        f"{id_salt}:{get_log_identity(messages)}".encode()
    ).hexdigest()
    generations = table.admit(log_id)
    generation_by_log = create_map(
        *(lit(part) for entry in generations.items() for part in entry)
    )
    origin = message_origin(messages)
    origin_log_id = sha2(concat(lit(f"{id_salt}:"), origin["log"]), 256)
    ordering_columns = {
        "generation": coalesce(
            generation_by_log[origin_log_id], lit(generations[log_id])
        ),
        **{name: origin[name] for name in POSITION_COLUMNS},
        "revision": origin["element"],
    }
    return lambda df: df.withColumns(ordering_columns)


def open_user_table(
    spark: SparkSession,
    address: str,
    namespace: str = DEFAULT_NAMESPACE,
    name: str = DEFAULT_TABLE,
) -> UserTable:
    """Open the user table at ``cassandra://CATALOG`` or in a folder."""
    if address.startswith(CASSANDRA_SCHEME):
        return CassandraUserTable(
            spark, address.removeprefix(CASSANDRA_SCHEME), namespace, name
        )
    return ParquetUserTable(spark, address, namespace, name)


def flag_stored(users: DataFrame, table: UserTable) -> DataFrame:
    """Add ``supplied_id`` (null for generated ids) and ``was_stored`` (whether the id exists in the table)."""
    stored_ids = table.read().selectExpr("id", "true AS was_stored")
    return users.join(stored_ids, "id", "left").withColumns(
        {
            "supplied_id": expr("IF(id_generated, NULL, id)"),
            "was_stored": isnotnull("was_stored"),
        }
    )


def _check_columns(spark: SparkSession, table: str, schema: str) -> None:
    """Validate column names and types, since ``IF NOT EXISTS`` accepts any existing table with that name."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(spark.table(table).dtypes)
    if actual != expected:
        raise TableSchemaMismatchError(
            f"{table} has the columns {actual}; expected {expected}."
        )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_cql_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
