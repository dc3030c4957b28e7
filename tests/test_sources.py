import csv
import time
from contextlib import contextmanager
from unittest.mock import MagicMock, patch

import pytest
import requests
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from rosterflow.operators.messages import assign_ids, parse_messages
from rosterflow.schemas import MESSAGE_SCHEMA, USER_COLUMNS
from rosterflow.sources.csv_files import read_csv, write_csv
from rosterflow.sources.dead_letters import TopicWithDeadLetters
from rosterflow.sources.http import Endpoint
from rosterflow.sources.topics import FolderTopic, KafkaTopic
from rosterflow.sources.user_tables import (
    CassandraUserTable,
    ParquetUserTable,
    TableSchemaMismatchError,
)
from tests.support import plain
from tests.support.data import assert_rows_equal, make_df, rows, make_uuid

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "headers array<struct<key: string, value: binary>>"
)


def users(spark, *emails):
    return make_df(
        spark,
        [{"id": make_uuid(n), "email": email} for n, email in enumerate(emails)],
        "stored_users",
    )


def make_user_with_position(spark, email, offset):
    metadata_exprs = [
        "0 AS generation",
        "0 AS msg_partition",
        f"{offset}L AS msg_offset",
        "false AS id_generated",
    ]
    return users(spark, email).selectExpr("*", *metadata_exprs)


def broker(records_df, topic_id="made-up-topic-id", partitions=3):
    """Return a mock Spark session whose Kafka source loads ``records_df``."""
    session = MagicMock()
    session.readStream.load.return_value = session.read.load.return_value = records_df
    admin = session._jvm.org.apache.kafka.clients.admin.AdminClient.create()
    description = admin.describeTopics().allTopicNames().get()["user_data"]
    description.topicId().toString.return_value = topic_id
    description.partitions.return_value = range(partitions)
    return session


def capture_kafka_writes(topic, messages_df, label=None):
    sent_records = []
    with patch.object(
        DataFrameWriter,
        "save",
        lambda writer, **_: sent_records.extend(rows(writer._df)),
    ):
        topic.append(messages_df, label)
    return sent_records


def emails(df):
    return [row["email"] for row in sorted(rows(df), key=lambda row: row["id"])]


def planned(spark, num_requests):
    return spark.range(0, num_requests, 1, 4).selectExpr(
        "id AS request_id", "1L AS run_id", "'https://api.example/' AS url"
    )


def test_default_table_is_twelve_column_view_reflecting_upserts(spark, tmp_path):
    table = ParquetUserTable(spark, str(tmp_path / "it's here"))
    table.ensure()
    view = "spark_streams.created_users"
    assert spark.table(view).dtypes == [
        (name, "string") for name in ["id", *plain.FIELDS]
    ]
    assert emails(spark.table(view)) == []

    table.upsert(users(spark, "a", "b"))
    table.ensure()
    table.upsert(users(spark, None))
    assert emails(spark.table(view)) == emails(table.read()) == [None, "b"]
    table.compact()
    table.upsert(users(spark, "c"))
    assert emails(spark.table(view)) == emails(table.read()) == ["c", "b"]
    spark.sql(f"DROP VIEW {view}")
    spark.sql(f"DROP TABLE {view}_versions")


def test_compaction_bounds_live_folders_and_view_scans_only_live_folders(
    spark, tmp_path
):
    table = ParquetUserTable(spark, str(tmp_path), "merging", compact_after=2)
    table.ensure()
    for offset in range(10):
        table.upsert(make_user_with_position(spark, f"version {offset}", offset))
    scanned_folders = {
        path.split("/")[-2]
        for path in spark.table("merging.created_users").inputFiles()
    }
    assert (
        scanned_folders == set(table.versions.live_folders())
        and len(scanned_folders) == 3
    )
    assert emails(spark.table("merging.created_users")) == ["version 9"]


def test_bulk_loaded_row_is_overwritten_only_by_newer_message(spark, tmp_path):
    table = ParquetUserTable.private(spark, str(tmp_path))
    table.ensure()
    table.upsert(make_user_with_position(spark, "sent", 5))
    table.upsert(users(spark, "loaded"))
    table.upsert(make_user_with_position(spark, "sent", 5))
    assert emails(table.read()) == ["loaded"]
    table.upsert(make_user_with_position(spark, "later", 6))
    assert emails(table.read()) == ["later"]


def test_ensure_rejects_incompatible_existing_table(spark, tmp_path):
    table = ParquetUserTable.private(spark, str(tmp_path))
    table.ensure()
    spark.sql(f"CREATE TABLE {table.namespace}.other_versions (id int) USING parquet")
    spark.sql(f"CREATE TABLE {table.namespace}.taken (id int) USING parquet")
    for location, name in (
        (tmp_path, "other"),
        (tmp_path, "taken"),
        (tmp_path / "elsewhere", table.name),
    ):
        with pytest.raises(TableSchemaMismatchError):
            ParquetUserTable(spark, str(location), table.namespace, name).ensure()


def test_folder_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = spark.range(0, 20, 1, 3).selectExpr(
        "id AS sequence", "binary(string(id)) AS msg_value"
    )
    for batch_df in (
        messages_df.drop("sequence"),
        messages_df,
        messages_df.drop("sequence"),
    ):
        topic.append(batch_df)
    assert (
        topic.read().drop("origin").dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 60


def test_folder_topic_deduplicates_by_sequence_number(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for end in (5, 5, 8):
        topic.append(
            spark.range(end).selectExpr(
                "id AS sequence", "binary(string(id)) AS msg_value"
            )
        )
    assert sorted(row["msg_offset"] for row in rows(topic.read())) == list(range(8))


def test_kafka_reads_from_earliest_offset_with_message_schema(spark):
    session = broker(make_df(spark, [], KAFKA_SCHEMA))
    topic = KafkaTopic(session, "broker.example:9092", max_offsets_per_batch=500)
    assert topic.stream().dtypes == topic.read().dtypes
    assert (
        topic.read().drop("origin").dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "user_data",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }
    topic.read(skip_before={1: 70})
    assert (
        session.read.load.call_args.kwargs["startingOffsets"]
        == '{"user_data": {"0": -2, "1": 70, "2": -2}}'
    )


def test_replayed_kafka_batch_generates_same_user_ids(spark):
    def get_user_ids(records, topic_id):
        kafka_rows = [
            {**record, "topic": "user_data", "partition": 0, "offset": offset}
            for offset, record in enumerate(records)
        ]
        messages_df = KafkaTopic(
            broker(make_df(spark, kafka_rows, KAFKA_SCHEMA), topic_id),
            "broker.example:9092",
        ).read()
        return [row["id"] for row in rows(assign_ids(parse_messages(messages_df)))]

    topic = KafkaTopic(spark, "broker.example:9092")
    messages_df = spark.sql("SELECT 1 AS sequence, X'7B7D' AS msg_value")
    records = [
        *(
            capture_kafka_writes(topic, messages_df, label)[0]
            for label in ("a-0", "a-0", "b-0")
        ),
        {"value": b"{}"},
    ]
    original_id, replayed_id, other_producer_id, external_id = get_user_ids(
        records, "old"
    )
    assert (
        original_id == replayed_id
        and len(
            {
                original_id,
                other_producer_id,
                external_id,
                get_user_ids(records, "recreated")[3],
            }
        )
        == 4
    )


def test_oversized_message_is_dead_lettered_without_truncation(spark, tmp_path):
    topic = TopicWithDeadLetters(
        spark, KafkaTopic(spark, "broker.example:9092"), str(tmp_path)
    )
    messages_df = spark.range(2).selectExpr(
        "id AS sequence", "binary(repeat('x', 1000000 + int(id))) AS msg_value"
    )
    for label in ("a-0", "a-0", None):
        assert [
            len(record["value"])
            for record in capture_kafka_writes(topic, messages_df, label)
        ] == [1_000_000]
    dead_letter = {
        "request_id": 1,
        "reason": "too_large",
        "msg_key": None,
        "msg_value": b"x" * 1_000_001,
    }
    assert rows(topic.dead_letters.read()) == [dead_letter]


def test_kafka_writer_uses_acks_all_and_preserves_order(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        KafkaTopic(spark, "broker.example:9092").append(
            spark.sql("SELECT 1 AS sequence, X'7B7D' AS msg_value")
        )
    (writer,), options = mock_save.call_args
    assert rows(writer._df.drop("headers")) == [{"key": None, "value": b"{}"}]
    expected_options = {
        "topic": "user_data",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }
    assert expected_options.items() <= options.items()


def test_cassandra_table_is_created_with_uuid_primary_key(spark):
    session = MagicMock()
    session.conf.getAll = {
        "spark.sql.catalog.db.spark.cassandra.connection.host": "cassandra.example"
    }
    session.table.return_value = users(spark).select(*sorted(USER_COLUMNS))
    table = CassandraUserTable(session, "db")
    table.ensure()
    session.sparkContext.getConf().set.assert_called_with(
        "spark.cassandra.connection.host", "cassandra.example"
    )
    cql_session = (
        session._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply().openSession()
    )
    keyspace_ddl, table_ddl, *_ = (
        call.args[0] for call in cql_session.execute.call_args_list
    )
    assert keyspace_ddl.startswith('CREATE KEYSPACE IF NOT EXISTS "spark_streams"')
    fields = ", ".join(f"{name} TEXT" for name in plain.FIELDS)
    assert (
        table_ddl
        == f'CREATE TABLE IF NOT EXISTS "spark_streams"."created_users" (id UUID PRIMARY KEY, {fields})'
    )
    assert cql_session.close.called and table.read().columns == list(USER_COLUMNS)


def test_cassandra_upsert_writes_full_rows_and_skips_stale_updates(spark):
    schemas = {
        "created_users": "stored_users",
        "created_users_places": "id string, generation int, msg_offset bigint, msg_partition int, revision int",
        "created_users_logs": "log string, generation int",
    }
    fake_tables = {
        f"`db`.`spark_streams`.`{name}`": ([], schema)
        for name, schema in schemas.items()
    }

    def fake_write_to(df, name):
        return MagicMock(append=lambda: fake_tables[name][0].extend(rows(df)))

    table = CassandraUserTable(
        MagicMock(
            table=lambda name: make_df(spark, *fake_tables[name]), range=spark.range
        ),
        "db",
    )
    with patch.object(type(spark.range(0)), "writeTo", fake_write_to):
        for email, offset in (("first", 5), ("overtaken", 2), ("first", 5), (None, 6)):
            table.upsert(make_user_with_position(spark, email, offset))
        table.upsert(users(spark, "loaded"))
        assert [table.admit(log)[log] for log in ("old", "new", "old")] == [0, 1, 0]
    expected = [
        {"id": make_uuid(0), **plain.NULL_FIELDS, "email": email}
        for email in ("first", None, "loaded")
    ]
    assert rows(table.read()) == expected


def test_live_endpoint_sends_single_get_with_timeout():
    response = MagicMock(status_code=503, text="busy")
    with patch.object(
        requests.Session, "get", side_effect=[response, requests.Timeout()]
    ) as mock_get:
        with Endpoint.live(timeout_seconds=2).transport() as get:
            assert get({"url": "https://api.example/"}) == (503, "busy")
            mock_get.assert_called_once_with("https://api.example/", timeout=2)
            with pytest.raises(OSError):
                get({"url": "https://api.example/"})


def test_transport_errors_produce_null_response_rows(spark):
    @contextmanager
    def flaky_transport():
        def get(request):
            if request["request_id"] % 2:
                raise TimeoutError
            return 404, request["url"]

        yield get

    expected = [
        {"status": None, "body": None},
        {"status": 404, "body": "https://api.example/"},
    ] * 3
    assert_rows_equal(
        Endpoint(flaky_transport).fetch(planned(spark, 6)).select("status", "body"),
        expected,
    )


def test_rate_limit_applies_across_all_tasks(spark):
    @contextmanager
    def timestamp_transport():
        yield lambda request: (200, str(time.monotonic()))

    timestamps = sorted(
        float(row["body"])
        for row in rows(
            Endpoint(timestamp_transport, requests_per_second=2).fetch(
                planned(spark, 6)
            )
        )
    )
    assert timestamps[-1] - timestamps[0] >= 1.9


# Synthetic values built from the characters and sequences that CSV parsers treat specially.
adversarial_texts = st.none() | st.lists(
    st.sampled_from([*',"\\\r\n\t\0 #Nnb﻿ é', r"\N", '""'])
).map("".join)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries({"a": adversarial_texts, "b": adversarial_texts}),
        min_size=80,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, records):
    records = [{"id": str(n), **record} for n, record in enumerate(records)]
    folder = tmp_path_factory.mktemp("csv") / "export"
    schema = "id string, a string, b string"
    write_csv(make_df(spark, records, schema).repartition(2), str(folder))
    assert_rows_equal(read_csv(spark, str(folder), schema), records)
    for path in folder.glob("*.csv"):
        header, *lines = csv.reader(path.read_text(encoding="utf-8").split("\n")[:-1])
        assert header == ["id", "a", "b"] and all(len(line) == 3 for line in lines)
