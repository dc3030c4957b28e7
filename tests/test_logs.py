"""Test that ingesting multiple message logs into one table neither loses users nor reverts updates."""

import json

from rosterflow.plans import ingesting, transfers
from rosterflow.sources.tables import stream_messages
from rosterflow.sources.topics import FolderTopic
from rosterflow.sources.user_tables import ParquetUserTable
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.run import Drain, Run
from tests.support.data import Data, make_df, make_message, rows, make_uuid


def emails(table):
    stored_emails = sorted(row["email"] or "" for row in rows(table.read()))
    assert (
        sorted(
            row["email"] or ""
            for row in rows(table.spark.table(f"{table.namespace}.{table.name}"))
        )
        == stored_emails
    )
    return stored_emails


def test_repaired_messages_insert_all_signups_and_preserve_later_updates(
    spark, tmp_path
):
    payloads = [
        {"email": "first"},
        json.dumps(
            [
                {"email": "wrapped 1"},
                {"email": "wrapped 2"},
                {"id": make_uuid(1), "email": "overtaken"},
            ]
        ),
        {"id": make_uuid(1), "email": "later"},
        {"id": make_uuid(2), "email": "earlier"},
        json.dumps(
            [
                {"id": make_uuid(2), "email": "first element"},
                {"id": make_uuid(2), "email": "repaired"},
            ]
        ),
    ]
    data = Data.write(
        tmp_path / "in",
        topic_messages=[
            make_message(n, payload, 1) for n, payload in enumerate(payloads)
        ],
    )
    ingesting.ingest_users(spark, data.path, f"{tmp_path}/users")
    transfers.repair_rejected_messages(spark, data.path, f"{tmp_path}/repairs")

    table = ParquetUserTable.private(spark, f"{tmp_path}/users")
    for checkpoint in ("first", "replay"):
        repaired_stream = FolderTopic(spark, f"{tmp_path}/repairs/topic").stream()
        Consumer(table).run(repaired_stream, Run(f"{tmp_path}/{checkpoint}", Drain()))
        assert emails(table) == [
            "",
            "",
            "first",
            "later",
            "repaired",
            "wrapped 1",
            "wrapped 2",
        ]


def test_recreated_topic_takes_precedence_without_id_collisions(spark, tmp_path):
    table = ParquetUserTable.private(spark, f"{tmp_path}/users")
    for name, offset in (("old", 500), ("new", 1)):
        messages = [
            make_message(0, {"email": f"{name} sign-up"}),
            make_message(offset, {"id": make_uuid(1), "email": name}),
        ]
        FolderTopic(spark, f"{tmp_path}/{name}").append_placed(
            make_df(spark, messages, "topic_messages")
        )
    for run_index, name in enumerate(("old", "new", "old")):
        Consumer(table).run(
            FolderTopic(spark, f"{tmp_path}/{name}").stream(),
            Run(f"{tmp_path}/{run_index}", Drain()),
        )
    assert emails(table) == ["new", "new sign-up", "old sign-up"]


def test_id_salt_distinguishes_stored_logs(spark, tmp_path):
    table = ParquetUserTable.private(spark, f"{tmp_path}/users")
    for name, offset in (("old", 500), ("new", 0)):
        data = Data.write(
            tmp_path / name,
            topic_messages=[make_message(offset, {"id": make_uuid(1), "email": name})],
        )
        Consumer(table, id_salt=name).run(
            stream_messages(spark, data.path), Run(f"{data.path}/checkpoint", Drain())
        )
    assert emails(table) == ["new"]
