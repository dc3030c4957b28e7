import hashlib
import json
from collections import Counter

from rosterflow.plans import ingesting, retention
from rosterflow.plans.merging import apply_deletes, upsert_stored_users
from rosterflow.sources.tables import read_messages
from rosterflow.sources.topics import FolderTopic
from rosterflow.sources.user_tables import ParquetUserTable
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.run import Drain, Run
from tests.support import plain
from tests.support.data import Data, assert_rows_equal, make_message, rows, make_uuid


def parse_key_id(row):
    return plain.valid_id((row["msg_key"] or b"").decode(errors="replace"))


def with_value_bytes(messages):
    return [
        {
            **row,
            "value_bytes": None if row["msg_value"] is None else len(row["msg_value"]),
        }
        for row in messages
    ]


def test_compact_topic(spark, data, tmp_path):
    expected = {row["user_ref"]: row for row in data.messages}.values()
    assert_rows_equal(
        retention.compact_topic(spark, data.path, str(tmp_path)),
        with_value_bytes(expected),
    )
    assert_rows_equal(read_messages(spark, str(tmp_path)), expected)


def test_purge_closed_accounts(spark, data, tmp_path):
    closed_accounts = {}
    for row in data.messages:
        closed_accounts.pop(row["valid_id"], None)
        if row["msg_value"] is None and parse_key_id(row):
            closed_accounts[parse_key_id(row)] = {
                "id": parse_key_id(row),
                "closed_at": row["msg_ts"],
            }
    closed_hex_ids = [
        account_id.replace("-", "").encode() for account_id in closed_accounts
    ]

    def is_purged(row):
        if row["valid_id"] or row["msg_value"] is None:
            return row["valid_id"] in closed_accounts
        return parse_key_id(row) in closed_accounts or any(
            hex_id in row["msg_value"].lower().replace(b"-", b"")
            for hex_id in closed_hex_ids
        )

    expected = [row for row in data.messages if not is_purged(row)]

    assert_rows_equal(
        retention.purge_closed_accounts(spark, data.path, str(tmp_path)),
        with_value_bytes(expected),
    )
    assert_rows_equal(read_messages(spark, str(tmp_path)), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "closed_accounts.parquet")),
        closed_accounts.values(),
    )


def test_compaction_and_purge_preserve_merge_results(spark, odd, tmp_path):
    merge_jobs = {
        retention.compact_topic: upsert_stored_users,
        retention.purge_closed_accounts: apply_deletes,
    }
    for retention_job, merge_job in merge_jobs.items():
        output_dir = tmp_path / retention_job.__name__
        assert retention_job(spark, odd.path, str(output_dir)).count() < len(
            odd.messages
        )
        (output_dir / "stored_users.parquet").symlink_to(
            odd.folder / "stored_users.parquet"
        )
        assert_rows_equal(
            merge_job(spark, str(output_dir)), rows(merge_job(spark, odd.path))
        )


def test_purge_removes_all_payloads_referencing_closed_account(spark, tmp_path):
    def make_payload_variants(user):
        # Simulate ways in which an unkeyed update can be malformed.
        text = json.dumps(user)
        urn_text = text.replace(
            user["id"], "urn:uuid:" + user["id"].upper().replace("-", "")
        )
        return [
            text,
            json.dumps(text),
            f"[{text}]",
            text[:-2],
            urn_text[:-2],
            f"id-{user['id']}-a {user['email']}",
        ]

    payloads = make_payload_variants({"id": make_uuid(1), "email": "gone@mail.example"})
    payloads += make_payload_variants(
        {"id": make_uuid(2), "email": "kept@mail.example"}
    )
    messages = [
        *(make_message(offset, payload) for offset, payload in enumerate(payloads)),
        make_message(99, None, msg_key=make_uuid(1).encode()),
    ]
    retention.purge_closed_accounts(
        spark,
        Data.write(tmp_path / "in", topic_messages=messages).path,
        str(tmp_path / "out"),
    )
    output_bytes = b"".join(
        row["msg_value"] or b""
        for row in Data(tmp_path / "out").table("topic_messages")
    )
    assert (
        b"gone@" not in output_bytes
        and make_uuid(1).encode() not in output_bytes
        and output_bytes.count(b"kept@") == 6
    )


def test_repartition_topic(spark, data, tmp_path):
    actual = rows(retention.repartition_topic(spark, data.path, str(tmp_path)))
    expected = [
        {
            **row,
            "account": row["valid_id"] or parse_key_id(row),
            "value_digest": (
                None
                if row["msg_value"] is None
                else hashlib.sha256(row["msg_value"]).hexdigest()
            ),
        }
        for row in data.messages
    ]
    assert_rows_equal(actual, expected, ignore=["new_partition", "new_offset"])
    for partition, messages in plain.group_by(actual, "new_partition").items():
        messages.sort(key=lambda row: (row["msg_offset"], row["msg_partition"]))
        assert partition in range(12) and [
            row["new_offset"] for row in messages
        ] == list(range(len(messages)))
    account_partitions = {
        (row["account"], row["new_partition"]) for row in actual if row["account"]
    }
    assert len(account_partitions) == len(dict(account_partitions))
    for assignments in (
        list(dict(account_partitions).values()),
        [row["new_partition"] for row in actual if not row["account"]],
    ):
        assert (
            len(assignments) < 1200
            or max(Counter(assignments).values()) <= 1.5 * len(assignments) / 12
        )
    assert_rows_equal(
        FolderTopic(spark, str(tmp_path / "topic"))
        .read()
        .select("msg_key", "msg_value", "msg_ts"),
        expected,
    )


def test_replaying_repartitioned_topic_leaves_users_unchanged(spark, odd, tmp_path):
    expected = rows(ingesting.ingest_users(spark, odd.path, str(tmp_path / "users")))
    retention.repartition_topic(spark, odd.path, str(tmp_path / "moved"))
    table = ParquetUserTable.private(spark, f"{tmp_path}/users")
    topic = FolderTopic(spark, f"{tmp_path}/moved/topic")
    Consumer(table).run(topic.stream(), Run(str(tmp_path / "checkpoint"), Drain()))
    assert table.versions.next_number() == 2
    assert_rows_equal(table.read_with_refs(), expected)
