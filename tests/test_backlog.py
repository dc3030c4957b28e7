from rosterflow.plans import backlog
from rosterflow.plans.ingesting import copy_stored_users
from rosterflow.sources.tables import read_messages
from rosterflow.sources.user_tables import ParquetUserTable
from tests.support import plain
from tests.support.data import (
    assert_rows_equal,
    assert_unique_uuids,
    make_df,
    make_message,
    result_of,
    rows,
)


def test_catch_up_backlog(spark, data):
    commits = [row for row in data.table("consumer_batches") if row["committed_at"]]
    committed_offsets = dict(
        sorted((row["msg_partition"], row["until_offset"]) for row in commits)
    )
    expected = {
        row["user_ref"]: {
            **row,
            "supplied_id": row["valid_id"],
            "was_stored": row["valid_id"] in data.users,
        }
        for row in data.messages
        if row["msg_offset"]
        >= committed_offsets.get(row["msg_partition"], row["msg_offset"])
    }
    actual = rows(result_of(backlog.catch_up_backlog, spark, data))
    assert_rows_equal(actual, expected.values(), ignore=["id"])
    assert_unique_uuids(actual)
    assert all(row["supplied_id"] in (None, row["id"]) for row in actual)


def test_catch_up_is_idempotent(spark, odd, tmp_path):
    table = copy_stored_users(spark, odd.path, str(tmp_path))
    offsets_table = backlog.open_offsets_table(spark, str(tmp_path / "positions"))
    upserted = rows(
        backlog.catch_up(table, read_messages(spark, odd.path), offsets_table)
    )
    assert_rows_equal(
        table.read(), {**odd.users, **{row["id"]: row for row in upserted}}.values()
    )

    files_before = set(tmp_path.rglob("*"))
    assert backlog.catch_up(
        table, read_messages(spark, odd.path), offsets_table
    ).isEmpty()
    assert set(tmp_path.rglob("*")) == files_before


def test_offset_filter_is_exact_with_many_partitions(spark):
    messages = [
        make_message(offset, "x", partition)
        for partition in range(301)
        for offset in (partition, partition + 1)
    ]
    offsets_df = spark.range(300).selectExpr(
        "int(id) AS msg_partition", "id + 1 AS next_offset"
    )
    unread_df = backlog.filter_unread_messages(
        make_df(spark, messages, "topic_messages"), offsets_df
    )
    assert_rows_equal(
        unread_df,
        [
            row
            for row in messages
            if row["msg_offset"] > row["msg_partition"] or row["msg_partition"] == 300
        ],
    )


def test_recover_skipped_messages(spark, data, tmp_path):
    commits = plain.group_by(
        [row for row in data.table("consumer_batches") if row["committed_at"]],
        "msg_partition",
    )

    def was_skipped(row):
        partition_commits = commits.get(row["msg_partition"], [])
        commits_past_offset = [
            commit
            for commit in partition_commits
            if commit["until_offset"] > row["msg_offset"]
        ]
        return commits_past_offset and all(
            commit["from_offset"] > row["msg_offset"] for commit in commits_past_offset
        )

    expected = [
        {
            **row,
            "supplied_id": row["valid_id"],
            "was_stored": row["valid_id"] in data.users,
        }
        for row in {row["user_ref"]: row for row in data.messages}.values()
        if was_skipped(row)
    ]
    actual = rows(backlog.recover_skipped_messages(spark, data.path, str(tmp_path)))
    assert_rows_equal(actual, expected, ignore=["id"])
    table = ParquetUserTable.private(spark, str(tmp_path))
    assert_rows_equal(
        table.read(), {**data.users, **{row["id"]: row for row in actual}}.values()
    )
