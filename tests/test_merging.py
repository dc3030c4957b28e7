from datetime import datetime

from rosterflow.plans import merging
from rosterflow.sources.tables import read_messages
from tests.support import plain
from tests.support.data import (
    assert_rows_equal,
    assert_unique_uuids,
    make_df,
    make_message,
    result_of,
    rows,
    make_uuid,
)

NULL_POSITION = {"msg_partition": None, "msg_offset": None}


def test_upsert_stored_users(spark, data):
    expected = {
        user_id: {**user, "user_ref": user_id, "outcome": "kept"}
        for user_id, user in data.users.items()
    }
    for row in data.messages:
        expected[row["user_ref"]] = {
            **row,
            "outcome": "overwritten" if row["user_ref"] in data.users else "inserted",
        }
    actual = rows(result_of(merging.upsert_stored_users, spark, data))
    assert_rows_equal(actual, expected.values(), ignore=["id"])
    assert_unique_uuids(actual)
    assert all(
        row["id"] == row["user_ref"] for row in actual if ":" not in row["user_ref"]
    )


def test_merge_messages_is_idempotent(spark, odd):
    merged_df = merging.upsert_stored_users(spark, odd.path)
    assert_rows_equal(
        merging.merge_messages(merged_df, read_messages(spark, odd.path)),
        rows(merged_df),
        ignore=["outcome"],
    )


def test_restore_users_as_of(spark, data):
    expected = {
        user_id: {**user, **NULL_POSITION} for user_id, user in data.users.items()
    }
    expected.update(
        {
            row["id"]: row
            for row in data.updates
            if row["msg_ts"] < merging.RESTORE_TIMESTAMP
        }
    )
    assert_rows_equal(
        result_of(merging.restore_users_as_of, spark, data), expected.values()
    )


def test_naive_as_of_timestamp_is_utc_and_exclusive(spark):
    messages_df = make_df(
        spark,
        [make_message(n, {"id": make_uuid(1)}, seconds=n - 1) for n in range(3)],
        "topic_messages",
    )
    restored_df = merging.get_users_as_of(
        make_df(spark, [], "stored_users"), messages_df, datetime(2024, 1, 14)
    )
    assert [row["msg_offset"] for row in rows(restored_df)] == [0]


def test_patch_merge_users(spark, data):
    expected = dict(data.users)
    for row in data.updates:
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        expected[row["id"]] = {
            **expected.get(row["id"], plain.NULL_FIELDS),
            **non_null_fields,
        }
    assert_rows_equal(
        result_of(merging.patch_merge_users, spark, data), expected.values()
    )


def test_apply_deletes(spark, data):
    expected = dict(data.users)
    for row in data.messages:
        if row["valid_id"]:
            expected[row["valid_id"]] = {**row, "id": row["valid_id"]}
        elif row["msg_value"] is None and row["msg_key"]:
            expected.pop(plain.valid_id(row["msg_key"].decode(errors="replace")), None)
    assert_rows_equal(result_of(merging.apply_deletes, spark, data), expected.values())
