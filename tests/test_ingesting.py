from unittest.mock import patch
from uuid import UUID

import pytest

from rosterflow.plans import ingesting
from rosterflow.sources.user_tables import ParquetUserTable, TableSchemaMismatchError
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.run import Drain, Timed
from tests.support import plain
from tests.support.data import (
    Data,
    assert_rows_equal,
    assert_unique_uuids,
    make_df,
    make_message,
    result_of,
    rows,
    make_uuid,
)


def assert_user_table(result_df, stored_users, messages):
    expected = {
        user_id: {**user, "user_ref": user_id} for user_id, user in stored_users.items()
    }
    expected.update({row["user_ref"]: row for row in messages})
    actual = rows(result_df)
    assert_rows_equal(actual, expected.values(), ignore=["id"])
    assert_unique_uuids(actual)
    assert all(
        row["id"] == row["user_ref"] for row in actual if ":" not in row["user_ref"]
    )


def test_bootstrap_user_table(spark, data):
    assert_rows_equal(
        result_of(ingesting.bootstrap_user_table, spark, data), data.users.values()
    )


def test_ingest_users(spark, data):
    assert_user_table(result_of(ingesting.ingest_users, spark, data), {}, data.messages)


def test_ingest_users_restart(spark, data):
    assert_user_table(
        result_of(ingesting.ingest_users_restart, spark, data),
        data.users,
        data.messages,
    )


def test_restart_drill_crashes_once_and_writes_each_batch_once(spark, sample, tmp_path):
    with patch.object(ingesting, "_crash", wraps=ingesting._crash) as crash_spy:
        ingesting.ingest_users_restart(spark, sample.path, str(tmp_path))
    assert [call.args[0].number for call in crash_spy.call_args_list] == [1]
    assert ParquetUserTable.private(spark, str(tmp_path)).versions.next_number() == 3


def test_api_to_user_table(spark, data):
    actual = rows(result_of(ingesting.api_to_user_table, spark, data))
    assert_rows_equal(actual, data.profiles, ignore=["id"])
    assert_unique_uuids(actual)


def test_ingest_with_quarantine(spark, data):
    quarantined, users_by_ref = [], {}
    for row in data.messages:
        reason = (
            "unreadable"
            if row["form"] != "object"
            else "no_email" if row["email"] is None else None
        )
        record = {**row, "supplied_id": row["valid_id"], "reason": reason}
        if reason:
            quarantined.append({**record, "destination": "quarantine"})
        else:
            users_by_ref[row["user_ref"]] = {**record, "destination": "table"}
    assert_rows_equal(
        result_of(ingesting.ingest_with_quarantine, spark, data),
        [*quarantined, *users_by_ref.values()],
    )


def test_ingest_batch_audit(spark, data):
    expected = [
        {
            "batch_day": day,
            "rows_in": len(batch),
            "ids_valid": sum(bool(row["valid_id"]) for row in batch),
            "ids_missing": sum(not row["id"] for row in batch),
            "ids_invalid": sum(
                bool(row["id"]) and not row["valid_id"] for row in batch
            ),
            "rows_written": len({row["user_ref"] for row in batch}),
            "rows_all_null": sum(map(plain.is_empty, batch)),
        }
        for day, batch in plain.group_by(
            data.messages, lambda row: row["msg_ts"].date()
        ).items()
    ]
    assert_rows_equal(result_of(ingesting.ingest_batch_audit, spark, data), expected)


def test_parse_user_messages(spark, data):
    assert_rows_equal(
        result_of(ingesting.parse_user_messages, spark, data), data.messages
    )


def test_replaced_id_log(spark, data):
    expected = [
        {
            **row,
            "raw_id": row["id"],
            "canonical_id": row["valid_id"],
            "outcome": "respelled" if row["valid_id"] else "replaced",
        }
        for row in data.messages
        if row["id"] and row["id"] != row["valid_id"]
    ]
    actual = rows(result_of(ingesting.replaced_id_log, spark, data))
    assert_rows_equal(actual, expected, ignore=["id"])
    assert_unique_uuids([row for row in actual if row["outcome"] == "replaced"])
    assert all(
        row["id"] == row["canonical_id"]
        for row in actual
        if row["outcome"] == "respelled"
    )


def test_logged_ids_exist_in_user_table(spark, odd):
    stored_ids = {row["id"] for row in rows(ingesting.ingest_users(spark, odd.path))}
    logged_ids = {row["id"] for row in rows(ingesting.replaced_id_log(spark, odd.path))}
    assert logged_ids and logged_ids <= stored_ids


def test_preview_messages(spark, data):
    sorted_messages = sorted(
        data.messages, key=lambda row: (row["msg_partition"], row["msg_offset"])
    )
    expected = [
        {**row, "batch_day": day, "row_no": row_number}
        for day, batch in plain.group_by(
            sorted_messages, lambda row: row["msg_ts"].date()
        ).items()
        for row_number, row in enumerate(batch[:20], 1)
    ]
    assert_rows_equal(result_of(ingesting.preview_messages, spark, data), expected)


def test_update_can_reference_generated_signup_id(spark, tmp_path):
    messages = [make_message(0, {"email": "first@mail.example"})]
    (user,) = rows(
        ingesting.ingest_users(
            spark, Data.write(tmp_path / "before", topic_messages=messages).path
        )
    )
    messages.append(make_message(1, {"id": user["id"], "email": "second@mail.example"}))
    users_df = ingesting.ingest_users(
        spark, Data.write(tmp_path / "after", topic_messages=messages).path
    )
    assert_rows_equal(
        users_df.select("id", "email"),
        [{"id": user["id"], "email": "second@mail.example"}],
    )


def test_bootstrap_rerun_preserves_later_upserts(spark, odd, tmp_path):
    ingesting.bootstrap_user_table(
        spark, odd.path, str(tmp_path), namespace="bootstrapped"
    )
    updated_user = {**odd.users[make_uuid(10)], "email": "changed@mail.example"}
    ParquetUserTable(spark, str(tmp_path), "bootstrapped").upsert(
        make_df(spark, [updated_user], "stored_users")
    )
    ingesting.bootstrap_user_table(
        spark, odd.path, str(tmp_path), namespace="bootstrapped"
    )
    assert_rows_equal(
        spark.table("bootstrapped.created_users"),
        {**odd.users, make_uuid(10): updated_user}.values(),
    )


def test_trial_bootstrap_replaces_trial_tables_but_not_persistent_tables(
    spark, odd, sample, tmp_path
):
    for data in (odd, sample):
        ingesting.bootstrap_user_table(spark, data.path)
        assert_rows_equal(
            spark.table("spark_streams.created_users"), data.users.values()
        )
    trial_df = ingesting.bootstrap_user_table(
        spark, sample.path, namespace="chosen", name="people"
    )
    ingesting.bootstrap_user_table(
        spark, odd.path, str(tmp_path), namespace="chosen", name="people"
    )
    with pytest.raises(TableSchemaMismatchError):
        ingesting.bootstrap_user_table(
            spark, sample.path, namespace="chosen", name="people"
        )
    assert_rows_equal(spark.table("chosen.people"), odd.users.values())
    assert_rows_equal(trial_df, sample.users.values())


def test_restart_drill_crashes_with_equal_offsets_and_raises_if_no_crash_occurs(
    spark, tmp_path
):
    data = Data.write(
        tmp_path / "in",
        topic_messages=[make_message(7, "{}", partition) for partition in range(3)],
    )
    with patch.object(ingesting, "_crash", wraps=ingesting._crash) as crash_spy:
        assert (
            ingesting.ingest_users_restart(
                spark, data.path, str(tmp_path / "out")
            ).count()
            == 3
        )
    assert crash_spy.call_count == 1
    with pytest.raises(RuntimeError, match="proved nothing"):
        ingesting.ingest_users_restart(spark, data.path, str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("options", "schedule"),
    [
        ({}, Drain()),
        ({"follow": True}, Timed(5, 300)),
        ({"limit_seconds": 9}, Timed(5, 9)),
    ],
)
def test_timing_options_determine_schedule(spark, empty, options, schedule):
    with patch.object(Consumer, "run") as mock_run:
        ingesting.ingest_users(spark, empty.path, **options)
    assert mock_run.call_args.args[1].schedule == schedule


def test_ingest_with_random_ids(spark, data, tmp_path):
    actual = rows(ingesting.ingest_with_random_ids(spark, data.path, str(tmp_path)))
    assert_rows_equal(
        actual, [row for row in data.messages if not row["valid_id"]], ignore=["id"]
    )
    assert_unique_uuids(
        actual + rows(ingesting.ingest_with_random_ids(spark, data.path))
    )
    assert all(UUID(row["id"]).version == 4 for row in actual)
    assert (
        '"created_users" (id UUID PRIMARY KEY, first_name TEXT,'
        in (tmp_path / "table.cql").read_text()
    )
