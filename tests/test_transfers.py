import json

import pytest

from rosterflow.operators.messages import parse_messages
from rosterflow.plans import transfers
from rosterflow.plans.ingesting import copy_stored_users
from rosterflow.sources.tables import read_table
from rosterflow.sources.topics import FolderTopic
from tests.support import plain
from tests.support.data import (
    assert_rows_equal,
    assert_unique_uuids,
    make_df,
    result_of,
    rows,
    make_uuid,
)


def test_import_legacy_users(spark, data):
    expected = {}
    for row in sorted(data.table("legacy_users"), key=lambda row: row["export_id"]):
        supplied_id = plain.valid_id(row["id"])
        expected[supplied_id or row["export_id"]] = {
            **plain.NULL_FIELDS,
            **row,
            "post_code": plain.as_text(row["post_code"]),
            "supplied_id": supplied_id,
            "was_stored": supplied_id in data.users,
        }
    actual = rows(result_of(transfers.import_legacy_users, spark, data))
    assert_rows_equal(actual, expected.values(), ignore=["id"])
    assert_unique_uuids(actual)
    assert all(row["supplied_id"] in (None, row["id"]) for row in actual)


def test_repeated_import_overwrites_only_imported_users(spark, odd, tmp_path):
    table = copy_stored_users(spark, odd.path, str(tmp_path))
    for _ in range(2):
        written = rows(
            transfers.import_users(
                table, read_table(spark, odd.path, "legacy_users"), "old"
            )
        )
        assert_rows_equal(
            table.read(), {**odd.users, **{row["id"]: row for row in written}}.values()
        )


def test_insert_new_profiles(spark, data):
    known_emails = {plain.normalise(user["email"]) for user in data.users.values()}
    expected = []
    for row in sorted(
        data.profiles, key=lambda row: (row["fetched_at"], row["request_id"])
    ):
        email = plain.normalise(row["email"])
        if email is None or email not in known_emails:
            known_emails.add(email)
            expected.append(row)
    actual = rows(result_of(transfers.insert_new_profiles, spark, data))
    assert_rows_equal(actual, expected, ignore=["id"])
    assert_unique_uuids([*actual, *data.users.values()])


def test_insert_unknown_profiles_is_idempotent(spark, odd, tmp_path):
    table = copy_stored_users(spark, odd.path, str(tmp_path))
    responses = read_table(spark, odd.path, "api_responses")
    inserted = rows(transfers.insert_unknown_profiles(table, responses))
    assert transfers.insert_unknown_profiles(table, responses).isEmpty()
    assert_rows_equal(table.read(), [*odd.users.values(), *inserted])


def test_republish_users(spark, data):
    actual = rows(transfers.republish_users(spark, data.path))
    for row in actual:
        row["payload"] = json.dumps(json.loads(row["payload"]))
    assert_rows_equal(
        actual,
        [
            {**user, "key_text": user["id"], "payload": json.dumps(user)}
            for user in data.users.values()
        ],
    )


def test_migrate_user_table(spark, data):
    assert_rows_equal(
        result_of(transfers.migrate_user_table, spark, data), data.users.values()
    )


@pytest.mark.parametrize(
    "target",
    [
        [],
        [{"id": make_uuid(1), "email": ""}],
        [{"id": make_uuid(2)}],
        [{"id": make_uuid(1)}] * 2,
    ],
)
def test_migration_check_raises_on_mismatch(spark, target):
    with pytest.raises(transfers.MigrationError):
        transfers.check_same_users(
            make_df(spark, [{"id": make_uuid(1)}], "stored_users"),
            make_df(spark, target, "stored_users"),
        )


def test_repair_rejected_messages(spark, data, tmp_path):
    expected = []
    for row in data.messages:
        payload = plain.parse_strict_json(
            (row["msg_value"] or b"").decode(errors="replace")
        )
        repair, elements = (
            ("unquoted", [plain.parse_strict_json(payload)])
            if isinstance(payload, str)
            else ("unwrapped", payload)
        )
        for index, element in enumerate(elements if isinstance(elements, list) else []):
            if isinstance(element, dict):
                recovered = {
                    **plain.extract_user(element),
                    "form": "object",
                    "repair": repair,
                    "element_no": index,
                }
                expected.append({**row, **recovered})
    assert_rows_equal(
        transfers.repair_rejected_messages(spark, data.path, str(tmp_path)), expected
    )

    republished = parse_messages(FolderTopic(spark, str(tmp_path / "topic")).read())
    assert_rows_equal(republished.select("form", "id", *plain.FIELDS), expected)
