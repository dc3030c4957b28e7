import json
from collections import Counter

from rosterflow.plans import stages
from tests.support import plain
from tests.support.data import assert_rows_equal, assert_unique_uuids, rows


def get_responses_with_result(dataset):
    return [row for row in dataset.responses if row["reason"] in (None, "missing_path")]


def test_read_json_responses(spark, odd):
    expected = [
        row
        for row in odd.responses
        if row["reason"] not in ("transport", "http_error", "bad_json")
    ]
    assert_rows_equal(stages.read_json_responses(spark, odd.path), expected)


def test_extract_first_results(spark, odd):
    results = rows(stages.extract_first_results(spark, odd.path))
    actual = sorted((row["request_id"], json.loads(row["profile"])) for row in results)
    assert actual == sorted(
        (row["request_id"], json.loads(row["body"])["results"][0])
        for row in get_responses_with_result(odd)
    )


def test_check_required_paths(spark, odd):
    expected = [
        {**row, "complete": not row["reason"]} for row in get_responses_with_result(odd)
    ]
    assert_rows_equal(stages.check_required_paths(spark, odd.path), expected)


def test_flatten_profiles(spark, odd):
    assert_rows_equal(stages.flatten_profiles(spark, odd.path), odd.profiles)


def test_encode_profiles(spark, odd):
    payloads = {
        row["request_id"]: plain.as_text(row["profile"]) for row in odd.profiles
    }
    expected = [
        {
            "request_id": request_id,
            "payload": payload,
            "value_bytes": len(payload.encode()),
        }
        for request_id, payload in payloads.items()
    ]
    assert_rows_equal(stages.encode_profiles(spark, odd.path), expected)


def test_decode_messages(spark, odd):
    def decode(value):
        return None if value is None else value.decode(errors="replace")

    expected = [
        {**row, "key_text": decode(row["msg_key"]), "payload": decode(row["msg_value"])}
        for row in odd.messages
    ]
    assert_rows_equal(stages.decode_messages(spark, odd.path), expected)


def test_validate_supplied_ids(spark, odd):
    counts = Counter(row["id"] for row in odd.messages if row["id"] is not None)
    expected = [
        {"raw_id": raw_id, "canonical_id": plain.valid_id(raw_id), "messages": n}
        for raw_id, n in counts.items()
    ]
    assert_rows_equal(stages.validate_supplied_ids(spark, odd.path), expected)


def test_get_assigned_ids(spark, odd):
    by_id_generated = plain.group_by(
        rows(stages.get_assigned_ids(spark, odd.path)), "id_generated"
    )
    assert_rows_equal(by_id_generated[False], odd.updates, ignore=["id_generated"])
    assert_rows_equal(
        by_id_generated[True],
        [row for row in odd.messages if not row["valid_id"]],
        ignore=["id", "id_generated"],
    )
    assert_unique_uuids(by_id_generated[True])


def test_checked_messages(spark, odd):
    expected = [
        {
            **row,
            "reason": (
                "unreadable"
                if row["form"] != "object"
                else "no_email" if row["email"] is None else None
            ),
        }
        for row in odd.messages
    ]
    assert_rows_equal(stages.checked_messages(spark, odd.path), expected)


def test_last_updates(spark, odd):
    assert_rows_equal(
        stages.last_updates(spark, odd.path),
        {row["id"]: row for row in odd.updates}.values(),
    )


def test_conform_legacy_export(spark, odd):
    expected = [
        {**plain.NULL_FIELDS, **row, "post_code": plain.as_text(row["post_code"])}
        for row in odd.table("legacy_users")
    ]
    result_df = stages.conform_legacy_export(spark, odd.path)
    assert result_df.columns == ["export_id", "id", *plain.FIELDS]
    assert_rows_equal(result_df, expected)
