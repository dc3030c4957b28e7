"""Check that no single message or response can fail a job. All test values are synthetic."""

import json

import pytest

from rosterflow.plans import drift, ingesting, producing, transfers
from tests.support import plain
from tests.support.data import Data, assert_rows_equal, at, make_message, rows

DEEPLY_NESTED_JSON = '{"a":' * 900 + "1" + "}" * 900
LONG_STRING = "x" * 3_000_000
PARSEABLE_VALUES = [
    DEEPLY_NESTED_JSON,
    f"[{DEEPLY_NESTED_JSON}]",
    json.dumps(LONG_STRING),
]
EXPECTED_STORED_VALUES = [DEEPLY_NESTED_JSON, f"[{DEEPLY_NESTED_JSON}]", LONG_STRING]
VALUES_OVER_PARSER_LIMITS = ["[" * 5000 + "]" * 5000, "9" * 2000]


@pytest.fixture(scope="module")
def extreme(odd, tmp_path_factory):
    profile = json.loads(odd.profiles[0]["body"])["results"][0]
    profile["location"]["postcode"] = "VALUE"
    body = json.dumps({"results": [profile]})
    values = PARSEABLE_VALUES + VALUES_OVER_PARSER_LIMITS
    users = [f'{{"post_code":{value}}}' for value in values]
    responses = [
        {
            "request_id": n,
            "run_id": 1,
            "fetched_at": at(0),
            "status": 200,
            "body": body.replace('"VALUE"', value),
        }
        for n, value in enumerate(values)
    ]
    messages = [
        make_message(n, text)
        for n, text in enumerate([*users, *(f"[{user}]" for user in users)])
    ]
    return Data.write(
        tmp_path_factory.mktemp("extreme"),
        topic_messages=messages,
        api_responses=responses,
    ).path


def test_every_message_is_stored(spark, extreme):
    stored = [row["post_code"] for row in rows(ingesting.ingest_users(spark, extreme))]
    assert len(stored) == 10 and sorted(filter(None, stored)) == sorted(
        EXPECTED_STORED_VALUES
    )


def test_schema_drift_reports_types_of_deeply_nested_values(spark, extreme):
    actual_df = drift.message_schema_drift(spark, extreme).select(
        "json_type", "messages"
    )
    assert_rows_equal(
        actual_df,
        [
            {"json_type": json_type, "messages": 1}
            for json_type in ("object", "array", "string")
        ],
    )


def test_path_profiling_includes_deeply_nested_leaves(spark, extreme):
    paths = {
        row["json_path"] for row in rows(drift.profile_response_paths(spark, extreme))
    }
    assert {
        f"$.results[].location.postcode{suffix}{'.a' * 900}" for suffix in ("", "[]")
    } <= paths


def test_number_exceeding_double_range_is_published_as_number(spark, odd, tmp_path):
    profile = json.loads(odd.profiles[0]["body"])["results"][0]
    profile["location"]["postcode"] = "VALUE"
    body = json.dumps({"results": [profile]})
    values = ["1e999", "-1E+400", '"Infinity"', "1.0", "7"]
    responses = [
        {"request_id": n, "status": 200, "body": body.replace('"VALUE"', v)}
        for n, v in enumerate(values)
    ]
    published = rows(
        producing.publish_profiles(
            spark, Data.write(tmp_path, api_responses=responses).path
        )
    )
    actual = {
        row["request_id"]: repr(plain.parse_strict_json(row["payload"])["post_code"])
        for row in published
    }
    assert actual == {
        request_id: repr(json.loads(value)) for request_id, value in enumerate(values)
    }


def test_deeply_nested_values_are_repaired_and_published(spark, extreme):
    expected = [{"post_code": value} for value in EXPECTED_STORED_VALUES]
    for job in (transfers.repair_rejected_messages, producing.publish_profiles):
        assert_rows_equal(job(spark, extreme).select("post_code"), expected)


def test_responses_exceeding_parser_limits_are_rejected(spark, extreme):
    assert [
        row["reason"] for row in rows(producing.response_rejects(spark, extreme))
    ] == ["bad_json"] * 2


def test_repair_extracts_object_at_end_of_long_array(spark, tmp_path):
    messages = [
        make_message(0, json.dumps([1] * 300_000 + [{"email": "last@mail.example"}]))
    ]
    repaired_df = transfers.repair_rejected_messages(
        spark, Data.write(tmp_path, topic_messages=messages).path
    )
    assert_rows_equal(
        repaired_df.select("element_no", "email"),
        [{"element_no": 300_000, "email": "last@mail.example"}],
    )
