from collections import defaultdict

from rosterflow.plans import drift
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of


def leaves(value, path="$"):
    if isinstance(value, dict) and value:
        return [
            leaf
            for key, child in value.items()
            for leaf in leaves(child, f"{path}.{key}")
        ]
    if isinstance(value, list) and value:
        return [leaf for child in value for leaf in leaves(child, f"{path}[]")]
    return [(path, plain.json_type(value))]


def test_message_schema_drift(spark, data):
    timestamps_by_field_type = defaultdict(list)
    for row in data.messages:
        for name, value in (plain.parse_leading_object(row["msg_value"]) or {}).items():
            timestamps_by_field_type[name, plain.json_type(value)].append(row["msg_ts"])
    expected = [
        {
            "field_name": name,
            "json_type": json_type,
            "in_schema": name in ["id", *plain.FIELDS],
            "messages": len(timestamps),
            "first_ts": min(timestamps),
            "last_ts": max(timestamps),
        }
        for (name, json_type), timestamps in timestamps_by_field_type.items()
    ]
    assert_rows_equal(result_of(drift.message_schema_drift, spark, data), expected)


def test_profile_response_paths(spark, data):
    responses_by_leaf = defaultdict(list)
    for row in data.responses:
        if row["reason"] not in ("transport", "http_error", "bad_json"):
            for leaf in leaves(plain.parse_strict_json(row["body"])):
                responses_by_leaf[leaf].append(row)
    expected = [
        {
            "json_path": path,
            "json_type": json_type,
            "leaves": len(occurrences),
            "responses": len({row["request_id"] for row in occurrences}),
            "first_seen": min(row["fetched_at"] for row in occurrences),
        }
        for (path, json_type), occurrences in responses_by_leaf.items()
    ]
    assert_rows_equal(drift.profile_response_paths(spark, data.path), expected)
