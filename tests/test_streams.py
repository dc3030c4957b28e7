from collections import defaultdict
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from rosterflow.plans import streams
from rosterflow.streaming.archive import TopicArchive
from rosterflow.streaming.lateness import LatenessRouter
from tests.support import plain
from tests.support.data import (
    Data,
    make_arrow_table,
    assert_rows_equal,
    assert_unique_uuids,
    result_of,
    rows,
)

position = itemgetter("topic", "msg_partition", "msg_offset")


def hourly_signups(data):
    def group_key(row):
        return (
            plain.truncate_to_hour(row["msg_ts"]),
            plain.parse_address(row["address"])["country"] or "unknown",
        )

    return [
        {
            "hour_start": hour,
            "country": country,
            "signups": len(signups),
            "without_email": sum(row["email"] is None for row in signups),
        }
        for (hour, country), signups in plain.group_by(data.signups, group_key).items()
    ]


def expected_error_rates(data):
    windows = defaultdict(list)
    for row in data.responses:
        for slide_offset in range(4):
            windows[(row["fetched_at"].timestamp() // 15 - slide_offset) * 15].append(
                row
            )
    expected = []
    for start, responses in windows.items():
        failures = sum(
            row["reason"] in ("transport", "http_error") for row in responses
        )
        latencies = [
            row["elapsed_ms"] for row in responses if row["elapsed_ms"] is not None
        ]
        expected.append(
            {
                "window_start": datetime.fromtimestamp(start, UTC),
                "responses": len(responses),
                "failures": failures,
                "failure_rate": failures / len(responses),
                "mean_elapsed_ms": (
                    sum(latencies) / len(latencies) if latencies else None
                ),
            }
        )
    return expected


def distinct_signups(data):
    return {
        row["msg_value"]: {**row, "digest": sha256(row["msg_value"]).hexdigest()}
        for row in data.signups
    }.values()


def edit_sessions(data):
    sessions = []
    for user_id, updates in plain.group_by(data.updates, "id").items():
        session = None
        for msg_ts in sorted(row["msg_ts"] for row in updates):
            if not session or msg_ts - session["session_end"] > timedelta(minutes=30):
                sessions.append(
                    session := {"id": user_id, "session_start": msg_ts, "messages": 0}
                )
            session.update(session_end=msg_ts, messages=session["messages"] + 1)
    return sessions


def confirmed_sends(data):
    timestamps = {position(row): row["msg_ts"] for row in data.table("topic_messages")}
    return [
        {**receipt, "msg_ts": msg_ts}
        for receipt in data.table("send_receipts")
        if (msg_ts := timestamps.get(position(receipt)))
        and abs(msg_ts - receipt["sent_at"]) <= timedelta(seconds=10)
    ]


def email_changes(data):
    email_updates = [
        {**row, "new_email": email}
        for row in data.updates
        if (email := plain.normalise(row["email"]))
    ]
    return [
        {**row, "old_email": previous["new_email"], "changed_at": row["msg_ts"]}
        for updates in plain.group_by(email_updates, "id").values()
        for previous, row in pairwise(updates)
        if row["new_email"] != previous["new_email"]
    ]


def expected_lookup_entries(data):
    current = {**data.users, **{row["id"]: row for row in data.updates}}
    return [
        {**user, "email_key": email}
        for user in current.values()
        if (email := plain.normalise(user["email"]))
    ]


def returning_signups(data):
    accounts = plain.group_by(
        data.users.values(), lambda user: plain.mailbox(user["email"])
    )
    return [
        {
            **row,
            "email_key": key,
            "stored_accounts": len(accounts[key]),
            "stored_id": min(u["id"] for u in accounts[key]),
        }
        for row in data.signups
        if (key := plain.mailbox(row["email"])) and key in accounts
    ]


def late_messages(data):
    late_rows, max_ts_by_partition = [], {}
    for row in data.messages:
        max_ts = max_ts_by_partition.get(row["msg_partition"], row["msg_ts"])
        if max_ts - row["msg_ts"] > timedelta(minutes=10):
            late_rows.append(
                {
                    **row,
                    "high_mark": max_ts,
                    "late_seconds": (max_ts - row["msg_ts"]) // timedelta(seconds=1),
                }
            )
        max_ts_by_partition[row["msg_partition"]] = max(max_ts, row["msg_ts"])
    return late_rows


def test_stream_archive_topic(spark, data, tmp_path):
    messages = [
        {**row, "msg_day": row["msg_ts"].date()} for row in data.table("topic_messages")
    ]
    expected = [
        {
            **daily_messages[0],
            "messages": len(daily_messages),
            "null_values": sum(row["msg_value"] is None for row in daily_messages),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in daily_messages),
            "distinct_positions": len(daily_messages),
        }
        for daily_messages in plain.group_by(
            messages, itemgetter("topic", "msg_day")
        ).values()
    ]
    assert_rows_equal(
        streams.stream_archive_topic(spark, data.path, str(tmp_path)), expected
    )
    assert_rows_equal(TopicArchive(spark, str(tmp_path / "archive")).read(), messages)


def test_stream_signups_hourly(spark, data):
    assert_rows_equal(
        result_of(streams.stream_signups_hourly, spark, data), hourly_signups(data)
    )


def test_stream_api_error_rate(spark, data):
    assert_rows_equal(
        result_of(streams.stream_api_error_rate, spark, data),
        expected_error_rates(data),
    )


def test_stream_distinct_signups(spark, data):
    actual = rows(result_of(streams.stream_distinct_signups, spark, data))
    assert_rows_equal(actual, distinct_signups(data), ignore=["id"])
    assert_unique_uuids(actual)


def test_stream_edit_sessions(spark, data):
    assert_rows_equal(
        result_of(streams.stream_edit_sessions, spark, data), edit_sessions(data)
    )


def test_stream_match_receipts(spark, data):
    assert_rows_equal(
        result_of(streams.stream_match_receipts, spark, data), confirmed_sends(data)
    )


def test_stream_email_changes(spark, data):
    assert_rows_equal(
        result_of(streams.stream_email_changes, spark, data), email_changes(data)
    )


def test_email_lookup_table(spark, data):
    assert_rows_equal(
        result_of(streams.email_lookup_table, spark, data),
        expected_lookup_entries(data),
    )


def test_stream_returning_signups(spark, data):
    assert_rows_equal(
        result_of(streams.stream_returning_signups, spark, data),
        returning_signups(data),
    )


def test_stream_late_messages(spark, data, tmp_path):
    late_rows = late_messages(data)
    assert_rows_equal(
        streams.stream_late_messages(spark, data.path, str(tmp_path)), late_rows
    )

    router = LatenessRouter(spark, str(tmp_path))
    late_positions = set(map(position, late_rows))
    assert_rows_equal(router.late.read(), late_rows)
    assert_rows_equal(
        router.on_time.read(),
        [row for row in data.messages if position(row) not in late_positions],
    )


@pytest.mark.parametrize(
    ("job", "expected", "ignore"),
    [
        (streams.stream_distinct_signups, distinct_signups, ["id"]),
        (streams.stream_email_changes, email_changes, []),
    ],
)
def test_job_resumes_from_existing_output(spark, odd, tmp_path, job, expected, ignore):
    midpoint = len(odd.messages) // 2
    data = Data.write(tmp_path / "data", topic_messages=odd.messages[:midpoint])
    job(spark, data.path, str(tmp_path / "out"))
    second_batch = make_arrow_table(odd.messages[midpoint:], "topic_messages")
    pq.write_table(
        second_batch, data.folder / "topic_messages.parquet" / "later.parquet"
    )
    assert_rows_equal(
        job(spark, data.path, str(tmp_path / "out")), expected(odd), ignore
    )
