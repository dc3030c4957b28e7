from collections import Counter
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter
from statistics import mean

from rosterflow.plans import delivery
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of

position = itemgetter("topic", "msg_partition", "msg_offset")


def producer_day(send):
    return send["producer"], send["sent_at"].date()


def partitions(data):
    messages = sorted(data.table("topic_messages"), key=position)
    return plain.group_by(messages, itemgetter("topic", "msg_partition")).values()


def test_delivery_report(spark, data):
    topic_counts = Counter(row["topic"] for row in data.table("topic_messages"))
    expected = [
        {
            **messages[0],
            "messages": len(messages),
            "first_offset": messages[0]["msg_offset"],
            "last_offset": messages[-1]["msg_offset"],
            "missing_offsets": messages[-1]["msg_offset"]
            - messages[0]["msg_offset"]
            + 1
            - len(messages),
            "first_ts": min(row["msg_ts"] for row in messages),
            "last_ts": max(row["msg_ts"] for row in messages),
            "keyed": sum(row["msg_key"] is not None for row in messages),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in messages),
            "share": len(messages) / topic_counts[messages[0]["topic"]],
        }
        for messages in partitions(data)
    ]
    assert_rows_equal(result_of(delivery.delivery_report, spark, data), expected)


def test_offset_gaps(spark, data):
    expected = [
        {
            **before,
            "gap_from": before["msg_offset"] + 1,
            "gap_to": after["msg_offset"] - 1,
            "missing": after["msg_offset"] - before["msg_offset"] - 1,
            "before_ts": before["msg_ts"],
            "after_ts": after["msg_ts"],
        }
        for messages in partitions(data)
        for before, after in pairwise(messages)
        if after["msg_offset"] - before["msg_offset"] > 1
    ]
    assert_rows_equal(result_of(delivery.offset_gaps, spark, data), expected)


def test_reconcile_receipts(spark, data):
    sizes = {
        position(row): len(row["msg_value"] or b"")
        for row in data.table("topic_messages")
    }
    expected = []
    for receipt in data.table("send_receipts"):
        size = sizes.get(position(receipt))
        if size is None:
            problem = "failed" if None in position(receipt) else "lost"
            expected.append({**receipt, "stored_bytes": None, "problem": problem})
        elif receipt["value_bytes"] not in (None, size):
            expected.append(
                {**receipt, "stored_bytes": size, "problem": "size_differs"}
            )
    assert_rows_equal(result_of(delivery.reconcile_receipts, spark, data), expected)


def test_retry_duplicates(spark, data):
    non_null_messages = [row for row in data.messages if row["msg_value"] is not None]
    expected = [
        {
            **row,
            "previous_offset": previous["msg_offset"],
            "makes_extra_user": not row["valid_id"],
        }
        for duplicates in plain.group_by(
            non_null_messages, itemgetter("msg_partition", "msg_key", "msg_value")
        ).values()
        for previous, row in pairwise(duplicates)
        if abs((row["msg_ts"] - previous["msg_ts"]).total_seconds()) <= 10
    ]
    assert_rows_equal(result_of(delivery.retry_duplicates, spark, data), expected)


def test_producer_health(spark, data):
    expected = []
    for (producer, day), sends in plain.group_by(
        data.table("send_receipts"), producer_day
    ).items():
        failed = [send for send in sends if None in position(send)]
        acked = [
            send for send in sends if None not in position(send) and send["acked_at"]
        ]
        latencies_ms = [
            (send["acked_at"] - send["sent_at"]) / timedelta(milliseconds=1)
            for send in acked
        ]
        errors = sorted(
            send["error_text"] for send in failed if send["error_text"] is not None
        )
        expected.append(
            {
                "producer": producer,
                "send_day": day,
                "sends": len(sends),
                "failures": len(failed),
                "slow_acks": sum(latency > 10_000 for latency in latencies_ms),
                "top_error": max(errors, key=errors.count, default=None),
                "mean_ack_ms": mean(latencies_ms) if latencies_ms else None,
                "max_ack_ms": max(latencies_ms, default=None),
            }
        )
    assert_rows_equal(result_of(delivery.producer_health, spark, data), expected)


def test_misrouted_accounts(spark, data):
    expected = []
    for user_id, updates in plain.group_by(data.updates, "id").items():
        last_timestamps = {row["msg_partition"]: row["msg_ts"] for row in updates}
        counts = {
            "partitions": len(last_timestamps),
            "messages": len(updates),
            "wrong_keys": sum(row["msg_key"] != user_id.encode() for row in updates),
        }
        if len(last_timestamps) > 1:
            expected.append(
                {
                    "id": user_id,
                    **counts,
                    "stale": updates[-1]["msg_ts"] < max(last_timestamps.values()),
                }
            )
    assert_rows_equal(result_of(delivery.misrouted_accounts, spark, data), expected)
