from collections import Counter
from datetime import date

from pyspark.sql.functions import expr, format_string

from rosterflow.plans import sketches
from rosterflow.sources.tables import read_messages
from tests.support import plain
from tests.support.data import assert_rows_equal, rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_hot_ids(actual, exact_counts):
    total = exact_counts.total()
    reported_ids = {row["id"] for row in actual}
    assert len(reported_ids) == len(actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_ids
    for row in actual:
        assert row["total_messages"] == total
        assert exact_counts[row["id"]] >= 0.001 * total
        assert abs(row["est_messages"] - exact_counts[row["id"]]) <= 0.001 * total


def test_approx_active_users(spark, data):
    updates_by_day = plain.group_by(data.updates, lambda row: row["msg_ts"].date())
    actual = rows(sketches.approx_active_users(spark, data.path))
    assert_rows_equal(
        actual,
        [
            {"msg_day": d, "messages": len(updates)}
            for d, updates in updates_by_day.items()
        ],
        ["day_users", "week_users"],
    )
    for row in actual:
        week_updates = [
            update
            for day, updates in updates_by_day.items()
            if 0 <= (row["msg_day"] - day).days <= 6
            for update in updates
        ]
        assert is_close(
            row["day_users"],
            len({update["id"] for update in updates_by_day[row["msg_day"]]}),
        )
        assert is_close(
            row["week_users"], len({update["id"] for update in week_updates})
        )


def test_estimates_active_accounts_for_arbitrary_date_range(spark, sample):
    start_date = date(2024, 1, 3)
    end_date = date(2024, 1, 19)
    exact_count = len(
        {
            row["id"]
            for row in sample.updates
            if start_date <= row["msg_ts"].date() <= end_date
        }
    )
    daily_sketches_df = sketches.build_daily_account_sketches(
        read_messages(spark, sample.path)
    )
    assert is_close(
        sketches.estimate_active_accounts(daily_sketches_df, start_date, end_date),
        exact_count,
    )


def test_approx_hot_ids(spark, data):
    assert_hot_ids(
        rows(sketches.approx_hot_ids(spark, data.path)),
        Counter(row["id"] for row in data.updates),
    )


def test_finds_hot_ids_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN id % 310 WHEN id % 10 = 2 THEN id % 800 ELSE id END"
    )
    ids_df = spark.range(0, 150_000, 1, 5).select(
        format_string("00000000-0000-0000-0000-%012d", account_expr).alias("id")
    )
    messages_df = ids_df.selectExpr(
        "binary(to_json(struct(id))) AS msg_value",
        "0 AS msg_partition",
        "0 AS msg_offset",
        "now() AS msg_ts",
    )
    assert_hot_ids(
        rows(sketches.find_hot_accounts(messages_df)),
        Counter(row["id"] for row in rows(ids_df)),
    )


def test_approx_known_emails(spark, data, tmp_path):
    stored_emails = {plain.normalise(user["email"]) for user in data.users.values()}
    fetched_emails = {plain.normalise(row["email"]) for row in data.profiles} - {None}
    actual = rows(
        sketches.approx_known_emails(spark, data.path, str(tmp_path / "filter"))
    )
    assert_rows_equal(
        actual,
        [{"email_key": email} for email in fetched_emails],
        ignore=["maybe_stored"],
    )

    positives = {row["email_key"] for row in actual if row["maybe_stored"]}
    assert fetched_emails & stored_emails <= positives
    assert (
        len(positives - stored_emails) <= 0.01 * len(fetched_emails - stored_emails) + 3
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("filter/*.parquet"))
        <= 4 * len(data.users) + 4096
    )
