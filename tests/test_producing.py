import json
from datetime import date

import pyarrow.parquet as pq

from rosterflow.plans import producing
from rosterflow.sources.daily import DailyUserTable
from rosterflow.sources.tables import read_table
from tests.support import plain
from tests.support.data import (
    Data,
    make_arrow_table,
    assert_rows_equal,
    assert_unique_uuids,
    result_of,
    rows,
)


def test_publish_profiles(spark, data):
    actual = rows(producing.publish_profiles(spark, data.path))
    for row in actual:
        row["payload"] = json.dumps(json.loads(row["payload"]))
    expected = [
        {
            **row,
            "topic": "user_data",
            "payload": json.dumps(row["profile"]),
            "post_code_type": plain.json_type(row["profile"]["post_code"]),
        }
        for row in data.profiles
    ]
    assert_rows_equal(actual, expected)


def test_publish_with_dead_letters(spark, data):
    expected = []
    for row in data.profiles:
        size = len(plain.as_text(row["profile"]).encode())
        outcome = (
            {"destination": "dead_letter", "reason": "too_large"}
            if size > 450
            else {"destination": "topic"}
        )
        expected.append({**row, **outcome, "value_bytes": size})
    assert_rows_equal(producing.publish_with_dead_letters(spark, data.path), expected)


def test_publishing_deduplicates_responses_across_restarts(spark, odd, tmp_path):
    data = Data.write(tmp_path / "in", api_responses=odd.responses[::2])
    producing.publish_with_dead_letters(spark, data.path, str(tmp_path / "out"))
    pq.write_table(
        make_arrow_table(odd.responses, "api_responses"),
        data.folder / "api_responses.parquet" / "later.parquet",
    )
    actual_df = producing.publish_with_dead_letters(
        spark, data.path, str(tmp_path / "out")
    )
    assert_rows_equal(actual_df.select("request_id", *plain.FIELDS), odd.profiles)


def test_poll_and_publish_stream(spark, data):
    start_times = {
        run["run_id"]: run["started_at"]
        for run in data.table("poll_runs")
        if run["started_at"]
    }
    statuses = {row["request_id"]: row["status"] for row in data.responses}
    profiles = {row["request_id"]: plain.fields(row) for row in data.profiles}
    expected = [
        {
            **request,
            "status": statuses.get(request["request_id"]),
            "published": request["request_id"] in profiles,
            **profiles.get(request["request_id"], plain.NULL_FIELDS),
        }
        for request in data.table("api_requests")
        if request["run_id"] in start_times
        and 0
        <= (request["due_at"] - start_times[request["run_id"]]).total_seconds()
        <= 300
    ]
    assert_rows_equal(
        result_of(producing.poll_and_publish_stream, spark, data), expected
    )


def test_http_fetch(spark, data):
    responses = {
        row["request_id"]: row for row in data.responses if row["status"] is not None
    }
    null_response = {"status": None, "body": None}
    expected = [
        {**responses.get(request["request_id"], null_response), **request}
        for request in data.table("api_requests")
    ]
    assert_rows_equal(result_of(producing.http_fetch, spark, data), expected)


def test_response_rejects(spark, data):
    assert_rows_equal(
        result_of(producing.response_rejects, spark, data),
        [row for row in data.responses if row["reason"]],
    )


def test_flatten_nested_profiles(spark, data):
    expected = [
        {**record, **plain.flatten(record["results"][0])}
        for record in data.table("nested_profiles")
        if record["results"] and not plain.missing_paths(record["results"][0])
    ]
    assert_rows_equal(
        result_of(producing.flatten_nested_profiles, spark, data), expected
    )


def test_daily_run_load(spark, data):
    expected, running_total = [], 0
    for day, runs in sorted(
        plain.group_by(data.table("poll_runs"), "run_date").items()
    ):
        responses = [
            row
            for row in data.responses
            if row["run_id"] in {run["run_id"] for run in runs}
        ]
        loaded_count = sum(not row["reason"] for row in responses)
        running_total += loaded_count
        counts = {
            "responses": len(responses),
            "users_loaded": loaded_count,
            "dropped": len(responses) - loaded_count,
        }
        expected.append(
            {"run_date": day, "runs": len(runs), **counts, "users_total": running_total}
        )
    assert_rows_equal(result_of(producing.daily_run_load, spark, data), expected)


def test_reloading_day_overwrites_only_its_partition(spark, odd, tmp_path):
    responses_df, runs_df = (
        read_table(spark, odd.path, name) for name in ("api_responses", "poll_runs")
    )
    run_dates = {run["run_id"]: run["run_date"] for run in odd.table("poll_runs")}
    table = DailyUserTable(spark, str(tmp_path))
    day = date(2024, 1, 15)

    def get_other_partition_mtimes():
        files = tmp_path.glob("users/run_date=*/*/*")
        return {
            path: path.stat().st_mtime_ns for path in files if str(day) not in str(path)
        }

    producing.load_days(responses_df, runs_df, table)
    initial_rows = rows(table.read())
    initial_mtimes = get_other_partition_mtimes()
    assert_unique_uuids(initial_rows)
    assert_rows_equal(
        initial_rows,
        [
            {**p, "run_date": run_dates[p["run_id"]]}
            for p in odd.profiles
            if p["run_id"] in run_dates
        ],
        ["id"],
    )

    producing.load_days(responses_df, runs_df, table, [day])
    assert_rows_equal(table.read(), initial_rows)

    producing.load_days(responses_df.filter("status = 503"), runs_df, table, [day])
    assert_rows_equal(
        table.read(), [row for row in initial_rows if row["run_date"] != day]
    )
    assert initial_mtimes and get_other_partition_mtimes() == initial_mtimes
