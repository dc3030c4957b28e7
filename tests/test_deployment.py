import json
from contextlib import nullcontext
from unittest.mock import patch

from rosterflow.plans.deployment import run_live_services
from rosterflow.sources.http import Endpoint
from rosterflow.sources.topics import FolderTopic
from tests.support import plain
from tests.support.data import assert_rows_equal, assert_unique_uuids, rows


def test_replay_stores_profiles_scheduled_within_run_window(spark, data):
    start_times = {
        run["run_id"]: run["started_at"]
        for run in data.table("poll_runs")
        if run["started_at"]
    }
    due_request_ids = {
        request["request_id"]
        for request in data.table("api_requests")
        if request["run_id"] in start_times
        and 0
        <= (request["due_at"] - start_times[request["run_id"]]).total_seconds()
        <= 300
    }
    actual = rows(run_live_services(spark, data.path))
    assert_rows_equal(
        actual,
        [row for row in data.profiles if row["request_id"] in due_request_ids],
        ignore=["id"],
    )
    assert_unique_uuids(actual)


def test_polls_api_until_time_limit_when_url_is_set(spark, odd, tmp_path):
    body = odd.profiles[0]["body"]
    responses = {"https://api.example/": (200, body)}
    api = Endpoint(lambda: nullcontext(lambda request: responses[request["url"]]))
    options = {"url": "https://api.example/", "topic": str(tmp_path / "topic")}
    with patch.object(Endpoint, "live", return_value=api) as mock_live:
        users_df = run_live_services(
            spark, odd.path, **options, interval_seconds=1, limit_seconds=4
        )

    mock_live.assert_called_once_with(1.0)
    published = [
        plain.extract_user(json.loads(row["msg_value"]))
        for row in rows(FolderTopic(spark, options["topic"]).read())
    ]
    assert 1 <= len(published) <= 6
    assert_rows_equal(users_df, published, ignore=["id"])


def test_runs_with_separate_checkpoints_do_not_overwrite_users(spark, odd, tmp_path):
    body = odd.profiles[0]["body"]
    options = {"url": "https://api.example/", "topic": str(tmp_path / "topic")}
    with patch.object(
        Endpoint,
        "live",
        return_value=Endpoint(lambda: nullcontext(lambda request: (200, body))),
    ):
        for _ in range(2):
            users_df = run_live_services(
                spark, odd.path, **options, interval_seconds=1, limit_seconds=2
            )
    assert_unique_uuids(rows(users_df))
    assert users_df.count() == FolderTopic(spark, options["topic"]).read().count() >= 2
