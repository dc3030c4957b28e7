from collections import Counter
from operator import itemgetter

import pytest

from rosterflow.plans import api_health
from rosterflow.sources.tables import read_table
from tests.support import plain
from tests.support.data import assert_rows_equal, result_of

STAGES = (
    "unanswered",
    "transport",
    "http_error",
    "bad_json",
    "no_result",
    "missing_path",
    "accepted",
)


def expected_outages(data):
    outages = []
    for responses in plain.group_by(
        sorted(data.responses, key=itemgetter("fetched_at", "request_id")), "run_id"
    ).values():
        streak = []
        for row in [*responses, None]:
            if row and row["reason"] in ("transport", "http_error"):
                streak.append(row)
                continue
            if len(streak) >= 3:
                outages.append(
                    {
                        "run_id": streak[0]["run_id"],
                        "first_request_id": streak[0]["request_id"],
                        "started_at": streak[0]["fetched_at"],
                        "ended_at": streak[-1]["fetched_at"],
                        "failures": len(streak),
                        "transport_failures": sum(
                            failure["status"] is None for failure in streak
                        ),
                        "recovered_at": row and row["fetched_at"],
                    }
                )
            streak = []
    return outages


def test_poll_run_funnel(spark, data):
    outcomes = {
        row["request_id"]: row["reason"] or "accepted" for row in data.responses
    }
    requests_by_run = plain.group_by(data.table("api_requests"), "run_id")
    expected = []
    for run in data.table("poll_runs"):
        counts = Counter(
            outcomes.get(row["request_id"], "unanswered")
            for row in requests_by_run.get(run["run_id"], [])
        )
        expected.append(
            {
                **run,
                "planned": counts.total(),
                **{stage: counts[stage] for stage in STAGES},
            }
        )
    assert_rows_equal(result_of(api_health.poll_run_funnel, spark, data), expected)


def test_api_outages(spark, data):
    assert_rows_equal(
        result_of(api_health.api_outages, spark, data), expected_outages(data)
    )


@pytest.mark.parametrize("slices", [7, 120])
def test_outages_are_merged_across_slices(spark, odd, slices):
    assert expected_outages(odd)
    assert_rows_equal(
        api_health.find_failure_streaks(
            read_table(spark, odd.path, "api_responses"), slices=slices
        ),
        expected_outages(odd),
    )
