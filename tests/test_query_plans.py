"""Test the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import MagicMock

import pytest

from rosterflow.operators.rows import latest_per_key
from rosterflow.plans import (
    analytics,
    api_health,
    backlog,
    consumption,
    delivery,
    drift,
    ingesting,
    merging,
    producing,
    stages,
    streams,
)
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.streaming.emails import EmailLookup
from tests.support.data import make_df


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_nodes(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def extract_plan_details(plan_text, label):
    return " ".join(re.findall(rf"^{label}: (.*)", plan_text, re.MULTILINE))


def test_messages_are_parsed_once_without_shuffle(spark, sample, plan):
    for job in (
        ingesting.parse_user_messages,
        ingesting.replaced_id_log,
        stages.checked_messages,
    ):
        plan_text = plan(job(spark, sample.path))
        assert plan_text.count(
            "from_json("
        ) == 1 and "Exchange" not in extract_plan_nodes(plan_text)
        assert "EqualTo(topic,user_data)" in extract_plan_details(
            plan_text, "PushedFilters"
        )


def test_responses_are_parsed_once(spark, sample, plan):
    assert plan(api_health.poll_run_funnel(spark, sample.path)).count("parseJson") == 1


def test_latest_per_key_applies_group_limit_before_shuffle(spark, sample, plan):
    nodes = extract_plan_nodes(
        plan(
            latest_per_key(
                read_messages(spark, sample.path), ["msg_key"], ["msg_offset"]
            )
        )
    )
    assert nodes.count("Exchange") == 1 and nodes.index(
        "WindowGroupLimit"
    ) < nodes.index("Exchange")


def test_backfill_shuffles_each_input_once(spark, sample, plan):
    merged_df = merging.merge_messages(
        read_table(spark, sample.path, "stored_users"),
        read_messages(spark, sample.path),
    )
    assert extract_plan_nodes(plan(merged_df)).count("Exchange") == 2


@pytest.mark.parametrize(
    ("job", "wide_column"),
    [
        (delivery.offset_gaps, "msg_value"),
        (consumption.consumer_lag_hourly, "msg_value"),
        (consumption.consumption_audit, "msg_value"),
        (consumption.approx_commit_delay, "msg_value"),
        (api_health.api_outages, "body"),
        (analytics.user_demographics, "picture"),
    ],
)
def test_reports_prune_wide_columns_and_use_only_equi_joins(
    spark, sample, plan, job, wide_column
):
    plan_text = plan(job(spark, sample.path))
    assert wide_column not in extract_plan_details(plan_text, "ReadSchema")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_nodes(plan_text)
    )


def test_catch_up_pushes_down_offset_filter(spark, sample, plan):
    offsets_df = make_df(
        spark,
        [{"msg_partition": 1, "next_offset": 70}],
        "msg_partition int, next_offset bigint",
    )
    plan_text = plan(
        backlog.filter_unread_messages(read_messages(spark, sample.path), offsets_df)
    )
    assert "GreaterThanOrEqual(msg_offset,70)" in extract_plan_details(
        plan_text, "PushedFilters"
    )


def test_catch_up_pushes_down_offset_filters_with_1000_partitions(spark, sample, plan):
    offsets_df = spark.range(1000).selectExpr(
        "int(id) AS msg_partition", "id + 70 AS next_offset"
    )
    plan_text = plan(
        backlog.filter_unread_messages(read_messages(spark, sample.path), offsets_df)
    )
    assert (
        extract_plan_details(plan_text, "PushedFilters").count(
            "GreaterThanOrEqual(msg_offset,"
        )
        == 63
    )
    assert "Exchange" not in extract_plan_nodes(plan_text)


def test_profile_response_paths_uses_no_python_udfs(spark, sample, plan):
    assert not re.search(
        "Python|Arrow|Pandas",
        " ".join(
            extract_plan_nodes(plan(drift.profile_response_paths(spark, sample.path)))
        ),
    )


def test_publishing_does_not_shuffle_body_and_reparses_only_as_fallback(
    spark, sample, plan
):
    mock_topic = MagicMock()
    producing.publish_responses(
        read_table(spark, sample.path, "api_responses"), mock_topic
    )
    plan_text = plan(mock_topic.append.call_args.args[0])
    assert (
        "body" not in re.search(r"^\(\d+\) Exchange\n(.*)", plan_text, re.MULTILINE)[1]
    )
    assert plan_text.count("parseJson") == 1 and "from_json" not in re.sub(
        r" ELSE from_json\(.* END", "", plan_text
    )


def test_email_lookup_pushes_down_filter(spark, sample, plan, tmp_path):
    streams.email_lookup_table(spark, sample.path, str(tmp_path))
    plan_text = plan(EmailLookup(spark, str(tmp_path)).find(" A@mail.example"))
    assert "EqualTo(email_key,a@mail.example)" in extract_plan_details(
        plan_text, "PushedFilters"
    )
