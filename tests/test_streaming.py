"""Check that streaming results are independent of micro-batch boundaries and crash timing."""

import json
import random
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, input_file_name, lit

from rosterflow.operators.joins import look_up
from rosterflow.plans import streams
from rosterflow.schemas import TABLE_SCHEMAS
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.http import RESPONSE_SCHEMA, Endpoint
from rosterflow.sources.tables import read_table, stream_messages, stream_parquet
from rosterflow.sources.topics import FolderTopic
from rosterflow.sources.user_tables import ParquetUserTable
from rosterflow.streaming.audit import Audit
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.counts import ApiErrorRate, HourlySignups
from rosterflow.streaming.emails import EmailChanges, EmailLookup
from rosterflow.streaming.lateness import LatenessRouter
from rosterflow.streaming.producer import Producer, stream_polling_requests
from rosterflow.streaming.quarantine import Quarantine, default_rules
from rosterflow.streaming.receipts import ConfirmedSends
from rosterflow.streaming.replay import split_log_stream
from rosterflow.streaming.run import LARGE_STATE_SETTINGS, Drain, Run, Timed
from rosterflow.streaming.service import run_service
from rosterflow.streaming.sessions import EditSessions
from rosterflow.streaming.signups import DistinctSignups, ReturningSignups
from tests import test_streams as expected
from tests.support.data import (
    make_arrow_table,
    assert_rows_equal,
    assert_unique_uuids,
    at,
    make_message,
    rows,
    make_uuid,
)


class CrashingRun(Run):
    """A stream run that fails after writing its first micro-batch but before committing it."""

    def batches(self, stream, handler, *args, **kwargs):
        def write_and_fail(batch_df, batch):
            handler(batch_df, batch)
            raise RuntimeError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            super().batches(stream, write_and_fail, *args, **kwargs)


class InputStream:
    """A Parquet streaming source for an input table that tests can append records to."""

    def __init__(self, spark, tmp_path, table="topic_messages"):
        self.folder, self.table = tmp_path / table, table
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), TABLE_SCHEMAS[table])

    def add(self, records):
        pq.write_table(
            make_arrow_table(records, self.table), self.folder / f"{uuid4()}.parquet"
        )


def split_into_thirds(records, in_order=False):
    records = records if in_order else random.Random(3).sample(records, len(records))
    return [
        records[i * len(records) // 3 : (i + 1) * len(records) // 3] for i in range(3)
    ]


def run_with_crash_and_restarts(run_job, tmp_path, batches_by_source):
    """Run three micro-batches, restarting before each. The second crashes before commit and is replayed."""
    for batch_id, run_cls in enumerate((Run, CrashingRun, Run)):
        for source, batches in batches_by_source.items():
            source.add(batches[batch_id])
        run_job(
            *(source.stream for source in batches_by_source),
            run=run_cls(str(tmp_path / "checkpoint"), Drain()),
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return InputStream(spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def table(spark, out):
    return ParquetUserTable.private(spark, out)


@pytest.fixture
def api(odd):
    """Return a fake endpoint that, like the real API, serves a different user per call. Every third request fails."""
    profile = json.loads(odd.profiles[0]["body"])["results"][0]

    @contextmanager
    def connect():
        def get(request):
            if request["request_id"] % 3 == 2:
                raise ConnectionError
            return 200, json.dumps(
                {"results": [{**profile, "email": f"{uuid4()}@mail.example"}]}
            )

        yield get

    return Endpoint(connect)


def test_consumer_with_quarantine_and_audit(spark, odd, inbox, table, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path / "rejects"), default_rules())
    auditor = Audit(spark, str(tmp_path / "audit"))
    batches = split_into_thirds(odd.messages)
    run_with_crash_and_restarts(
        Consumer(table, quarantine, auditor).run, tmp_path, {inbox: batches}
    )

    valid_users = {
        row["user_ref"]: row for row in odd.messages if row["email"] is not None
    }
    assert_rows_equal(table.read_with_refs(), valid_users.values(), ignore=["id"])
    assert_rows_equal(
        quarantine.read(),
        [row for row in odd.messages if row["email"] is None],
        ignore=["reason"],
    )
    expected_counts = [
        {
            "batch_no": batch_id,
            "rows_in": len(batch),
            "rows_rejected": sum(row["email"] is None for row in batch),
            "rows_written": len(
                {row["user_ref"] for row in batch if row["email"] is not None}
            ),
        }
        for batch_id, batch in enumerate(batches)
    ]
    assert_rows_equal(auditor.read().select(*expected_counts[0]), expected_counts)


def test_task_retries_do_not_affect_users_or_audit_counts(
    spark, odd, inbox, table, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    for chunk in split_into_thirds(odd.messages):
        inbox.add(chunk)
    auditor = Audit(spark, str(tmp_path / "audit"))
    flaky_stream = inbox.stream.mapInArrow(fail_on_first_attempt, inbox.stream.schema)
    Consumer(table, audit=auditor).run(
        flaky_stream, Run(str(tmp_path / "checkpoint"), Drain())
    )

    expected_users = {row["user_ref"]: row for row in odd.messages}
    assert_rows_equal(table.read_with_refs(), expected_users.values(), ignore=["id"])
    expected_counts = {
        "rows_in": len(odd.messages),
        "rows_written": len(expected_users),
    }
    assert_rows_equal(auditor.read().select(*expected_counts), [expected_counts])


@pytest.mark.parametrize("rule", ["false", "email IS NOT NULL"])
def test_fully_rejected_batch_is_audited(spark, inbox, table, tmp_path, rule):
    inbox.add([make_message(0, {"id": make_uuid(1)}), make_message(1, None)])
    quarantine = Quarantine(spark, str(tmp_path / "rejects"), {"refused": expr(rule)})
    auditor = Audit(spark, str(tmp_path / "audit"))
    Consumer(table, quarantine, auditor).run(
        inbox.stream, Run(str(tmp_path / "checkpoint"), Drain())
    )
    expected_counts = {"rows_in": 2, "rows_rejected": 2, "rows_written": 0}
    assert_rows_equal(auditor.read().select(*expected_counts), [expected_counts])
    assert table.read().isEmpty()


def test_timed_run_terminates_on_idle_topic_and_processes_at_least_one_batch(
    inbox, table, tmp_path
):
    run = Run(str(tmp_path / "checkpoint"), Timed(1, 0.01))
    Consumer(table).run(inbox.stream, run)
    inbox.add([make_message(0, "{}")])
    Consumer(table).run(inbox.stream, run)
    assert table.read().count() == 1


def test_checkpoint_loss_does_not_duplicate_or_skip_users(inbox, table, tmp_path):
    for i in range(2):
        inbox.add([make_message(i, {"email": "same@mail.example"})])
        Consumer(table).run(
            inbox.stream, Run(str(tmp_path / f"checkpoint-{i}"), Drain())
        )
    assert sorted(row["user_ref"] for row in rows(table.read_with_refs())) == [
        "0:0",
        "0:1",
    ]


def test_consumer_skips_committed_and_empty_batches(inbox, table, tmp_path):
    written_batch_ids = []
    consumer = Consumer(
        table, after_write=lambda batch: written_batch_ids.append(batch.number)
    )
    for messages in ([make_message(0, "{}")], [], [make_message(1, "{}")]):
        inbox.add(messages)
        consumer.run(inbox.stream, Run(str(tmp_path / "checkpoint"), Drain()))
    assert written_batch_ids == [0, 2]
    assert table.versions.next_number() == 2


@pytest.mark.parametrize("rules", [None, default_rules])
def test_consumer_reads_each_message_once(spark, odd, inbox, table, tmp_path, rules):
    progress_reports = []

    class ProgressRecordingSchedule(Drain):
        def wait(self, query):
            super().wait(query)
            progress_reports.extend(query.recentProgress)

    inbox.add(odd.signups)
    quarantine = rules and Quarantine(spark, str(tmp_path / "rejects"), rules())
    Consumer(table, quarantine).run(
        inbox.stream, Run(str(tmp_path / "checkpoint"), ProgressRecordingSchedule())
    )
    assert sum(report.numInputRows for report in progress_reports) == len(odd.signups)


def test_empty_batch_writes_no_audit_row_or_output_files(spark, inbox, table, tmp_path):
    inbox.add([])
    quarantine = Quarantine(spark, f"{tmp_path}/rejects", default_rules())
    auditor = Audit(spark, f"{tmp_path}/audit")
    Consumer(table, quarantine, auditor).run(
        inbox.stream, Run(str(tmp_path / "checkpoint"), Drain())
    )
    assert auditor.read().isEmpty() and not [
        *tmp_path.glob("out/**/*.parquet"),
        *tmp_path.glob("rejects/*"),
    ]


def test_random_ids_are_stable_on_replay_and_unique_across_checkpoints(
    inbox, table, tmp_path
):
    inbox.add([make_message(0, "{}"), make_message(1, "{}")])
    upserted_ids = []
    with patch.object(
        table,
        "upsert",
        side_effect=lambda users_df, _: upserted_ids.append(
            {row["id"] for row in rows(users_df)}
        ),
    ):
        for run_cls, checkpoint in ((CrashingRun, "one"), (Run, "one"), (Run, "other")):
            Consumer(table, random_ids=True).run(
                inbox.stream, run_cls(str(tmp_path / checkpoint), Drain())
            )
    assert (
        len(upserted_ids[0]) == 2
        and upserted_ids[0] == upserted_ids[1]
        and not upserted_ids[0] & upserted_ids[2]
    )


@pytest.mark.parametrize(
    ("job", "plain_version"),
    [
        (streams.stream_late_messages, expected.late_messages),
        (streams.stream_email_changes, expected.email_changes),
    ],
)
def test_ordered_streams_process_unordered_log_in_multiple_batches(
    spark, odd, tmp_path, job, plain_version
):
    for _ in range(2):
        assert_rows_equal(
            job(
                spark,
                odd.path,
                str(tmp_path),
                batch_messages=len(odd.messages) // 3 + 1,
            ),
            plain_version(odd),
        )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_backlog_is_read_in_bounded_batches(spark, odd, tmp_path):
    batch_sizes = []
    with patch("rosterflow.sources.tables._BATCH_BYTES_PER_TASK", 1):
        for name, in_log_order in (("any order", False), ("log order", True)):
            backlog = stream_messages(spark, odd.path, in_log_order)
            Run(str(tmp_path / name), Drain()).batches(
                backlog, lambda batch_df, _: batch_sizes.append(batch_df.count())
            )
    *per_file_sizes, full_log_size = batch_sizes
    assert len(per_file_sizes) == 3 and sum(per_file_sizes) == full_log_size == len(
        odd.messages
    )


def test_split_log_stream_delivers_each_half_once_in_offset_order(spark, odd, tmp_path):
    batches = []
    for log_stream in split_log_stream(spark, odd.path):
        Run(str(tmp_path), Drain()).batches(
            log_stream, lambda batch_df, _: batches.append(rows(batch_df))
        )
    first_half, second_half = batches
    assert max(row["msg_offset"] for row in first_half) < min(
        row["msg_offset"] for row in second_half
    )
    assert_rows_equal(first_half + second_half, odd.table("topic_messages"))


def test_row_preview_is_opt_in_and_not_truncated(inbox, table, tmp_path, capsys):
    inbox.add(
        [
            make_message(n, {"id": make_uuid(n), "picture": f"{'x' * 100}-{n}"})
            for n in (3, 1, 2)
        ]
    )
    Consumer(table).run(inbox.stream, Run(str(tmp_path / "quiet"), Drain()))
    assert capsys.readouterr().out == ""
    Consumer(table, preview_rows=2).run(
        inbox.stream, Run(str(tmp_path / "loud"), Drain())
    )
    stdout = capsys.readouterr().out
    assert [f"{'x' * 100}-{n}" in stdout for n in (1, 2, 3)] == [True, True, False]


def test_timed_run_triggers_batches_until_time_limit(spark, tmp_path):
    assert Run("anywhere").schedule == Timed(interval_seconds=5, limit_seconds=300)
    batch_ids = []
    request_stream = stream_polling_requests(spark, "https://api.example/", 1, run_id=1)
    Run(str(tmp_path), Timed(1, 4)).batches(
        request_stream, lambda _, batch: batch_ids.append(batch.number)
    )
    assert batch_ids == list(range(len(batch_ids))) and 1 <= len(batch_ids) <= 6


def test_replayed_batch_publishes_stored_responses(spark, api, tmp_path):
    class FailingTopic:
        def append(self, messages, label=None):
            raise RuntimeError("made-up outage")

    request_source = InputStream(spark, tmp_path, "api_requests")
    request_source.add(
        [
            {"request_id": n, "run_id": 1, "url": "https://api.example/"}
            for n in range(9)
        ]
    )
    response_table = BatchTable(spark, str(tmp_path / "answers"), RESPONSE_SCHEMA)
    producer = Producer(
        api, response_table, FolderTopic(spark, str(tmp_path / "topic"))
    )
    run = Run(str(tmp_path / "checkpoint"), Drain())
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(producer, topic=FailingTopic()).run(request_source.stream, run)
    fetched_emails = [
        json.loads(row["body"])["results"][0]["email"]
        for row in rows(response_table.read())
        if row["body"]
    ]

    producer.run(request_source.stream, CrashingRun(run.checkpoint, Drain()))
    producer.run(request_source.stream, run)
    published_messages = rows(producer.topic.read())
    assert len(fetched_emails) == 6
    assert Counter(
        json.loads(row["msg_value"])["email"] for row in published_messages
    ) == Counter(fetched_emails)
    assert all(row["msg_key"] is None for row in published_messages)


def test_service_stores_all_published_users(spark, api, table, tmp_path):
    response_table = BatchTable(spark, str(tmp_path / "answers"), RESPONSE_SCHEMA)
    producer = Producer(
        api, response_table, FolderTopic(spark, str(tmp_path / "topic"))
    )
    for run_id in (1, 2):
        request_stream = stream_polling_requests(
            spark, "https://api.example/", 3, run_id
        )
        run_service(
            producer,
            request_stream,
            Consumer(table),
            str(tmp_path / "checkpoints"),
            Timed(0.5, 7),
            0.5,
        )

    request_ids = sorted(row["request_id"] for row in rows(response_table.read()))
    assert request_ids and request_ids == list(range(len(request_ids)))
    assert_rows_equal(
        table.read().select("email"),
        [json.loads(row["msg_value"]) for row in rows(producer.topic.read())],
    )


def test_consumer_failure_stops_service(spark, api, table, tmp_path):
    def fail(batch):
        raise RuntimeError("made-up outage")

    response_table = BatchTable(spark, str(tmp_path / "answers"), RESPONSE_SCHEMA)
    producer = Producer(
        api, response_table, FolderTopic(spark, str(tmp_path / "topic"))
    )
    request_stream = stream_polling_requests(spark, "https://api.example/", 3, run_id=1)
    start_time = time.monotonic()
    polling_schedule = Timed(0.5, 60)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_service(
            producer,
            request_stream,
            Consumer(table, after_write=fail),
            str(tmp_path / "checkpoints"),
            polling_schedule,
            0.5,
        )
    assert time.monotonic() - start_time < polling_schedule.limit_seconds


def test_hourly_signups(spark, odd, inbox, out, tmp_path):
    job = HourlySignups(spark, out)
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages)}
    )
    assert_rows_equal(job.read(), expected.hourly_signups(odd))


def test_api_error_rate(spark, odd, out, tmp_path):
    job = ApiErrorRate(spark, out)
    run_with_crash_and_restarts(
        job.run,
        tmp_path,
        {
            InputStream(spark, tmp_path, "api_responses"): split_into_thirds(
                odd.responses * 2
            )
        },
    )
    assert_rows_equal(job.read(), expected.expected_error_rates(odd))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_drops_only_responses_exceeding_max_delay(spark, out, tmp_path):
    job = ApiErrorRate(spark, out, max_delay="1 hour")
    response_source = InputStream(spark, tmp_path, "api_responses")
    for event_times in ([7200], [7200, 0, 6000]):
        response_source.add(
            [{"request_id": ts, "fetched_at": at(ts)} for ts in event_times]
        )
        job.run(response_source.stream, Run(str(tmp_path / "checkpoint"), Drain()))
    expected_windows = [
        {"window_start": at(ts - offset), "responses": 1}
        for ts in (6000, 7200)
        for offset in (0, 15, 30, 45)
    ]
    assert_rows_equal(job.read().select("window_start", "responses"), expected_windows)


def test_distinct_signups(spark, odd, inbox, out, tmp_path):
    job = DistinctSignups(spark, out)
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages)}
    )
    assert_rows_equal(job.read(), expected.distinct_signups(odd), ignore=["id"])
    assert_unique_uuids(rows(job.read()))


def test_returning_signups(spark, odd, inbox, out, tmp_path):
    job = ReturningSignups(spark, out, users_per_folder=20)
    users_df = read_table(spark, odd.path, "stored_users")
    run_with_crash_and_restarts(
        lambda messages, run: job.run(messages, users_df, run),
        tmp_path,
        {inbox: split_into_thirds(odd.messages)},
    )
    assert_rows_equal(job.read(), expected.returning_signups(odd))


def test_small_batch_prunes_known_email_partitions(spark, odd, inbox, out, tmp_path):
    inbox.add([make_message(0, {"email": "c150@chain.example"})])
    job = ReturningSignups(spark, out, users_per_folder=20)
    users_df = read_table(spark, odd.path, "stored_users")
    with patch("rosterflow.streaming.signups.look_up", wraps=look_up) as lookup_spy:
        job.run(inbox.stream, users_df, Run(str(tmp_path / "checkpoint"), Drain()))
    assert (
        lookup_spy.call_args.args[1].select(input_file_name()).distinct().count() == 1
    )
    assert [row["stored_accounts"] for row in rows(job.read())] == [2]


def test_session_settings_are_restored_after_stream_starts(spark, inbox, tmp_path):
    observed_values = []
    config_key = next(iter(LARGE_STATE_SETTINGS))

    def capture_config(batch_df, _):
        observed_values.extend(
            session.conf.get(config_key, None)
            for session in (spark, batch_df.sparkSession)
        )

    inbox.add([make_message(0, "{}")])
    Run(str(tmp_path / "checkpoint"), Drain()).batches(
        inbox.stream, capture_config, settings=LARGE_STATE_SETTINGS
    )
    assert observed_values == [None, LARGE_STATE_SETTINGS[config_key]]


def test_edit_sessions(spark, odd, inbox, out, tmp_path):
    job = EditSessions(spark, out)
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages)}
    )
    assert_rows_equal(job.read(), expected.edit_sessions(odd))


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_confirmed_sends(spark, odd, inbox, out, tmp_path, max_delay):
    job = ConfirmedSends(spark, out, max_delay=max_delay)
    receipt_source = InputStream(spark, tmp_path, "send_receipts")
    batches_by_source = {
        receipt_source: split_into_thirds(odd.table("send_receipts") * 2),
        inbox: split_into_thirds(odd.table("topic_messages")),
    }
    run_with_crash_and_restarts(job.run, tmp_path, batches_by_source)
    assert_rows_equal(job.read(), expected.confirmed_sends(odd))


def test_email_changes(spark, odd, inbox, out, tmp_path):
    job = EmailChanges(spark, out)
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages, in_order=True)}
    )
    assert_rows_equal(job.read(), expected.email_changes(odd))


def test_stale_update_does_not_emit_email_change(spark, inbox, out, tmp_path):
    job = EmailChanges(spark, out)
    for offset, email in (
        (5, "new@mail.example"),
        (2, "old@mail.example"),
        (6, "new@mail.example"),
    ):
        inbox.add([make_message(offset, {"id": make_uuid(1), "email": email})])
        job.run(inbox.stream, Run(str(tmp_path / "checkpoint"), Drain()))
    assert job.read().isEmpty()


def test_email_lookup(spark, odd, inbox, out, tmp_path):
    job = EmailLookup(spark, out)
    job.build(read_table(spark, odd.path, "stored_users"))
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages)}
    )
    expected_entries = expected.expected_lookup_entries(odd)
    assert_rows_equal(job.read(), expected_entries)
    assert_rows_equal(
        job.find(" N/A "),
        [entry for entry in expected_entries if entry["email_key"] == "n/a"],
    )


def count_state_writes(job, source, tmp_path):
    """Run a job on the available input and return the number of state rows updated. Each costs one Python call."""
    progress_reports = []

    class ProgressRecordingSchedule(Drain):
        def wait(self, query):
            super().wait(query)
            progress_reports.extend(query.recentProgress)

    job.run(
        source.stream, Run(str(tmp_path / "checkpoint"), ProgressRecordingSchedule())
    )
    return sum(
        operator.numRowsUpdated
        for report in progress_reports
        for operator in report.stateOperators
    )


def test_email_lookup_buckets_state_and_updates_only_affected_entries(
    spark, inbox, out, tmp_path
):
    emails = {make_uuid(n): f"{n}@mail.example" for n in range(6000)}
    job = EmailLookup(spark, out)
    job.build(
        spark.createDataFrame(
            list(emails.items()), "id string, email string"
        ).withColumn("username", lit("u"))
    )
    assert 0 < count_state_writes(job, inbox, tmp_path) < len(emails) / 5

    for offset, changed_emails in enumerate(
        [
            {make_uuid(1): "new@mail.example"},
            {make_uuid(n): None for n in range(0, 6000, 2)},
        ]
    ):
        updates = (
            {"id": account_id, "email": email, "username": "u"}
            for account_id, email in changed_emails.items()
        )
        inbox.add(
            [make_message(offset + n, update) for n, update in enumerate(updates)]
        )
        assert (
            0
            < count_state_writes(job, inbox, tmp_path)
            <= min(len(changed_emails), len(emails) / 5)
        )
        emails |= changed_emails
        expected_entries = [
            {"email_key": email, "id": account_id, "username": "u"}
            for account_id, email in emails.items()
            if email
        ]
        assert_rows_equal(job.read(), expected_entries)


def test_email_changes_buckets_state_and_tracks_email_per_account(
    spark, inbox, out, tmp_path
):
    job, num_accounts = EmailChanges(spark, out), 6000
    batches = [
        ("a", range(num_accounts)),
        ("b", range(0, num_accounts, 2)),
        ("c", range(num_accounts)),
    ]
    previous_emails, expected_changes = {}, []
    for batch_id, (prefix, account_indices) in enumerate(batches):
        emails = {make_uuid(n): f"{prefix}{n}@mail.example" for n in account_indices}
        updates = (
            {"id": account_id, "email": email} for account_id, email in emails.items()
        )
        inbox.add(
            [
                make_message(2**60 + batch_id * num_accounts + n, update)
                for n, update in enumerate(updates)
            ]
        )
        assert 0 < count_state_writes(job, inbox, tmp_path) < num_accounts / 5
        expected_changes += [
            {"id": key, "old_email": previous_emails[key], "new_email": emails[key]}
            for key in emails
            if key in previous_emails
        ]
        previous_emails |= emails
    assert_rows_equal(job.read().select(*expected_changes[0]), expected_changes)


def test_email_state_is_preserved_on_restart_with_higher_expected_accounts(
    spark, inbox, out, tmp_path
):
    for batch_id, expected_accounts in enumerate((10**7, 10**9)):
        inbox.add(
            [
                make_message(
                    20 * batch_id + n,
                    {"id": make_uuid(n), "email": f"{batch_id}@mail.example"},
                )
                for n in range(20)
            ]
        )
        job = EmailLookup(spark, out, expected_accounts)
        job.run(inbox.stream, Run(str(tmp_path / "checkpoint"), Drain()))
    assert_rows_equal(
        job.read().drop("username"),
        [{"email_key": "1@mail.example", "id": make_uuid(n)} for n in range(20)],
    )


def test_lateness_router(spark, odd, inbox, out, tmp_path):
    job = LatenessRouter(spark, out)
    run_with_crash_and_restarts(
        job.run, tmp_path, {inbox: split_into_thirds(odd.messages, in_order=True)}
    )
    assert_rows_equal(job.late.read(), expected.late_messages(odd))
    assert_rows_equal(
        job.on_time.read().unionByName(
            job.late.read().drop("high_mark", "late_seconds")
        ),
        odd.messages,
    )
