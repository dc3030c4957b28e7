"""Command-line interface: ``python -m rosterflow <command>``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterflow import jobs
from rosterflow.operators.messages import DEFAULT_ID_SALT
from rosterflow.plans.backlog import catch_up, open_offsets_table
from rosterflow.plans.privacy import PersonalDataIndex
from rosterflow.plans.producing import load_days, publish_responses
from rosterflow.schemas import TABLE_SCHEMAS, USER_SCHEMA, USER_TOPIC
from rosterflow.session import build_session
from rosterflow.sources.batches import BatchTable
from rosterflow.sources.daily import DailyUserTable
from rosterflow.sources.dead_letters import MAX_VALUE_BYTES, TopicWithDeadLetters
from rosterflow.sources.http import (
    RESPONSE_SCHEMA,
    LIVE_REQUESTS_PER_SECOND,
    LIVE_TIMEOUT_SECONDS,
    Endpoint,
)
from rosterflow.sources.tables import read_table
from rosterflow.sources.topics import KAFKA_SCHEME, Topic, open_topic, send_probe
from rosterflow.sources.user_tables import (
    CASSANDRA_SCHEME,
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    ParquetUserTable,
    UserTable,
    open_user_table,
)
from rosterflow.streaming.archive import TopicArchive
from rosterflow.streaming.audit import Audit
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.counts import HourlySignups
from rosterflow.streaming.emails import EmailChanges, EmailLookup
from rosterflow.streaming.lateness import LatenessRouter
from rosterflow.streaming.producer import Producer, stream_rate_limited_requests
from rosterflow.streaming.quarantine import Quarantine
from rosterflow.streaming.run import Drain, Run, Timed
from rosterflow.streaming.service import run_service
from rosterflow.streaming.sessions import EditSessions
from rosterflow.streaming.signups import DistinctSignups

_TOPIC_HELP = f"{KAFKA_SCHEME}HOST:PORT[,...] or a folder"

# Streaming views whose only input is the topic.
_VIEWS = {
    "archive": TopicArchive,
    "distinct-signups": DistinctSignups,
    "edit-sessions": EditSessions,
    "email-changes": EmailChanges,
    "email-lookup": EmailLookup,
    "hourly-signups": HourlySignups,
    "late-messages": LatenessRouter,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.discover_jobs().items()):
            print(f"{name:26} {jobs.get_job_summary(job)}")
        return
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))
    if args.command == "describe":
        print(jobs.describe(jobs.discover_jobs()[args.name]))
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the listed jobs over a data folder."""
    job = jobs.discover_jobs()[args.name]
    result = job(spark, args.data, **jobs.parse_options(job, dict(args.set)))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and the user table if they are absent."""
    table = _table(spark, args)
    table.ensure()
    if args.users:
        table.upsert(spark.read.schema(USER_SCHEMA).parquet(args.users))


def _run_probe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the executors can publish, before any request is spent."""
    send_probe(spark, args.topic)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish stored API responses to the topic."""
    responses = spark.read.schema(TABLE_SCHEMAS["api_responses"]).parquet(
        args.responses
    )
    publish_responses(
        responses,
        (
            _open_topic_with_dead_letters(spark, args, args.dead_letters)
            if args.dead_letters
            else _open_topic(spark, args)
        ),
    )


def _run_poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the profile API and publish to the topic."""
    _build_producer(spark, args).run(
        _build_request_stream(spark, args),
        Run(args.checkpoint, Timed(args.interval, args.limit)),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the user table."""
    _build_consumer(spark, args).run(
        _open_topic(spark, args).stream(), _build_run_config(args)
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view of the topic up to date."""
    view_kwargs = (
        {"expected_accounts": args.expected_accounts} if args.expected_accounts else {}
    )
    view = _VIEWS[args.view](spark, args.output, **view_kwargs)
    messages = _open_topic(spark, args).stream(
        in_log_order=isinstance(view, EmailChanges | LatenessRouter)
    )
    view.run(messages, _build_run_config(args))


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll and ingest at the same time."""
    components = (
        _build_producer(spark, args),
        _build_request_stream(spark, args),
        _build_consumer(spark, args),
    )
    run_service(
        *components, args.checkpoint, Timed(args.interval, args.limit), args.interval
    )


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply, in one batch, the messages beyond the saved positions."""
    table = _table(spark, args)
    table.ensure()
    offsets_table = open_offsets_table(spark, args.positions)
    messages = _open_topic(spark, args).read(
        skip_before=dict(offsets_table.read().collect())
    )
    upserted_users = catch_up(table, messages, offsets_table, args.id_salt)
    print(f"{upserted_users.count()} users written")


def _run_load_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the polling runs of some days, or of all, into dated folders."""
    responses, poll_runs = (
        read_table(spark, args.data, name) for name in ("api_responses", "poll_runs")
    )
    load_days(responses, poll_runs, DailyUserTable(spark, args.store), args.dates)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a snapshot to a Parquet user table, and print the folders that it no longer needs."""
    for obsolete_dir in ParquetUserTable(
        spark, args.table, args.namespace, args.table_name
    ).compact():
        print(obsolete_dir)


def _run_find_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the records that concern the owners of some emails, from the index of locate_personal_data."""
    for record in (
        PersonalDataIndex(spark, args.index).records(args.emails).toLocalIterator()
    ):
        print(*record, sep="\t")


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(
        args.checkpoint, Drain() if args.drain else Timed(args.interval, args.limit)
    )


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, args.topic, args.topic_name, args.max_per_batch)


def _open_topic_with_dead_letters(
    spark: SparkSession, args: argparse.Namespace, dead_letter_dir: str
) -> Topic:
    return TopicWithDeadLetters(
        spark,
        _open_topic(spark, args),
        dead_letter_dir,
        args.max_value_bytes or MAX_VALUE_BYTES,
    )


def _table(spark: SparkSession, args: argparse.Namespace) -> UserTable:
    return open_user_table(spark, args.table, args.namespace, args.table_name)


def _build_producer(spark: SparkSession, args: argparse.Namespace) -> Producer:
    responses_table = BatchTable(spark, args.answers, RESPONSE_SCHEMA)
    topic = _open_topic_with_dead_letters(
        spark, args, args.dead_letters or f"{args.answers.rstrip('/')}-dead-letters"
    )
    return Producer(Endpoint.live(args.rate, args.timeout), responses_table, topic)


def _build_request_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_rate_limited_requests(spark, args.url, args.rate, args.interval)


def _build_consumer(spark: SparkSession, args: argparse.Namespace) -> Consumer:
    rules = {name: expr(condition) for name, condition in args.rule}
    return Consumer(
        _table(spark, args),
        quarantine=Quarantine(spark, args.quarantine, rules) if rules else None,
        audit=Audit(spark, args.audit) if args.audit else None,
        preview_rows=args.preview,
        id_salt=args.id_salt,
        random_ids=args.random_ids,
    )


def _validate_args(args: argparse.Namespace) -> None:
    """Check the constraints that argparse cannot enforce, before a Spark session is started."""
    if "name" in args and args.name not in jobs.discover_jobs():
        raise ValueError(f"There is no job {args.name}; see the command 'list'.")
    if args.command == "job":
        jobs.parse_options(jobs.discover_jobs()[args.name], dict(args.set))
    if "rule" in args and bool(args.rule) != bool(args.quarantine):
        raise ValueError("--rule and --quarantine must be given together.")
    if args.command == "publish" and args.max_value_bytes and not args.dead_letters:
        raise ValueError("--max-value-bytes needs --dead-letters.")
    if args.command == "compact" and args.table.startswith(CASSANDRA_SCHEME):
        raise ValueError("Cassandra compacts its tables itself.")
    if (
        args.command == "watch"
        and args.expected_accounts
        and _VIEWS[args.view] not in (EmailChanges, EmailLookup)
    ):
        raise ValueError(
            "--expected-accounts is only for email-changes and email-lookup."
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _parse_positive_float(text: str) -> float:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError(f"expected a number above 0, got {text}")
    return float(text)


def _parse_limit(text: str) -> float | None:
    return None if text == "none" else _parse_positive_float(text)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    parser.add_argument("--topic-name", default=USER_TOPIC)
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="most offsets (Kafka) or files (folder) to read at once",
    )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        required=True,
        help=f"{CASSANDRA_SCHEME}CATALOG or the folder of the namespace",
    )
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument("--table-name", default=DEFAULT_TABLE)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="durable folder for the stream's position"
    )
    parser.add_argument(
        "--interval",
        type=_parse_positive_float,
        default=Timed.interval_seconds,
        help="seconds between batches",
    )
    parser.add_argument(
        "--limit",
        type=_parse_limit,
        default=Timed.limit_seconds,
        help="seconds until it stops, or 'none'",
    )


def _add_drain_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--drain",
        action="store_true",
        help="read what is there, without a time limit, and stop",
    )


def _add_salt_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--id-salt",
        default=DEFAULT_ID_SALT,
        help="tells apart stored logs that have no identity",
    )


def _add_dead_letter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dead-letters",
        help="folder for messages that are too long; by default beside any answers",
    )
    parser.add_argument(
        "--max-value-bytes",
        type=int,
        help=f"longest message to send; {MAX_VALUE_BYTES} by default",
    )


def _add_producer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the profile API")
    parser.add_argument("--answers", required=True, help="folder for the raw answers")
    parser.add_argument(
        "--rate",
        type=_parse_positive_float,
        default=LIVE_REQUESTS_PER_SECOND,
        help="requests per second",
    )
    parser.add_argument(
        "--timeout",
        type=_parse_positive_float,
        default=LIVE_TIMEOUT_SECONDS,
        help="seconds to wait for an answer",
    )
    _add_dead_letter_options(parser)


def _add_consumer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="folder for the messages that break a rule"
    )
    parser.add_argument(
        "--rule",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="REASON=SQL",
        help="what a message must meet",
    )
    parser.add_argument("--audit", help="folder for one row of counts per batch")
    parser.add_argument(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the start of each batch",
    )
    parser.add_argument(
        "--random-ids",
        action="store_true",
        help="give new users ids that no sender can guess",
    )
    _add_salt_option(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterflow")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")
    subparsers.add_parser(
        "describe", help="Explain a job and its options."
    ).add_argument("name")

    def add_command(name, handler, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    job_parser.add_argument(
        "--result",
        help="write the result to this new folder instead of showing its first rows",
    )
    job_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
    )

    add_command("setup", _run_setup, _add_table_options).add_argument(
        "--users", help="Parquet users to upsert afterwards"
    )
    add_command("probe", _run_probe).add_argument(
        "--topic", required=True, help=_TOPIC_HELP
    )
    publish_parser = add_command(
        "publish", _publish, _add_topic_options, _add_dead_letter_options
    )
    publish_parser.add_argument("--responses", required=True, help="Parquet responses")
    add_command(
        "poll",
        _run_poll,
        _add_producer_options,
        _add_topic_options,
        _add_stream_options,
    )
    add_command(
        "ingest",
        _run_ingest,
        _add_topic_options,
        _add_table_options,
        _add_stream_options,
        _add_drain_option,
        _add_consumer_options,
    )
    watch_parser = add_command(
        "watch", _run_watch, _add_topic_options, _add_stream_options, _add_drain_option
    )
    watch_parser.add_argument("view", choices=_VIEWS)
    watch_parser.add_argument(
        "--output", required=True, help="folder for the view's tables"
    )
    watch_parser.add_argument(
        "--expected-accounts",
        type=int,
        help="sizes the state of an email view with a new checkpoint",
    )
    add_command(
        "live",
        _run_live,
        _add_producer_options,
        _add_topic_options,
        _add_table_options,
        _add_stream_options,
        _add_consumer_options,
    )
    catch_up_parser = add_command(
        "catch-up",
        _run_catch_up,
        _add_topic_options,
        _add_table_options,
        _add_salt_option,
    )
    catch_up_parser.add_argument(
        "--positions", required=True, help="folder for the saved positions"
    )

    load_days_parser = add_command("load-days", _run_load_days)
    load_days_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    load_days_parser.add_argument(
        "--store", required=True, help="folder for the dated users"
    )
    load_days_parser.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )
    add_command("compact", _run_compact, _add_table_options)
    find_records_parser = add_command("find-records", _run_find_records)
    find_records_parser.add_argument(
        "--index",
        required=True,
        help="the output folder of the job locate_personal_data",
    )
    find_records_parser.add_argument("emails", nargs="+")
    return parser
