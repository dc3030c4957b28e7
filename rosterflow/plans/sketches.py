"""Sketch-based approximations for queries whose exact result would require shuffling every key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from rosterflow.functions.dates import utc_day
from rosterflow.functions.text import normalise
from rosterflow.operators.bloom import build_filter, probe_filter
from rosterflow.operators.messages import account_updates
from rosterflow.operators.responses import flatten_responses
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.storage import make_scratch_path, save

HOT_KEY_MIN_SHARE = 0.0015

_HLL_BITS = 14  # At most 16 KB per sketch, with a standard error of 0.8%.
_MAX_TRACKED_IDS = 10_000  # Keeps the count error below 0.03% of all messages.
_MERGE_GROUPS = 1024


def build_daily_account_sketches(messages: DataFrame) -> DataFrame:
    """Return each day's account update count and a HyperLogLog ``sketch`` of the account ids."""
    return (
        account_updates(messages, [])
        .groupBy(utc_day("msg_ts").alias("msg_day"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("id", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct accounts active between ``start_date`` and ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(col("msg_day").between(start_date, end_date))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 7-day active accounts.

    Distinct counts are not additive, but sketches can be merged. One is stored per day, so that any date range
    can be queried later without reading the log. Returns one row per day; ``messages`` is exact.
    """
    sketches = save(
        build_daily_account_sketches(read_messages(spark, data_dir)),
        output or make_scratch_path(spark, "sketches"),
    )
    weekly_counts = (
        sketches.selectExpr(
            "explode(sequence(msg_day, msg_day + 6)) AS msg_day", "sketch"
        )
        .groupBy("msg_day")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("week_users"))
    )
    daily_counts = sketches.select(
        "msg_day", "messages", hll_sketch_estimate("sketch").alias("day_users")
    )
    return daily_counts.join(weekly_counts, "msg_day")


def find_hot_accounts(
    messages: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find the accounts whose estimated share of all account updates is at least ``min_share``.

    One pass builds a frequent-items sketch per task. The sketches are merged in two stages, so that no
    single task has to read the sketches of all the others.
    """
    return (
        account_updates(messages, [])
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("messages"),
            expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_IDS}) AS sketch"),
        )
        .groupBy(
            lit(True)
        )  # Without a grouping key, Spark would try to merge zero sketches for an empty topic.
        .agg(
            F.sum("messages").alias("total"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS})) AS (id, est_messages)",
            "total AS total_messages",
        )
        .filter(col("est_messages") >= col("total_messages") * min_share)
    )


def approx_hot_ids(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys: accounts updated often enough to overload one node of a key-partitioned database.

    Returns one row per account with at least ``min_share`` of all updates, with its estimated count and
    the exact total. No ids are shuffled, only one small sketch per task.
    """
    return find_hot_accounts(read_messages(spark, data_dir), min_share)


def email_filter(users: DataFrame) -> DataFrame:
    """Build a Bloom filter of the users' normalised emails, using about two bytes per user."""
    return build_filter(
        users.select(normalise("email").alias("email_key")).dropna(),
        "email_key",
        users.count(),
    )


def screen_emails(responses: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct fetched email with a ``maybe_stored`` flag based only on an :func:`email_filter`."""
    fetched_emails = (
        flatten_responses(responses)
        .select(normalise("email").alias("email_key"))
        .dropna()
        .distinct()
    )
    return probe_filter(fetched_emails, "email_key", bloom_filter, "maybe_stored")


def approx_known_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored emails and use it to flag the fetched emails that need a lookup.

    Returns one row per distinct fetched email. ``maybe_stored`` has no false negatives and a false positive
    rate of about 1 in 2,000, so most new users require no table read.
    """
    bloom_filter = save(
        email_filter(read_table(spark, data_dir, "stored_users")),
        output or make_scratch_path(spark, "email-filter"),
    )
    return screen_emails(read_table(spark, data_dir, "api_responses"), bloom_filter)
