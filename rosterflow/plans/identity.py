"""Identity resolution: find duplicate and related accounts that are stored under different ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    unix_date,
)

from rosterflow.functions.dates import date_of
from rosterflow.functions.text import mailbox, normalise, phone_digits, real_phone
from rosterflow.operators.components import connected_components
from rosterflow.operators.rows import evaluate_once, non_null_value_by
from rosterflow.operators.similarity import find_similar_pairs
from rosterflow.operators.windows import find_duplicate_groups
from rosterflow.schemas import USER_FIELDS
from rosterflow.sources.tables import read_table
from rosterflow.storage import make_scratch_path, materialize, save


def find_username_conflicts(users: DataFrame) -> DataFrame:
    """Return the accounts that share a username, excluding its owner (the first to register)."""
    registered_date = date_of("registered_date").alias("registered")
    accounts = users.select(
        "id", normalise("username").alias("username_key"), registered_date
    )
    return (
        find_duplicate_groups(
            accounts,
            ["username_key"],
            member="id",
            rank=expr("struct(isnull(registered), registered, id)"),
        )
        .filter("id != least.id")
        .selectExpr("id", "username_key", "least.id AS owner_id", "size AS holders")
    )


def username_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose username was already registered by another account.

    Case and surrounding spaces are ignored. The owner is the account with the earliest registration date,
    with ties broken by lowest id. Returns one row per non-owner, with the owner's id and the total number
    of accounts that share the username.
    """
    return find_username_conflicts(read_table(spark, data_dir, "stored_users"))


def find_likely_duplicates(users: DataFrame) -> DataFrame:
    """Return all user pairs with the same birth date and post code and a name edit distance of at most 2."""
    blocking_key = concat(date_of("dob").cast("string"), normalise("post_code"))
    full_name = concat(normalise("first_name"), lit(" "), normalise("last_name"))
    candidates = evaluate_once(
        evaluate_once(users, "block", blocking_key), "text", full_name
    )
    return find_similar_pairs(candidates.select("id", "block", "text").dropna())


def find_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations among the stored users.

    Returns every pair of users with the same birth date and post code whose full names are at most two
    edits apart, ignoring case and surrounding spaces. The search is exact, and ``left_id`` is the lower id.
    """
    return find_likely_duplicates(read_table(spark, data_dir, "stored_users"))


def group_linked_accounts(users: DataFrame, match_keys: Sequence[Column]) -> DataFrame:
    """Group linked users into connected components, with ``group_id`` (the lowest id) and ``group_size``.

    Users are linked if they share a non-null value in one of the string columns ``match_keys``. Each user
    is connected only to the lowest id with that value, so a widely shared value costs one edge per user.
    Users with no links are not returned.
    """
    key_values = users.select(
        "id", posexplode(array(*match_keys)).alias("kind", "value")
    )
    matches = find_duplicate_groups(
        key_values, ["kind", "value"], member="id", rank="id"
    )
    components = connected_components(
        matches.filter("id != least").selectExpr("least AS a", "id AS b")
    )
    return find_duplicate_groups(
        components, ["component"], member="node", rank="node"
    ).selectExpr("node AS id", "least AS group_id", "size AS group_size")


def find_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored accounts that are connected through shared emails or phone numbers.

    Links are transitive, which reveals households, offices and account rings. Placeholders such as
    ``n/a`` and all-zero numbers are ignored. Returns one row per user, with the group's lowest id and
    its size.
    """
    users = read_table(spark, data_dir, "stored_users")
    groups = group_linked_accounts(users, [mailbox("email"), real_phone("phone")])
    return users.join(groups, "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def with_person_ids(users: DataFrame) -> DataFrame:
    """Add ``person_id``, the lowest id among the accounts of the same person.

    Accounts match on the birth date together with the email, the username, or the first name and phone.
    """
    birth_date = date_of("dob").cast("string")
    name_and_phone = concat(phone_digits("phone"), lit(" "), normalise("first_name"))
    match_keys = [
        concat(birth_date, identifier)
        for identifier in (normalise("email"), normalise("username"), name_and_phone)
    ]
    grouped = users.join(
        materialize(group_linked_accounts(users, match_keys)), "id", "left"
    )
    return grouped.withColumn("person_id", coalesce("group_id", "id")).drop(
        "group_id", "group_size"
    )


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """Return one record per ``person_id``, taking each field from the newest account where it is non-null."""
    registered_epoch_day = unix_date(date_of("registered_date"))
    ranked = accounts.withColumns(
        {"undated": isnull(registered_epoch_day), "days_back": -registered_epoch_day}
    )
    latest_values = (
        non_null_value_by("min", field, ["undated", "days_back", "id"])
        for field in USER_FIELDS
    )
    return ranked.groupBy("person_id").agg(count("*").alias("accounts"), *latest_values)


def build_golden_user_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each person's accounts into one golden record with their latest non-null values.

    Accounts match if they share a birth date and also an email, a username, or a first name and
    phone. Writes ``people``, one row per person, which is returned, and ``person_ids``, which maps every
    account to its person.
    """
    output = output or make_scratch_path(spark, "golden-records")
    accounts = with_person_ids(read_table(spark, data_dir, "stored_users"))
    save(accounts.select("id", "person_id"), f"{output}/person_ids")
    return save(merge_accounts(accounts), f"{output}/people")
