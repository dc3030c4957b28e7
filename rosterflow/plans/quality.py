"""Data quality checks for stored users, whose values are not validated during ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    when,
)

from rosterflow.functions.dates import date_of
from rosterflow.functions.json_values import fingerprint
from rosterflow.functions.text import is_blank, real_phone
from rosterflow.operators.messages import has_user_fields
from rosterflow.operators.rows import evaluate_once
from rosterflow.operators.windows import find_duplicate_groups
from rosterflow.schemas import USER_FIELDS
from rosterflow.sources.tables import read_table
from rosterflow.storage import make_scratch_path, save

# Requires exactly one "@", no embedded spaces, a non-empty local part, and a domain with text on both sides of a dot.
_EMAIL_PATTERN = r"\A *+[^ @]++@[^ @][^ @.]*+\.[^ @]++ *+\z"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, min/max length and the most common value per string column."""
    value_counts = (
        df.unpivot([], df.columns, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # A zero count per column keeps every column in the result when the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    most_common = expr("min(IF(value IS NULL, NULL, struct(-count AS rank, value)))")
    return (
        value_counts.union(zero_counts)
        .groupBy("field_name")
        .agg(
            expr("sum(IF(value IS NULL, count, 0))").alias("null_count"),
            expr("sum(IF(trim(value) = '', count, 0))").alias("blank_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            most_common["value"].alias("top_value"),
            coalesce(-most_common["rank"], lit(0)).alias("top_count"),
        )
    )


def user_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the user table in one pass.

    Returns one row per column with its null and blank counts, exact distinct count, minimum and
    maximum length, and most common value, which tends to reveal placeholders.
    """
    return profile_columns(read_table(spark, data_dir, "stored_users"))


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a user violates the rule."""
    birth_date = date_of("dob")
    registered_date = date_of("registered_date")
    return {
        "name": is_blank("first_name") | is_blank("last_name"),
        "username": is_blank("username"),
        "email": isnull("email") | ~col("email").rlike(_EMAIL_PATTERN),
        "phone": isnull(real_phone("phone")),
        "dob": isnull(birth_date),
        "registered_date": isnull(registered_date),
        "date_order": birth_date > registered_date,
    }


def find_rule_violations(users: DataFrame) -> DataFrame:
    """Return one row per user and violated rule from :func:`build_validation_rules`."""
    violated_rules = array(
        *(when(condition, name) for name, condition in build_validation_rules().items())
    )
    return users.select("id", explode(violated_rules).alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )


def validate_user_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the stored values, which are ingested as is, and write the violations to a table.

    Names and username must not be blank, email and phone must be plausible, both dates must be valid, and
    the registration date must not precede the birth date. Returns one row per user and violated rule.
    """
    violations = find_rule_violations(read_table(spark, data_dir, "stored_users"))
    return save(violations, output or make_scratch_path(spark, "violations"))


def find_redundant_users(users: DataFrame) -> DataFrame:
    """Find rows that contain only an id (``empty``) or duplicate a row with a lower id, ``kept_id`` (``copy``)."""
    fingerprints = evaluate_once(
        users.filter(has_user_fields()), "content", fingerprint(*USER_FIELDS)
    ).select("id", "content")
    duplicates = find_duplicate_groups(
        fingerprints, ["content"], member="id", rank="id"
    ).filter("id != least")
    empty_rows = users.filter(~has_user_fields()).selectExpr("id", "'empty'", "NULL")
    return duplicates.selectExpr("id", "'copy' AS reason", "least AS kept_id").union(
        empty_rows
    )


def remove_replayed_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the user table without duplicate or empty rows, and return the removed ids with the reason.

    A consumer that generates random ids stores a replayed batch twice, and a malformed message as an id-only
    row. Rows are deduplicated on all 11 user fields, keeping the lowest id. Writes ``users`` and ``removed``,
    which together contain every input id.
    """
    output = output or make_scratch_path(spark, "cleaned-users")
    users = read_table(spark, data_dir, "stored_users")
    removed = save(find_redundant_users(users), f"{output}/removed")
    save(users.join(removed, "id", "left_anti"), f"{output}/users")
    return removed
