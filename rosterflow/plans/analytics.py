"""The typed user table, with demographic and registration aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, month, trunc, year

from rosterflow.functions.address import ADDRESS_COMPONENTS, extract_address_component
from rosterflow.functions.dates import age_in_years, date_of
from rosterflow.functions.text import folder_name, normalise
from rosterflow.sources.tables import read_table
from rosterflow.storage import make_scratch_path, save

AGE_REFERENCE_DATE = date(2024, 2, 1)
UNKNOWN = "unknown"


def typed_users(users: DataFrame, age_on: date = AGE_REFERENCE_DATE) -> DataFrame:
    """Parse dates and addresses, derive age and normalise identifiers for string-typed user records."""
    return users.withColumn("birth_date", date_of("dob")).select(
        "id",
        "first_name",
        "last_name",
        *(normalise(name).alias(name) for name in ("gender", "email", "username")),
        "birth_date",
        date_of("registered_date").alias("registered_on"),
        age_in_years(col("birth_date"), age_on).alias("age"),
        *(
            extract_address_component("address", name).alias(name)
            for name in ADDRESS_COMPONENTS
        ),
        "post_code",
    )


def typed_user_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    age_on: date = AGE_REFERENCE_DATE,
) -> DataFrame:
    """Write a typed user table for analytics, partitioned by country.

    The source table has only string columns. Dates are parsed (null if invalid), ``age`` is in completed
    years as of ``age_on``, the address is split, and gender, email and username are normalised. Returns one
    row per user, including users without a country. Large countries are written by multiple tasks.
    """
    typed_df = typed_users(read_table(spark, data_dir, "stored_users"), age_on)
    by_country = typed_df.withColumn("country_folder", folder_name("country")).hint(
        "rebalance", "country_folder"
    )
    return save(
        by_country,
        output_dir or make_scratch_path(spark, "typed-users"),
        ["country_folder"],
    ).drop("country_folder")


def demographic_counts(typed_df: DataFrame) -> DataFrame:
    """Compute a cube of user counts and shares by country, gender and age band. Null marks a rolled-up dimension."""
    dimensions = ("country", "gender", "age_band")
    age_band = expr("(age - age % 10) || '-' || (age - age % 10 + 9)")
    # Pre-aggregate so the cube's eightfold expansion applies to a few groups instead of every user.
    group_counts = (
        typed_df.withColumn("age_band", age_band)
        .fillna(UNKNOWN, dimensions)
        .groupBy(*dimensions)
        .count()
    )
    total_users = typed_df.select(count("*")).scalar()
    return (
        group_counts.cube(*dimensions)
        .agg(F.sum("count").alias("users"))
        .withColumn("share", col("users") / total_users)
    )


def user_demographics(
    spark: SparkSession, data_dir: str, age_on: date = AGE_REFERENCE_DATE
) -> DataFrame:
    """Count the stored users by country, gender and ten-year age band, with all subtotals.

    Missing values are counted as ``unknown``, so null always marks a rolled-up dimension.
    ``share`` is the row's count as a fraction of all users.
    """
    return demographic_counts(
        typed_users(read_table(spark, data_dir, "stored_users"), age_on)
    )


def registration_growth(typed_df: DataFrame) -> DataFrame:
    """Count registrations per country and month, with a running total and the previous month's count."""
    month_window = Window.partitionBy("country").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    return (
        typed_df.fillna(UNKNOWN, ["country"])
        .groupBy("country", trunc("registered_on", "month").alias("month_start"))
        .agg(count("*").alias("registrations"))
        .filter("month_start IS NOT NULL")
        .withColumn("running_total", F.sum("registrations").over(month_window))
        .withColumn(
            "previous_month",
            coalesce(
                F.sum("registrations").over(month_window.rangeBetween(-1, -1)), lit(0)
            ),
        )
    )


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly user growth by country.

    Returns one row per country and month with a registration, including the running total and the previous
    calendar month's count. Users without a parseable registration date are excluded.
    """
    return registration_growth(typed_users(read_table(spark, data_dir, "stored_users")))
