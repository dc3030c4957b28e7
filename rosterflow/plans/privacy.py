"""Personal data lookup for data subject requests, and k-anonymous user extracts."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    nullif,
    sha2,
    struct,
    try_variant_get,
    year,
)

from rosterflow.functions.address import extract_address_component
from rosterflow.functions.dates import date_of
from rosterflow.functions.text import mailbox, normalise
from rosterflow.operators.documents import extract_json_path, with_parsed_json
from rosterflow.operators.joins import look_up
from rosterflow.operators.messages import id_from_key, parse_messages, supplied_id
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.storage import make_scratch_path, materialize, save

# Maps each table that contains personal data to the name of its record count column.
_COUNT_NAMES = {
    "stored_users": "stored_rows",
    "topic_messages": "messages",
    "legacy_users": "legacy_rows",
    "nested_profiles": "archived_rows",
    "api_responses": "responses",
}

QUASI_IDENTIFIERS = ("city", "state", "country", "gender", "birth_decade")
# Quasi-identifiers are suppressed in this order until a user's equivalence class has at least k members.
_SUPPRESSION_ORDER = ("city", "state", "gender", "birth_decade")


class KAnonymityError(RuntimeError):
    """Raised when fewer than k users in an extract share a combination of quasi-identifiers."""


class PersonalDataIndex:
    """Index from each email to the ``source`` table and ``record_key`` of its owner's records.

    A record matches an email if it, or any record of the same account, contains that email. ``by_email`` maps
    an email to its accounts and to its records that have no account; ``by_account`` maps an account to its records.
    The index size for an account therefore grows with the sum of its emails and records rather than their product.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._by_email = spark.read.parquet(f"{path}/by_email")
        self._by_account = spark.read.parquet(f"{path}/by_account")

    @classmethod
    def build(cls, records: DataFrame, path: str) -> "PersonalDataIndex":
        """Index rows of ``source``, ``record_key``, ``account`` and ``email_key``; the last two may be null."""
        records = materialize(
            records.dropna(how="all", subset=["account", "email_key"])
        )
        direct_record_exprs = (
            f"IF(account IS NULL, {name}, NULL) AS {name}"
            for name in ("source", "record_key")
        )
        by_email = records.filter("email_key IS NOT NULL").selectExpr(
            "email_key", "account", *direct_record_exprs
        )
        by_account = records.filter("account IS NOT NULL").select(
            "account", "source", "record_key"
        )
        save(by_email.distinct().sortWithinPartitions("email_key"), f"{path}/by_email")
        save(
            by_account.distinct().sortWithinPartitions("account"), f"{path}/by_account"
        )
        return cls(records.sparkSession, path)

    def records(self, emails: Sequence[str]) -> DataFrame:
        """Return the ``email_key``, ``source`` and ``record_key`` of every record that matches one of ``emails``."""
        entries = self._by_email.filter(
            col("email_key").isin([mailbox(lit(email)) for email in emails])
        )
        account_records = entries.select("email_key", "account").join(
            self._by_account, "account"
        )
        return (
            entries.filter("account IS NULL")
            .unionByName(account_records)
            .drop("account")
        )

    def counts(self) -> DataFrame:
        """Count the ``accounts`` and the matching records in each table for every ``email_key``."""
        account_counts = self._by_account.groupBy("account").agg(
            *(
                count_if(col("source") == source).alias(name)
                for source, name in _COUNT_NAMES.items()
            )
        )
        sum_exprs = (
            f"sum(coalesce({name}, int(source = '{source}'))) AS {name}"
            for source, name in _COUNT_NAMES.items()
        )
        entries = look_up(
            self._by_email, account_counts, "account", "email_key", "record_key"
        )
        return entries.groupBy("email_key").agg(
            count("account").alias("accounts"), *map(expr, sum_exprs)
        )


def locate_personal_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index personal data by email across the user table, the log and the archives.

    An access or erasure request must cover all of a person's records, including those that predate an email
    change. Returns one row per email with its account count and its record count in each table. The
    ``find-records`` command lists the records for specific emails.
    """
    return PersonalDataIndex.build(
        _read_subject_records(spark, data_dir),
        output or make_scratch_path(spark, "personal-data"),
    ).counts()


def deidentify(users: DataFrame, k: int, secret: str) -> DataFrame:
    """Return each user's ``pseudonym`` and :data:`QUASI_IDENTIFIERS`, suppressed in turn until ``k`` users share them.

    ``release_round`` is the number of suppressed columns. Users whose group is still smaller than ``k`` with
    only the country left are dropped.
    """
    pending = materialize(
        users.select(
            sha2(concat(lit(f"{secret}:"), "id"), 256).alias("pseudonym"),
            *(
                extract_address_component("address", component).alias(component)
                for component in ("city", "state", "country")
            ),
            normalise("gender").alias("gender"),
            (floor(year(date_of("dob")) / 10) * 10).cast("int").alias("birth_decade"),
        )
    )
    released_dfs = []
    for num_suppressed in range(len(_SUPPRESSION_ORDER) + 1):
        masked = pending.withColumns(
            {name: nullif(name, name) for name in _SUPPRESSION_ORDER[:num_suppressed]}
        )
        # Use a struct as the join key so that null fields compare equal.
        masked = masked.select("pseudonym", struct(*QUASI_IDENTIFIERS).alias("traits"))
        with_counts = look_up(
            masked, masked.groupBy("traits").count(), "traits", "pseudonym"
        )
        with_counts = materialize(
            with_counts.select(
                "pseudonym",
                lit(num_suppressed).alias("release_round"),
                "traits.*",
                "count",
            )
        )
        released_dfs.append(with_counts.filter(col("count") >= k).drop("count"))
        pending = with_counts.filter(col("count") < k)
    return _union(released_dfs)


def check_k_anonymity(extract: DataFrame, k: int) -> None:
    """Raise :class:`KAnonymityError` if any combination of quasi-identifiers has fewer than ``k`` rows."""
    if (
        num_small_groups := extract.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .filter(col("count") < k)
        .count()
    ):
        raise KAnonymityError(
            f"{num_small_groups} combinations of traits have fewer than {k} users."
        )


def deidentified_user_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 5,
    secret: str = "trial-secret",
) -> DataFrame:
    """Write a user extract for analysts that is k-anonymous on location, gender and birth decade.

    The extract contains no names, contact details or ids. Anyone who knows ``secret`` can check a pseudonym
    against an id, so override the default for anything but a trial. The written rows are validated and returned.
    """
    users = read_table(spark, data_dir, "stored_users")
    extract = save(
        deidentify(users, k, secret), output or make_scratch_path(spark, "user-extract")
    )
    check_k_anonymity(extract, k)
    return extract


def _read_subject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five personal data tables into one row per record and email, with the record's account."""
    read_source = partial(read_table, spark, data_dir)
    messages = parse_messages(read_messages(spark, data_dir), ["id", "email"])
    archived_profiles = read_source("nested_profiles").withColumn(
        "email", explode("results.email")
    )
    results = explode(
        extract_json_path("document", ".results", "array<variant>")
    ).alias("result")
    api_results = with_parsed_json(
        read_source("api_responses"), "document", col("body")
    ).select("request_id", results)
    # Only JSON strings can be cast to binary, so emails of any other type become null.
    api_results = api_results.withColumn(
        "email", try_variant_get("result", "$.email", "binary").cast("string")
    )

    null_account = lit(None).cast("string")
    source_specs = {
        "stored_users": (read_source("stored_users"), col("id"), supplied_id()),
        "topic_messages": (
            messages,
            concat_ws(":", *POSITION_COLUMNS),
            coalesce(supplied_id(), id_from_key()),
        ),
        "legacy_users": (read_source("legacy_users"), col("export_id"), supplied_id()),
        "nested_profiles": (archived_profiles, col("record_id"), null_account),
        "api_responses": (api_results, col("request_id"), null_account),
    }
    return _union(
        df.select(lit(source), record_key.cast("string"), account, mailbox("email"))
        for source, (df, record_key, account) in source_specs.items()
    ).toDF("source", "record_key", "account", "email_key")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
