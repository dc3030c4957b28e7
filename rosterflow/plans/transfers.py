"""Jobs that import, export and migrate users outside the regular consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from rosterflow.functions.ids import deterministic_uuid
from rosterflow.functions.json_values import decode_text, fingerprint, json_type
from rosterflow.functions.text import normalise
from rosterflow.operators.documents import extract_json_path, with_parsed_json
from rosterflow.operators.messages import (
    assign_ids,
    message_origin,
    parse_messages,
    build_user_messages,
)
from rosterflow.operators.responses import flatten_responses
from rosterflow.operators.rows import conform_to_schema, latest_per_key
from rosterflow.plans.ingesting import copy_stored_users
from rosterflow.schemas import POSITION_COLUMNS, USER_COLUMNS, USER_SCHEMA
from rosterflow.sources.csv_files import read_csv, write_csv
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.sources.topics import FolderTopic
from rosterflow.sources.user_tables import ParquetUserTable, UserTable, flag_stored
from rosterflow.storage import make_scratch_path, materialize, save


class MigrationError(RuntimeError):
    """Raised when the users in a migration's target do not exactly match the source."""


def import_users(table: UserTable, export_df: DataFrame, export_name: str) -> DataFrame:
    """Upsert the latest exported row per user, ordered by ``export_id``, and return the rows written.

    Columns are matched by name; those missing from the export overwrite stored values with null. Rows
    without a valid id get a deterministic one from ``export_name`` and ``export_id``, so re-importing
    creates no duplicates.
    """
    conformed = conform_to_schema(export_df, f"export_id bigint, {USER_SCHEMA}")
    users = assign_ids(
        conformed, deterministic_uuid(f"export/{export_name}", "export_id")
    ).drop("raw_id", "supplied_id")
    upserts = materialize(
        flag_stored(latest_per_key(users, ["id"], ["export_id"]), table)
    )
    table.upsert(upserts)
    return upserts.select("export_id", "supplied_id", *USER_COLUMNS, "was_stored")


def import_legacy_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the legacy sign-up system's export into a copy of the stored users.

    The export has a different schema: extra columns are ignored and missing ones are set to null, even
    for existing users. The last exported row is kept for each valid id. Returns the users written.
    """
    table = copy_stored_users(
        spark, data_dir, output or make_scratch_path(spark, "legacy-import")
    )
    return import_users(
        table, read_table(spark, data_dir, "legacy_users"), "legacy_users"
    )


def insert_unknown_profiles(table: UserTable, responses: DataFrame) -> DataFrame:
    """Insert the earliest fetched profile for each email not in the table, and return the new rows.

    All profiles without an email are inserted. Ids are derived from the request, so reloading the same
    responses is idempotent, even for users who have no email or have since changed it.
    """
    profiles = flatten_responses(responses).withColumn(
        "id", deterministic_uuid("api", "request_id")
    )
    # Fall back to the id so the many profiles without an email do not collapse into one group.
    dedup_key = coalesce(concat(lit("email:"), normalise("email")), "id").alias(
        "person"
    )
    earliest_profile = min_by(
        struct("request_id", *USER_COLUMNS), struct("fetched_at", "request_id")
    )
    stored_users = table.read()
    new_users = materialize(
        profiles.groupBy(dedup_key)
        .agg(earliest_profile.alias("profile"))
        .join(stored_users.select(dedup_key).distinct(), "person", "left_anti")
        .select("profile.*")
        .join(stored_users, "id", "left_anti")
    )
    table.upsert(new_users)
    return new_users.select("request_id", *USER_COLUMNS)


def insert_new_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert fetched profiles into a copy of the stored users, skipping emails that already exist.

    The API can return the same person many times, and the producer would create a user for each response.
    Returns the inserted users with their request ids. Existing rows are not modified.
    """
    table = copy_stored_users(
        spark, data_dir, output or make_scratch_path(spark, "new-profiles")
    )
    return insert_unknown_profiles(table, read_table(spark, data_dir, "api_responses"))


def republish_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored users with their ids, so that another consumer can rebuild the table.

    Each user becomes one message keyed by user id. Returns the messages read back from the topic, both
    as text and parsed into the 12 user columns.
    """
    topic = FolderTopic(spark, output or make_scratch_path(spark, "topic"))
    topic.append(build_user_messages(read_table(spark, data_dir, "stored_users")))
    return parse_messages(topic.read()).select(
        decode_text(col("msg_key")).alias("key_text"),
        decode_text(col("msg_value")).alias("payload"),
        *USER_COLUMNS,
    )


def check_same_users(source: DataFrame, target: DataFrame) -> None:
    """Raise if source and target rows differ, including duplicate counts. Only row digests are shuffled."""
    digest = fingerprint(*USER_COLUMNS).alias("digest")
    signed_counts = source.select(digest, lit(1).alias("sign")).union(
        target.select(digest, lit(-1))
    )
    mismatch_count = (
        signed_counts.groupBy("digest")
        .agg(F.sum("sign").alias("balance"))
        .filter("balance != 0")
        .count()
    )
    if mismatch_count:
        raise MigrationError(
            f"{mismatch_count} rows are not in source and target alike."
        )


def migrate_users(users: DataFrame, export_path: str, target: UserTable) -> None:
    """Export the users as CSV, load the files into ``target`` and verify that it matches the source."""
    write_csv(users, export_path)
    target.ensure()
    target.upsert(read_csv(users.sparkSession, export_path, USER_SCHEMA))
    check_same_users(users, target.read())


def migrate_user_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the stored users to a new table via CSV, and return that table.

    CSV is portable across data stores, but can easily lose nulls, whitespace and line breaks. The job
    therefore compares source and target, and fails on any mismatch.
    """
    output = output or make_scratch_path(spark, "migration")
    target = ParquetUserTable.private(spark, output)
    migrate_users(
        read_table(spark, data_dir, "stored_users"), f"{output}/export", target
    )
    return target.read()


def recover_wrapped_messages(messages: DataFrame) -> DataFrame:
    """Return one parseable message per JSON object that was double-encoded or wrapped in an array.

    Each keeps its original partition and offset, and ``element_no`` is its array index. The key is kept
    only for double-encoded values, since array elements can belong to different accounts. ``origin``
    gives the consumer the object's original log position.
    """
    payload = col("msg_value").cast("string")
    candidates = with_parsed_json(
        messages.filter(payload.rlike(r'\A[ \t\r\n]*["\[]')), "outer", payload
    )
    candidates = candidates.filter("outer IS NOT NULL").withColumn(
        "quoted", json_type(extract_json_path("outer")) == "string"
    )
    is_double_encoded = col("quoted")
    # Variants identify which elements are objects, but they reorder keys, so publish the JSON strings.
    json_strings = when(
        is_double_encoded, array(extract_json_path("outer", as_type="string"))
    ).otherwise(from_json(payload, "array<string>"))
    variants = coalesce(extract_json_path("outer", as_type="array<variant>"), array())
    elements = arrays_zip(json_strings.alias("text"), variants.alias("variant"))
    passthrough_columns = (
        *POSITION_COLUMNS,
        "msg_key",
        "quoted",
        message_origin(messages).alias("origin"),
    )
    exploded = candidates.select(
        *passthrough_columns, posexplode(elements).alias("element_no", "element")
    )
    parsed = with_parsed_json(
        exploded, "inner", when(is_double_encoded, col("element.text"))
    )
    element_value = coalesce(extract_json_path("inner"), col("element.variant"))
    return parsed.filter(json_type(element_value) == "object").select(
        *POSITION_COLUMNS,
        "element_no",
        when(is_double_encoded, "unquoted").otherwise("unwrapped").alias("repair"),
        when(is_double_encoded, col("msg_key")).alias("msg_key"),
        col("element.text").cast("binary").alias("msg_value"),
        col("origin").withField("element", col("element_no")).alias("origin"),
    )


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover users from incorrectly wrapped messages and republish them.

    The consumer cannot parse objects that are double-encoded or wrapped in an array. Returns one row per
    ``unquoted`` or ``unwrapped`` object, with its original partition and offset. Ingest the ``topic`` folder
    after the main log: its sign-ups become new users, and its updates do not overwrite later ones.
    """
    output = output or make_scratch_path(spark, "repairs")
    recovered = save(
        recover_wrapped_messages(read_messages(spark, data_dir)), f"{output}/recovered"
    )
    FolderTopic(spark, f"{output}/topic").append(
        recovered.select("msg_key", "msg_value", "origin")
    )
    return parse_messages(recovered).select(
        *POSITION_COLUMNS, "element_no", "repair", *USER_COLUMNS
    )
