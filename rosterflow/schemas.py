"""Column lists and schemas shared by all jobs. Schemas are never inferred from data."""

from collections.abc import Iterable

USER_TOPIC = "user_data"

# The profile columns of the user table, in table order.
USER_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
)
USER_COLUMNS = ("id", *USER_FIELDS)

# A message's position in its topic, and the sort order used for last-write-wins updates.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
LOG_ORDER = ("msg_offset", "msg_partition")

# Sort order for a user's versions in a table. Each log ingested into the table starts a new generation,
# and the revision breaks ties between versions at the same position.
VERSION_ORDER = ("generation", *LOG_ORDER, "revision")

# A message's position before it was copied or repaired; ``element`` is the user's index within that message.
ORIGIN_TYPE = "struct<log: string, topic: string, msg_partition: int, msg_offset: bigint, element: int>"


def build_string_schema(names: Iterable[str]) -> str:
    """Return a DDL schema of nullable string columns with the given names."""
    return ", ".join(f"{name} string" for name in names)


def build_profile_type(leaf_type: str, street_number: str | None = None) -> str:
    """Return the struct type of the API profile fields the jobs use, with ``leaf_type`` for leaf fields."""
    return f"""struct<
        name struct<first {leaf_type}, last {leaf_type}>,
        gender {leaf_type},
        location struct<
            street struct<number {street_number or leaf_type}, name {leaf_type}>,
            city {leaf_type}, state {leaf_type}, country {leaf_type}, postcode {leaf_type}>,
        email {leaf_type},
        login struct<username {leaf_type}>,
        dob struct<date {leaf_type}>,
        registered struct<date {leaf_type}>,
        phone {leaf_type},
        picture struct<medium {leaf_type}>>"""


USER_SCHEMA = build_string_schema(USER_COLUMNS)

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "stored_users": USER_SCHEMA,
    "api_requests": "request_id bigint, run_id bigint, url string, due_at timestamp",
    "api_responses": (
        "request_id bigint, run_id bigint, fetched_at timestamp, elapsed_ms int, status int, body string"
    ),
    "poll_runs": (
        "run_id bigint, run_date date, run_kind string, run_state string, "
        "started_at timestamp, ended_at timestamp"
    ),
    "nested_profiles": f"record_id bigint, results array<{build_profile_type('string', street_number='bigint')}>",
    "send_receipts": (
        "send_id bigint, producer string, topic string, msg_partition int, msg_offset bigint, "
        "value_bytes int, sent_at timestamp, acked_at timestamp, error_text string"
    ),
    "consumer_batches": (
        "batch_id bigint, attempt int, msg_partition int, from_offset bigint, until_offset bigint, "
        "started_at timestamp, committed_at timestamp"
    ),
    "legacy_users": (
        "export_id bigint, email string, last_name string, first_name string, id string, username string, "
        "post_code bigint, dob string, newsletter boolean, referrer string"
    ),
    "pair_labels": "pair_id bigint, left_id string, right_id string, same_person boolean, held_out boolean",
    "signup_reviews": "review_id bigint, msg_partition int, msg_offset bigint, scripted boolean, held_out boolean",
}
