"""Conversion between topic messages and user rows. All operators support batch and streaming input.

Expressions used by every micro-batch are cached, as building each expression node costs a JVM call.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rosterflow.functions.ids import UUID_PATTERN, canonical_uuid, deterministic_uuid
from rosterflow.functions.json_values import decode_text, encode_json
from rosterflow.operators.rows import evaluate_once
from rosterflow.schemas import (
    ORIGIN_TYPE,
    POSITION_COLUMNS,
    USER_COLUMNS,
    USER_FIELDS,
    USER_TOPIC,
    build_string_schema,
)

# The salt distinguishes stored logs, which have no log identity.
DEFAULT_ID_SALT = "v1"

JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

# The "id" key in double or single quotes, and the prefix of a JSON Unicode escape for either letter.
_ID_MARKERS = (b'"id"', b"'id'", rb"\u006")


def filter_by_topic(log: DataFrame, topic: str = USER_TOPIC) -> DataFrame:
    return log.filter(col("topic") == topic)


def with_log_identity(messages: DataFrame, identity: str) -> DataFrame:
    """Record the source log in column metadata, since partitions and offsets are not unique across logs."""
    return messages.withMetadata("topic", {"log": identity})


def get_log_identity(messages: DataFrame) -> str:
    """Return the identity set by :func:`with_log_identity`, or an empty string for a stored log."""
    return messages.schema["topic"].metadata.get("log", "")


def message_origin(messages: DataFrame) -> Column:
    """Return each message's original log position: ``origin`` if set, otherwise its current position."""
    position = struct(
        lit(get_log_identity(messages)), "topic", *POSITION_COLUMNS, lit(None)
    ).cast(ORIGIN_TYPE)
    return coalesce("origin", position) if "origin" in messages.columns else position


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Add ``form`` and the given top-level keys of each message's JSON value as string columns.

    No rows are dropped. ``form`` is ``object`` if the value starts with a complete JSON object (single
    quotes and trailing text are tolerated), ``empty`` if it is null or whitespace, and otherwise
    ``unreadable``. Only objects have non-null columns. Request only the columns you need: the rest
    are skipped without being decoded.
    """
    return (
        evaluate_once(messages, "_parsed", _parse_message_value(tuple(columns)))
        .selectExpr(
            "*",
            "CASE WHEN _parsed IS NULL THEN 'empty' "
            "WHEN _parsed._unreadable IS NULL THEN 'object' ELSE 'unreadable' END AS form",
            # Discard partial results: Spark can return the fields parsed before a syntax error.
            "IF(_parsed._unreadable IS NULL, _parsed, NULL) AS _user",
        )
        .selectExpr("*", "_user.*")
        .drop("_parsed", "_user", "_unreadable")
    )


def parse_ids(messages: DataFrame) -> DataFrame:
    """Add only the ``id`` column of :func:`parse_messages`. Values that cannot contain an id are not parsed."""
    parsed = evaluate_once(
        messages, "id", when(may_have_id(), _parse_message_value(("id",)))
    )
    return parsed.withColumn("id", expr("IF(id._unreadable IS NULL, id.id, NULL)"))


@cache
def may_have_id() -> Column:
    """Return false only if a message definitely has no ``id`` key. Uses a byte search, far cheaper than parsing."""
    return isnotnull("msg_value") & _has_id_marker(col("msg_value"))


def assign_ids(parsed: DataFrame, fallback_id: Column | None = None) -> DataFrame:
    """Set ``id`` to the supplied UUID if it is valid, otherwise to ``fallback_id``.

    Adds ``raw_id`` (as received), ``supplied_id`` (its canonical form, null if missing or invalid)
    and ``id_generated``. By default the fallback is derived from the message's origin, so identical
    sign-ups remain separate users and a reprocessed message gets the same id.
    """
    fallback_id = id_from_origin(parsed) if fallback_id is None else fallback_id
    validated = parsed.withColumn("supplied_id", supplied_id())
    flagged = validated.selectExpr(
        "*", "id AS raw_id", "supplied_id IS NULL AS id_generated"
    )
    return flagged.withColumn("id", coalesce("supplied_id", fallback_id))


@cache
def supplied_id() -> Column:
    """Return the parsed ``id`` as a canonical UUID, or null if it is missing or invalid."""
    return canonical_uuid(col("id"))


def id_from_origin(messages: DataFrame, salt: str = DEFAULT_ID_SALT) -> Column:
    """Derive a deterministic id unique to the source log and position; a copied message gets its original's id."""
    origin = message_origin(messages)
    position_fields = (origin[name] for name in ("topic", *POSITION_COLUMNS, "element"))
    return deterministic_uuid(
        salt, when(origin["log"] != "", origin["log"]), *position_fields
    )


def id_from_key() -> Column:
    """Return the message key as a canonical UUID, or null if it is not a valid id."""
    return canonical_uuid(decode_text(col("msg_key")))


def user_ref() -> Column:
    """Return the producer's lookup key for a row: its id, or ``<partition>:<offset>`` if the id was generated."""
    return expr(
        "IF(id_generated, concat_ws(':', msg_partition, msg_offset), id) AS user_ref"
    )


def account_updates(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the canonical ``id``, ``fields``, ``keep``, position and ``msg_ts`` of messages with a valid id."""
    return _filter_valid_ids(
        parse_messages(messages.filter(may_have_id()), ["id", *fields]),
        [*fields, *keep],
    )


def extract_account_events(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return :func:`account_updates` plus tombstones (null values keyed by account id), flagged as ``deleted``."""
    flagged = messages.withColumn("deleted", isnull("msg_value"))
    parsed = parse_messages(
        flagged.filter(col("deleted") | may_have_id()), ["id", *fields]
    )
    account_id = when(col("deleted"), decode_text(col("msg_key"))).otherwise(col("id"))
    return _filter_valid_ids(parsed.withColumn("id", account_id), [*fields, "deleted"])


def signups(messages: DataFrame) -> DataFrame:
    """Return parsed sign-up messages: those with no valid id and at least one user field."""
    parsed = parse_messages(messages.filter(~_has_single_leading_id()))
    return parsed.filter(supplied_id().isNull() & has_user_fields()).drop("id")


def has_user_fields() -> Column:
    return expr(f"coalesce({', '.join(USER_FIELDS)}) IS NOT NULL")


def build_user_messages(users: DataFrame) -> DataFrame:
    """Build one message per user, keyed by id so that all messages for an account share a partition."""
    return users.select(
        col("id").cast("binary").alias("msg_key"),
        encode_json(struct(*USER_COLUMNS)).alias("msg_value"),
    )


@cache
def _parse_message_value(columns: tuple[str, ...]) -> Column:
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"}
    return from_json(
        col("msg_value").cast("string"),
        build_string_schema([*columns, "_unreadable"]),
        options,
    )


def _filter_valid_ids(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        evaluate_once(parsed, "_account", supplied_id())
        .filter("_account IS NOT NULL")
        .selectExpr("_account AS id", *columns, *POSITION_COLUMNS, "msg_ts")
    )


def _has_id_marker(value: Column) -> Column:
    return reduce(or_, (contains(value, lit(marker)) for marker in _ID_MARKERS))


def _has_single_leading_id() -> Column:
    """Detect a typical update without parsing: the value starts with a canonical id and has no other id key."""
    starts_with_id = expr("CAST(substr(msg_value, 1, 48) AS string)").rlike(
        rf'\A\{{"id": ?"{UUID_PATTERN}"'
    )
    return starts_with_id & ~_has_id_marker(expr("substr(msg_value, 7)"))
