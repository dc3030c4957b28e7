"""Jobs that copy the retained log to compact it, purge closed accounts or repartition it.

Message bytes and origin are preserved, so sign-ups get the same ids from a copy as from the original log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    when,
    xxhash64,
)

from rosterflow.functions.ids import extract_uuids
from rosterflow.functions.json_values import decode_text
from rosterflow.operators.joins import look_up
from rosterflow.operators.messages import (
    extract_account_events,
    assign_ids,
    id_from_key,
    may_have_id,
    message_origin,
    parse_ids,
    supplied_id,
)
from rosterflow.operators.rows import latest_per_key
from rosterflow.operators.windows import RunningAggregate, with_running_aggregates
from rosterflow.schemas import LOG_ORDER, POSITION_COLUMNS
from rosterflow.sources.tables import read_messages
from rosterflow.sources.topics import FolderTopic
from rosterflow.storage import make_scratch_path, materialize, save

_NEW_POSITION_COLUMNS = ("new_partition", "new_offset")


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest update for each account, plus every message without a valid id.

    Broker compaction works by key within a partition, which does not suit these topics: sign-ups have no
    key, and the same account id appears in several formats and on several partitions.
    """
    with_ids = assign_ids(parse_ids(messages.filter(may_have_id())))
    latest_messages = latest_per_key(with_ids, ["id"], LOG_ORDER).select(
        *messages.columns
    )
    return latest_messages.union(messages.filter(~may_have_id()))


def compact_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted log from which a new consumer builds the same table.

    Superseded updates are dropped. Returns the position, timestamp and size of each retained
    message.
    """
    compacted = compact_messages(read_messages(spark, data_dir))
    return _select_message_metadata(
        save(
            compacted,
            f"{output or make_scratch_path(spark, 'compacted-log')}/topic_messages.parquet",
        )
    )


def closed_accounts(messages: DataFrame) -> DataFrame:
    """Return the ``id`` and ``closed_at`` of each account whose latest event is a deletion."""
    latest_events = latest_per_key(
        extract_account_events(messages, []), ["id"], LOG_ORDER
    )
    return latest_events.filter("deleted").selectExpr("id", "msg_ts AS closed_at")


def exclude_accounts(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out the messages that contain data for the given accounts.

    A message with a valid id belongs to that account only. Any other message is dropped if its key or any part
    of its value references one of the accounts, which covers truncated, double-encoded and wrapped updates; repair
    messages first if an array may also contain other accounts. Tombstones (null values) are kept: they contain no
    data, and later consumers need them to close the account too. Only ids and positions are shuffled by account.
    """
    referenced_ids = array_append(
        extract_uuids(decode_text(col("msg_value"))), id_from_key()
    )
    with_ids = parse_ids(messages.filter("msg_value IS NOT NULL")).withColumn(
        "id", supplied_id()
    )
    account_ids = when(isnull("id"), array_compact(referenced_ids)).otherwise(
        array("id")
    )
    account_refs = materialize(
        with_ids.select(*POSITION_COLUMNS, explode(account_ids).alias("id"))
    )
    refs_to_purge = look_up(
        account_refs,
        accounts.selectExpr("id", "true AS purged"),
        "id",
        *POSITION_COLUMNS,
    ).filter("purged")
    return messages.join(
        materialize(refs_to_purge.select(*POSITION_COLUMNS)),
        list(POSITION_COLUMNS),
        "left_anti",
    ).select(*messages.columns)


def purge_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a log without the personal data of closed accounts, and a table of those accounts.

    Deleting a user from the table leaves all of their earlier updates in the log. Returns the position,
    timestamp and size of each retained message.
    """
    output = output or make_scratch_path(spark, "purged-log")
    messages = read_messages(spark, data_dir)
    accounts_to_purge = save(
        closed_accounts(messages), f"{output}/closed_accounts.parquet"
    )
    return _select_message_metadata(
        save(
            exclude_accounts(messages, accounts_to_purge),
            f"{output}/topic_messages.parquet",
        )
    )


def assign_new_positions(messages: DataFrame, partitions: int) -> DataFrame:
    """Return each message's position and ``account`` with its assigned ``new_partition`` and ``new_offset``.

    The account is the message's valid id, falling back to its key if that is a valid id. Messages are
    hash-partitioned by account, or by position if they have none. Offsets start at 0, follow log order and are
    computed in blocks, so no task has to sort a whole partition.
    """
    with_accounts = parse_ids(messages).select(
        *POSITION_COLUMNS, coalesce(supplied_id(), id_from_key()).alias("account")
    )
    partition_hash = when(isnull("account"), xxhash64(*POSITION_COLUMNS)).otherwise(
        xxhash64("account")
    )
    with_partitions = materialize(
        with_accounts.withColumn(
            "new_partition", pmod(partition_hash, lit(partitions)).cast("int")
        )
    )
    aggregates = {"new_offset": RunningAggregate(F.sum, lit(1))}
    with_offsets = with_running_aggregates(
        with_partitions, ["new_partition"], aggregates, ties=["msg_partition"]
    ).fillna({"new_offset": 0})
    return with_offsets.select(*POSITION_COLUMNS, "account", *_NEW_POSITION_COLUMNS)


def repartition_topic(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 12
) -> DataFrame:
    """Copy the log to a topic with a new number of ``partitions``, keeping each account in order on one partition.

    Use it to spread the load over more brokers. Writes ``topic``, with keys, values and timestamps unchanged, and
    ``positions``, which maps old positions to new ones. Returns one row per message read back from the new topic,
    with the SHA-256 of its value. Replaying the new log into a table built from the old one leaves it unchanged.
    """
    output = output or make_scratch_path(spark, "repartitioned-log")
    messages = read_messages(spark, data_dir)
    topic = FolderTopic(spark, f"{output}/topic")
    positions = save(assign_new_positions(messages, partitions), f"{output}/positions")
    reassigned = messages.withColumn("origin", message_origin(messages)).join(
        positions, list(POSITION_COLUMNS)
    )
    topic.append_placed(
        reassigned.drop(*POSITION_COLUMNS).withColumnsRenamed(
            dict(zip(_NEW_POSITION_COLUMNS, POSITION_COLUMNS))
        )
    )

    stored = topic.read().select(
        *POSITION_COLUMNS, "msg_ts", sha2("msg_value", 256).alias("value_digest")
    )
    stored = stored.withColumnsRenamed(
        dict(zip(POSITION_COLUMNS, _NEW_POSITION_COLUMNS))
    )
    return stored.join(positions, list(_NEW_POSITION_COLUMNS)).select(
        *positions.columns, "msg_ts", "value_digest"
    )


def _select_message_metadata(messages: DataFrame) -> DataFrame:
    return messages.select(
        *POSITION_COLUMNS, "msg_ts", octet_length("msg_value").alias("value_bytes")
    )
