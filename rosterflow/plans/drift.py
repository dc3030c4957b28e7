"""Schema drift detection for messages and API responses, including fields that the fixed schemas ignore."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from rosterflow.functions.json_values import json_type
from rosterflow.operators.documents import (
    allow_duplicate_json_keys,
    extract_json_path,
    with_parsed_json,
)
from rosterflow.operators.messages import JSON_OPTIONS
from rosterflow.operators.responses import request_failed
from rosterflow.operators.rows import evaluate_once
from rosterflow.schemas import USER_COLUMNS
from rosterflow.sources.tables import read_messages, read_table

_NODES_TYPE = "array<struct<path: string, value: variant>>"
_TRAVERSAL_STATE_TYPE = f"struct<level: {_NODES_TYPE}, leaves: {_NODES_TYPE}>"


def summarize_field_usage(messages: DataFrame) -> DataFrame:
    """Count parseable messages by top-level key and JSON type, with their first and last timestamps."""
    allow_duplicate_json_keys(messages.sparkSession)
    raw_json = col("msg_value").cast("string")
    # The consumer also accepts single-quoted JSON, which must be normalised before parsing it as a variant.
    normalised_json = to_json(from_json(raw_json, "map<string, variant>", JSON_OPTIONS))
    documents = messages.select(
        "msg_ts",
        coalesce(try_parse_json(raw_json), try_parse_json(normalised_json)).alias(
            "json"
        ),
    )
    fields = messages.sparkSession.tvf.variant_explode(col("json").outer())
    return (
        documents.lateralJoin(fields)
        .filter("key IS NOT NULL")  # Array elements have no key.
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            col("field_name").isin(*USER_COLUMNS).alias("in_schema"),
            count("*").alias("messages"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields and types producers send, and which of them the consumer silently drops.

    Returns one row per top-level key and JSON type in the parseable messages, with the count and first and
    last timestamps. A key that is not ``in_schema`` is new or misspelt, and never reaches the table.
    """
    return summarize_field_usage(read_messages(spark, data_dir))


def summarize_path_usage(responses: DataFrame) -> DataFrame:
    """Count leaves and successful JSON responses by leaf path and JSON type, with the time first seen.

    Each document is flattened within its row, so only per-path totals are shuffled after deduplication.
    """
    bodies = (
        responses.filter(~request_failed())
        .select("request_id", "body", "fetched_at")
        .distinct()
    )
    documents = with_parsed_json(bodies, "document", col("body")).filter(
        "document IS NOT NULL"
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    leaves = _extract_leaves(
        extract_json_path("document"), regexp_count("body", lit(r"[\[{]"))
    )
    typed_leaves = transform(
        leaves, lambda leaf: struct(leaf["path"], json_type(leaf["value"]))
    )
    documents_with_leaves = evaluate_once(documents, "found", sort_array(typed_leaves))
    flagged_leaves = transform(
        "found", lambda leaf, i: struct(leaf, ~leaf.eqNullSafe(get("found", i - 1)))
    )
    flagged_leaves = flagged_leaves.cast(
        "array<struct<leaf: struct<json_path: string, json_type: string>, is_first: boolean>>"
    )
    return (
        documents_with_leaves.select("fetched_at", inline(flagged_leaves))
        .groupBy("leaf.json_path", "leaf.json_type")
        .agg(
            count("*").alias("leaves"),
            count_if("is_first").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


def profile_response_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every nested path and type in the API responses to detect schema drift.

    Returns one row per leaf path, such as ``$.results[].name.first``, and JSON type: how many ``leaves``
    and ``responses`` have it, and when it was first seen. Empty arrays and objects also count as leaves.
    """
    return summarize_path_usage(read_table(spark, data_dir, "api_responses"))


def _extract_leaves(document: Column, max_depth: Column) -> Column:
    """Return the ``path`` and ``value`` of every leaf using a breadth-first traversal."""
    initial_state = struct(array(struct(lit("$"), document)), array()).cast(
        _TRAVERSAL_STATE_TYPE
    )
    return aggregate(
        sequence(lit(0), max_depth),
        initial_state,
        lambda state, _: _expand_next_level(state),
    )["leaves"]


def _expand_next_level(state: Column) -> Column:
    def build_next_state(children: Column) -> Column:
        new_leaves = F.filter(state["level"], lambda _, i: size(children[i]) == 0)
        return struct(flatten(children), concat(state["leaves"], new_leaves)).cast(
            _TRAVERSAL_STATE_TYPE
        )

    # Wrap the children in a single-element array so they are evaluated once despite being used twice.
    next_state = transform(
        array(transform(state["level"], _get_child_nodes)), build_next_state
    )[0]
    return when(size(state["level"]) > 0, next_state).otherwise(state)


def _get_child_nodes(node: Column) -> Column:
    members = transform(
        map_entries(node["value"].try_cast("map<string, variant>")),
        lambda member: struct(
            concat(node["path"], lit("."), member["key"]), member["value"]
        ),
    )
    elements = transform(
        node["value"].try_cast("array<variant>"),
        lambda element: struct(concat(node["path"], lit("[]")), element),
    )
    return coalesce(
        *(nodes.cast(_NODES_TYPE) for nodes in (members, elements, array()))
    )
