"""Format conversations with any chat template and locate each turn in the rendered output.

A template is treated as a black-box function from turns to text. Turn boundaries are found by rendering
successive prefixes of a conversation. Text offsets are found by diffing renderings with two probe texts.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from rosterflow.llm.tasks import BATCH_BYTES, sanitize_text
from rosterflow.session import get_shuffle_partitions


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and its text in the output, in code points (zero-based, end-exclusive)."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[Span]
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]

_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(Span._fields[1:], pa.int64()),
        "loss": pa.bool_(),
    }
)
SAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training samples.

    Returns ``conv_id``, ``first_turn``, ``part``, ``is_whole``, ``formatted``, ``spans`` and ``rewrites_history``.
    Each span has the :class:`Span` fields plus ``loss``, which is true if its text is in the loss mask.

    Conversations are chunked into ranges of ``max_turns`` turn numbers, with one output row per chunk. A
    chunk with more than ``max_turns`` input rows is split further, indexed by ``part``. This bounds the number
    of turns a task holds or renders at once without dropping any. To restore conversation order, sort by
    ``first_turn`` (nulls last) and ``part``. ``is_whole`` is true if the conversation was not split.

    Null roles and texts become empty strings. Turns are ordered by number (nulls last), then role and text.
    Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form a single conversation. Other
    columns are ignored.
    """
    turns = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn("stretch", expr(f"coalesce(turn DIV {max_turns:d}, {2**63 - 1}L)"))
    # Flag single-chunk conversations with a leading null-role marker row, computed without the text column.
    chunk_bounds_df = turns.groupBy("conv_id").agg(
        F.min("stretch").alias("stretch"), F.max("stretch").alias("last")
    )
    return (
        turns.unionByName(
            chunk_bounds_df.where("stretch = last").drop("last"),
            allowMissingColumns=True,
        )
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id",
            "stretch",
            isnotnull("role"),
            asc_nulls_last("turn"),
            "role",
            "text",
        )
        .mapInArrow(
            partial(_format_sorted_batches, template, frozenset(loss_roles), max_turns),
            from_arrow_schema(SAMPLE_SCHEMA),
        )
    )


def render(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render a conversation and locate its turns in the output.

    A template rewrites history if the output for a prefix does not start with the output for the previous
    prefix. This invalidates the offsets computed so far, so each text is located in the final output
    instead, and each turn ends where its text ends. Text omitted from the output gets an empty span.
    """
    turns, prev_output, spans = list(turns), "", []
    for turn_index, turn in enumerate(turns):
        prefix = turns[: turn_index + 1]
        output = template(prefix)
        if not output.startswith(prev_output):
            return _render_with_history_rewrite(template, turns)
        spans.append(
            Span(
                turn.role,
                len(prev_output),
                *_find_turn_span(
                    template, prefix, turn_index, output, len(prev_output)
                ),
                len(output),
            )
        )
        prev_output = output
    return Rendering(prev_output, spans, False)


def _render_with_history_rewrite(template: Template, turns: list[Turn]) -> Rendering:
    output, start, spans = template(turns), 0, []
    for turn_index, turn in enumerate(turns):
        text_start, text_end = _find_turn_span(
            template, turns, turn_index, output, start
        )
        spans.append(Span(turn.role, start, text_start, text_end, text_end))
        start = text_end
    return Rendering(output, [*spans[:-1], spans[-1]._replace(end=len(output))], True)


def _find_turn_span(
    template: Template, turns: list[Turn], turn_index: int, output: str, start: int
) -> tuple[int, int]:
    """Return the range of ``output``, at or after ``start``, that depends on the given turn's text."""
    probes = [
        template(
            [
                *turns[:turn_index],
                turns[turn_index]._replace(text=text),
                *turns[turn_index + 1 :],
            ]
        )
        for text in "01"
    ]
    variants = [text[start:] for text in (output, *probes)]
    if len(set(variants)) == 1:
        return start, start
    prefix_length = _common_prefix_length(variants)
    suffix_length = _common_prefix_length(
        [text[prefix_length:][::-1] for text in variants]
    )
    return start + prefix_length, len(output) - suffix_length


def _common_prefix_length(texts: list[str]) -> int:
    """Return the length of the longest common prefix of ``texts``."""
    first, last = min(texts), max(texts)
    low, high = 0, len(first)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if last.startswith(first[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _format_sorted_batches(
    template: Template,
    loss_roles: frozenset[str],
    max_turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    samples, estimated_bytes = [], 0
    for metadata, turns in _split_conversations(
        (row for batch in batches for row in batch.to_pylist()), max_turns
    ):
        rendering = render(template, turns)
        spans = [
            {**span._asdict(), "loss": span.role in loss_roles}
            for span in rendering.spans
        ]
        samples.append({**metadata, **rendering._asdict(), "spans": spans})
        estimated_bytes += len(rendering.formatted) + 256 * len(spans)
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(samples, SAMPLE_SCHEMA)
            samples, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(samples, SAMPLE_SCHEMA)


def _split_conversations(
    rows: Iterator[dict], max_turns: int
) -> Iterator[tuple[dict, list[Turn]]]:
    """Yield ``(metadata, turns)`` per sample, where the metadata gives its position in the conversation."""
    for (conv_id, _), chunk_rows in groupby(
        rows, lambda row: (row["conv_id"], row["stretch"])
    ):
        first_row = next(chunk_rows)
        is_single_chunk = first_row["role"] is None
        parts = batched(
            chunk_rows if is_single_chunk else chain([first_row], chunk_rows), max_turns
        )
        for part, (part_rows, next_part_rows) in enumerate(
            pairwise(chain(parts, [None]))
        ):
            is_whole = is_single_chunk and part == 0 and next_part_rows is None
            metadata = {
                "conv_id": conv_id,
                "first_turn": part_rows[0]["turn"],
                "part": part,
                "is_whole": is_whole,
            }
            yield metadata, [Turn(row["role"], row["text"]) for row in part_rows]
