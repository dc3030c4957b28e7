r"""A chat template that round-trips arbitrary turn content.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. In roles and texts, ``###`` is
escaped as ``\h``, ``</turn>`` as ``\e``, and backslashes are doubled; in roles, colons are also escaped as
``\c``. This prevents content from being parsed as a turn delimiter.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from rosterflow.llm.chat import SAMPLE_SCHEMA, Turn

_ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_ESCAPES, ":": r"\c"}
_UNESCAPES = {escaped: plain for plain, escaped in _ROLE_ESCAPES.items()}
_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_SAMPLE_OR_DIGEST_SCHEMA = SAMPLE_SCHEMA.append(
    pa.field("digest", pa.struct(_DIGEST_SCHEMA))
)


class DelimitedChatTemplate:
    """Render delimited turns, caching those from the last call because successive prefixes mostly overlap."""

    def __init__(self) -> None:
        self._written: dict[Turn, str] = {}

    def __call__(self, turns: Sequence[Turn]) -> str:
        formatted_turns = [
            self._written.get(turn) or _format_turn(turn) for turn in turns
        ]
        self._written = dict(zip(turns, formatted_turns))
        return "".join(formatted_turns)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse :class:`DelimitedChatTemplate` output back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def compute_conversation_digests(samples: DataFrame) -> DataFrame:
    """Parse formatted samples and compute a digest per conversation for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask. Unsplit conversations are hashed before the
    shuffle. SHA-256 must be computed sequentially, so the samples of a split conversation are streamed
    through a single task, one batch at a time.
    """
    partially_digested_df = samples.mapInArrow(
        _digest_unsplit_conversations, from_arrow_schema(_SAMPLE_OR_DIGEST_SCHEMA)
    )
    sorted_df = partially_digested_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part"
    )
    return sorted_df.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _format_turn(turn: Turn) -> str:
    return f"### {_escape(turn.role, _ROLE_ESCAPES)}: {_escape(turn.text, _ESCAPES)}</turn>\n"


def _escape(text: str, escapes: dict[str, str]) -> str:
    for plain, escaped in escapes.items():
        text = text.replace(plain, escaped)
    return text


def _digest_unsplit_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (
                {
                    "conv_id": row["conv_id"],
                    "digest": _digest_conversation(row["conv_id"], [row]),
                }
                if row["is_whole"]
                else row
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _SAMPLE_OR_DIGEST_SCHEMA)


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = groupby(rows, lambda row: (row["conv_id"], row["digest"]))
    digests = (
        digest or _digest_conversation(conv_id, samples)
        for (conv_id, digest), samples in conversations
    )
    return (
        pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)
        for digest_batch in batched(digests, 10_000)
    )


def _digest_conversation(conv_id: int | None, samples: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for sample in samples:
        formatted = sample["formatted"]
        turns = parse_turns(formatted)
        loss_segments = (
            formatted[span["text_start"] : span["text_end"]]
            for span in sample["spans"]
            if span["loss"]
        )
        loss_text = "".join(map(unescape, loss_segments))
        turns_hasher.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_hasher.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= sample["rewrites_history"]
    return {
        **totals,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
