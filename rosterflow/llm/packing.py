"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared
lengths of its chunks. The selection rules follow Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for
vector bin packing" (2011).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterflow.llm.arrays import TOKEN_ID
from rosterflow.llm.tasks import iter_with_memory_release
from rosterflow.session import get_shuffle_partitions


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic used to assign chunks to sequences.

    ``max_documents`` and ``max_attention`` default to the maximum that ``max_tokens`` allows, which gives the
    fewest sequences. Lower values balance the cost of training steps. ``rule`` is ``residual_norm``, which
    minimizes the weighted norm of the remaining capacity, or ``dot_product``, which maximizes the weighted
    dot product of the chunk's demand and the remaining capacity. ``weights`` apply to tokens, documents and
    attention, each normalized by its capacity.
    """

    max_tokens: int = 2048
    max_documents: int | None = None
    max_attention: int | None = None
    rule: str = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(
                f"The rule is residual_norm or dot_product, not {self.rule}."
            )
        if min(self.capacity) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def capacity(self) -> tuple[int, int, int]:
        max_docs = self.max_tokens if self.max_documents is None else self.max_documents
        return (
            self.max_tokens,
            max_docs,
            self.max_tokens**2 if self.max_attention is None else self.max_attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    payload: Mapping[str, Column] | None = None,
    docs_per_group: int = 16_384,
) -> DataFrame:
    """Split each document's ``ids`` into chunks and assign each chunk a sequence and an offset.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, the payload, ``sequence_id`` and ``offset``. The payload defaults to the chunk's ``ids``.
    If given, the ``payload`` expressions over those ids replace them and are evaluated before the only shuffle.

    A document is split only if it does not fit an empty sequence; all chunks but the first are full length.
    Chunks are hash-partitioned into groups, one per ``docs_per_group`` documents, so every group has the same
    length distribution. Each task streams its groups one at a time, longest chunk first, and keeps only the
    remaining capacity of the current group's open sequences in memory. The session's shuffle partition count
    caps the number of tasks and does not affect the result.

    Documents with null or empty ids produce no chunks. A null ``doc_id`` is passed through, and duplicate
    rows are packed separately. Ties go to the oldest sequence. Other columns are ignored.
    """
    num_groups = max(1, math.ceil(docs.count() / docs_per_group))
    payload_cols = (
        [column.alias(name) for name, column in payload.items()]
        if payload is not None
        else ["ids"]
    )
    chunks = _split_documents(docs, packing.longest_piece).select(
        "doc_id", "piece", "start", "length", *payload_cols
    )
    output_schema = StructType(
        chunks.schema.fields
        + StructType.fromDDL("sequence_id long, offset long").fields
    )
    return (
        chunks.withColumn(
            "group",
            pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups)).cast("int"),
        )
        .repartitionById(
            min(num_groups, get_shuffle_partitions(docs.sparkSession)), "group"
        )
        .sortWithinPartitions("group", desc("length"), *chunks.columns)
        .mapInArrow(partial(_pack_groups, packing), output_schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_documents(docs: DataFrame, max_length: int) -> DataFrame:
    token_bytes = TOKEN_ID.itemsize
    num_tokens = expr(f"length(ids) DIV {token_bytes}")
    ends = sequence(
        (num_tokens - 1) % max_length + 1, num_tokens, lit(max_length).cast("long")
    )
    start = greatest(col("end") - max_length, lit(0))
    return (
        docs.select(
            "doc_id",
            "ids",
            posexplode(when(num_tokens > 0, ends)).alias("piece", "end"),
        )
        .withColumns({"start": start, "length": col("end") - start})
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {token_bytes} + 1), int(length * {token_bytes}))"
            ),
        )
    )


def _pack_groups(
    packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group = None
    for batch in iter_with_memory_release(batches):
        assignments = []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                bins = _OpenSequences(packing)
            assignments.append(bins.place(length))
        local_ids, offsets = np.array(assignments, np.int64).T
        sequence_ids = batch["group"].to_numpy().astype(np.int64) << 32 | local_ids
        chunks = batch.drop_columns(["group"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield chunks.append_column("offset", pa.array(offsets))


class _OpenSequences:
    """Tracks the sequences of one group that have remaining capacity, oldest first."""

    def __init__(self, packing: PackingConfig) -> None:
        self._capacity = np.array(packing.capacity, float)
        self._weights = np.array(packing.weights) / self._capacity**2
        self._by_norm = packing.rule == "residual_norm"
        self._room = np.zeros((3, 0))
        self._numbers = np.zeros(0, np.int64)
        self._open = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence or a new one. Return the group-local sequence id and offset."""
        demand = np.array([length, 1, length * length], float)
        feasible = np.flatnonzero(self._room[0, : self._open] >= length)
        feasible = feasible[
            (self._room[1, feasible] >= 1) & (self._room[2, feasible] >= demand[2])
        ]
        best = (
            feasible[np.argmin(self._misfit(self._room[:, feasible], demand))]
            if len(feasible)
            else self._open_one()
        )
        offset = self._capacity[0] - self._room[0, best]
        self._room[:, best] -= demand
        return self._numbers[best], int(offset)

    def _misfit(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        terms = (
            (remaining - demand[:, None]) ** 2
            if self._by_norm
            else -remaining * demand[:, None]
        )
        return (
            self._weights[0] * terms[0]
            + self._weights[1] * terms[1]
            + self._weights[2] * terms[2]
        )

    def _open_one(self) -> int:
        if self._open == len(self._numbers):
            has_capacity = self._room.min(axis=0) >= 1
            self._open = int(has_capacity.sum())
            extra_slots = 64 + self._open // 8
            self._room = np.pad(
                self._room[:, has_capacity], ((0, 0), (0, extra_slots))
            ).copy(order="C")
            self._numbers = np.pad(self._numbers[has_capacity], (0, extra_slots))
        self._room[:, self._open], self._numbers[self._open] = (
            self._capacity,
            self._opened,
        )
        self._open, self._opened = self._open + 1, self._opened + 1
        return self._open - 1
