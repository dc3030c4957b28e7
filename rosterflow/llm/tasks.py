"""Helpers for passing text and models to Python UDFs on executors."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from rosterflow.llm.arrays import slice_by_bytes

BATCH_BYTES = 4 * 2**20
MAX_MODEL_BYTES = 512 * 2**20


def sanitize_text(column: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model and its code, up to ``MAX_MODEL_BYTES``. Python workers cache it across tasks."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled)} bytes is too large to send to every task."
        )
    return SparkSession.active().sparkContext.broadcast(_PickledPayload(pickled))


def make_batched_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to evenly sized batches of bounded byte size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            function, slice_by_bytes(iter_with_memory_release(batches), batch_bytes)
        )

    return arrow_udf(process_batches, return_type)


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield batches unchanged, releasing unused memory to the OS after each one.

    Workers are reused across tasks and would otherwise retain the combined peak memory of Arrow and NumPy.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


class _PickledPayload:
    """Unpickles to the wrapped object. Spark's default broadcast pickling would require this library on executors."""

    def __init__(self, pickled: bytes) -> None:
        self.pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
