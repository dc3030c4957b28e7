"""Streaming query lifecycle: start, await and stop. No function here leaves a query running."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from rosterflow.storage import PARQUET_OPTIONS

# For streams whose state grows with the data: keep state off-heap, checkpoint only the changelog, and
# skip the read before every write, which is needed only for the row count in the progress report.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.05
_SETTINGS_LOCK = threading.Lock()


class Schedule(Protocol):
    """Defines when a stream triggers its batches and when it terminates."""

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter: ...

    def wait(self, query: StreamingQuery) -> None: ...


@dataclass(frozen=True)
class Timed:
    """Triggers a batch every ``interval_seconds`` until ``limit_seconds`` have passed, or indefinitely if None.

    The batch in progress at the limit is allowed to finish. If it were interrupted, a backlog that takes
    longer than the limit would be retried by every run and never complete.
    """

    interval_seconds: float = 5
    limit_seconds: float | None = 300

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )

    def wait(self, query: StreamingQuery) -> None:
        query.awaitTermination(self.limit_seconds)
        _await_current_batch(query)


@dataclass(frozen=True)
class ConcurrentSchedule:
    """Triggers a batch every ``interval_seconds`` until the future ``other`` completes."""

    other: Future
    interval_seconds: float = Timed.interval_seconds

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return Timed(self.interval_seconds).trigger(writer)

    def wait(self, query: StreamingQuery) -> None:
        while query.isActive and not self.other.done():
            query.awaitTermination(_POLL_SECONDS)
        _await_current_batch(query)


@dataclass(frozen=True)
class Drain:
    """Processes all data available when the stream starts, with no time limit."""

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(availableNow=True)

    def wait(self, query: StreamingQuery) -> None:
        query.awaitTermination()


class Batch(NamedTuple):
    """Identifies a micro-batch. ``query_id`` is stored in the checkpoint, so both fields survive a restart."""

    query_id: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.query_id}-{self.number}"


BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Run:
    """Runs a stream on a schedule. A later run with the same ``checkpoint`` resumes after the last commit."""

    checkpoint: str
    schedule: Schedule = Timed()

    def batches(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass each micro-batch to ``handler``. An uncommitted batch is retried on restart."""
        query_id: Future[str] = Future()
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch_df, batch_id: handler(
                batch_df, Batch(query_id.result(), batch_id)
            )
        )
        with self._started(writer, stream.sparkSession, settings) as query:
            query_id.set_result(query.id)
            self.schedule.wait(query)

    def to_files(
        self,
        stream: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Append to a Parquet table. Readers use the sink's commit log, so they see each row exactly once."""
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .options(path=path, **PARQUET_OPTIONS)
        )
        with self._started(writer, stream.sparkSession, settings) as query:
            self.schedule.wait(query)

    @contextmanager
    def _started(
        self,
        writer: DataStreamWriter,
        spark: SparkSession,
        settings: Mapping[str, str] | None,
    ) -> Iterator[StreamingQuery]:
        # The number of state partitions is fixed when a stream first starts.
        with _session_defaults(
            spark,
            {
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
                **(settings or {}),
            },
        ):
            query = (
                self.schedule.trigger(writer)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        try:
            yield query
            if error := query.exception():
                raise error
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the batch in progress, or for the first one if the stream is still starting."""
    last_progress_ts = _get_last_progress_timestamp(query)
    while (
        query.isActive
        and _get_last_progress_timestamp(query) == last_progress_ts
        and (last_progress_ts is None or query.status["isTriggerActive"])
    ):
        query.awaitTermination(_POLL_SECONDS)


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session, so one stream inherits them at startup."""
    with _SETTINGS_LOCK:
        added_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in added_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)
