"""Append-only Parquet tables that use batch labels to make writes idempotent.

Each batch is written under a hidden name and then renamed, so readers never see a partial batch. Like
a streaming checkpoint, this requires a file system with atomic renames and a single writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.rows import conform_to_schema, latest_per_key
from rosterflow.sources.tables import stream_parquet
from rosterflow.storage import (
    exists,
    make_folder,
    list_names_descending,
    save_unless_empty,
)

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 32

_BATCH_NUMBER_DIGITS = 10
_SNAPSHOT_MARKER = ".snapshot-"  # <last batch number>.snapshot-<batch count> sorts after that last batch.


class BatchTable:
    """An append-only table with one folder per batch, named ``<number>-<label>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        """Append a batch and return whether it was written.

        Empty batches are skipped. If a batch with this label already exists, ``df`` is not evaluated.
        """
        if label and self._folder_of(label):
            return False
        return save_unless_empty(
            df,
            self.path,
            f"{self.next_number():0{_BATCH_NUMBER_DIGITS}d}-{label or uuid.uuid4().hex}",
        )

    def next_number(self) -> int:
        """Return the next batch number, which increases monotonically."""
        latest_folder = next(self._newest_first(), None)
        return _parse_batch_number(latest_folder) + 1 if latest_folder else 0

    def has_batches(self) -> bool:
        return self.next_number() > 0

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self._scan([])
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_batch(self, label: str) -> DataFrame:
        folder = self._folder_of(label)
        return self._scan([folder] if folder else [])

    def stream(self, **options: object) -> DataFrame:
        if not exists(self.spark, self.path):
            log.warning("%s does not exist yet and starts empty", self.path)
            make_folder(self.spark, self.path)
        return stream_parquet(
            self.spark, self.path, self.schema, recursiveFileLookup=True, **options
        )

    def _newest_first(self, suffix_glob: str = "*") -> Iterator[str]:
        return list_names_descending(
            self.spark, self.path, "[0-9]" * _BATCH_NUMBER_DIGITS + suffix_glob
        )

    def _folder_of(self, label: str) -> str | None:
        return next(self._newest_first(f"-{label}"), None)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0), self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


class KeyedTable(BatchTable):
    """A merge-on-read table where the current row for each key is the latest one by ``order``.

    Upserts only append, so their cost depends on the batch size rather than the table size. Keys must
    be unique within each batch. If ``compact_after`` is set, uncompacted batches are merged into a
    snapshot whenever their count exceeds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        compact_after: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.order = list(order)
        self.compact_after = compact_after

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        written = super().write(df, label)
        if self.compact_after:
            self._merge_newest()
        return written

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current row for each key.

        ``before`` excludes the batch with that label and all later ones, so a retried micro-batch sees
        the same state as its first attempt.
        """
        folders = self.live_folders(before)
        return self._merge(self._scan(folders), folders)

    def look_up(
        self, keys: DataFrame, columns: Sequence[str] = (), before: str | None = None
    ) -> DataFrame:
        """Return the key, order and requested ``columns`` of the current rows for ``keys``.

        ``keys`` may contain duplicates. The table is filtered before versions are merged, so looking up
        a small set of keys avoids shuffling it.
        """
        folders = self.live_folders(before)
        versions = self._scan(folders).select(*self.key, *self.order, *columns)
        return self._merge(
            versions.join(keys.select(*self.key).distinct(), self.key, "left_semi"),
            folders,
        )

    def compact(self) -> list[str]:
        """Write a snapshot of the current rows and return the superseded folders, which reads now skip."""
        self._add_snapshot(self.live_folders())
        active_folders = self.live_folders()
        return sorted(
            f"{self.path}/{name}"
            for name in self._newest_first()
            if name not in active_folders
        )

    def live_folders(self, before: str | None = None) -> list[str]:
        """List the batches since the last snapshot and the snapshots covering the rest, newest first."""
        cutoff_folder = before and self._folder_of(before)
        active_folders = []
        for name in self._newest_first():
            if not cutoff_folder or name < cutoff_folder:
                active_folders.append(name)
                if _count_batches(name) > 1:
                    break
        while (
            active_folders
            and (
                previous_number := _parse_batch_number(active_folders[-1])
                - _count_batches(active_folders[-1])
            )
            >= 0
        ):
            folder = next(
                list_names_descending(
                    self.spark,
                    self.path,
                    f"{previous_number:0{_BATCH_NUMBER_DIGITS}d}*",
                ),
                None,
            )
            if folder is None:
                raise FileNotFoundError(
                    f"{self.path} has lost its batch {previous_number}."
                )
            active_folders.append(folder)
        return active_folders

    def _merge_newest(self) -> None:
        """Compact the newest batches once their count exceeds ``compact_after``.

        To limit write amplification, an older snapshot is included only if it covers no more batches
        than those already selected.
        """
        active_folders = self.live_folders()
        to_compact = [name for name in active_folders if _count_batches(name) == 1]
        if len(to_compact) > self.compact_after:
            for snapshot in active_folders[len(to_compact) :]:
                if _count_batches(snapshot) > sum(map(_count_batches, to_compact)):
                    break
                to_compact.append(snapshot)
            self._add_snapshot(to_compact)

    def _add_snapshot(self, folders: Sequence[str]) -> None:
        if len(folders) > 1:
            name = f"{_parse_batch_number(folders[0]):0{_BATCH_NUMBER_DIGITS}d}{_SNAPSHOT_MARKER}{sum(map(_count_batches, folders)):0{_BATCH_NUMBER_DIGITS}d}"
            save_unless_empty(
                self._merge(self._scan(folders), folders), self.path, name
            )

    def _merge(self, versions: DataFrame, folders: Sequence[str]) -> DataFrame:
        return (
            latest_per_key(versions, self.key, self.order)
            if len(folders) > 1
            else versions
        )


def _parse_batch_number(folder: str) -> int:
    return int(folder[:_BATCH_NUMBER_DIGITS])


def _count_batches(folder: str) -> int:
    """Return the number of batches a folder covers."""
    return (
        int(folder[-_BATCH_NUMBER_DIGITS:])
        if folder.startswith(_SNAPSHOT_MARKER, _BATCH_NUMBER_DIGITS)
        else 1
    )
