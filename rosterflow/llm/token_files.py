"""Binary token files: ids bit-packed to the vocabulary's minimum width, in independently readable blocks.

A folder contains shards sorted by ascending ``doc_id`` and a ``manifest.json``, which lists them and is
written last. All integers are little-endian. A shard is laid out as follows:

    blocks          ``block_tokens`` packed ids each (the last may have fewer); byte-aligned
    block offsets   int64 per block, plus the end offset of the last block
    doc ids         int64 per document
    doc starts      int64 per document, its token offset in the shard, plus the shard's total token count
    trailer         int64 each: bits, block_tokens, blocks, documents; then the 8 magic bytes ``RFTOKEN1``

Tasks open the files through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import json
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.llm.arrays import (
    TOKEN_ID,
    split_balanced_ranges,
    split_bytes,
    lengths_to_offsets,
)
from rosterflow.llm.bit_packing import required_bit_width, pack_bits, unpack_bits
from rosterflow.llm.tasks import make_batched_udf, broadcast_model
from rosterflow.operators.key_ranges import range_partition_id, compute_range_boundaries
from rosterflow.session import get_shuffle_partitions
from rosterflow.storage import exists, make_folder, qualify_path, write_text

_MAGIC = b"RFTOKEN1"
_TRAILER_FORMAT = "<4q8s"
_MANIFEST = "manifest.json"
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_size: int,
    shards: int | None = None,
    block_tokens: int = 2**16,
) -> "TokenFiles":
    """Write the ``ids`` of ``docs`` to a new ``folder`` in ascending order of ``doc_id``.

    ``shards`` defaults to the session's shuffle partition count. Token ids are packed before their only
    shuffle. Each shard is streamed to a unique staging file and then renamed, so task retries are safe.

    Null ``ids`` are written as an empty document. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    Rows with the same ``doc_id`` are all written, ordered by their packed bytes. Empty input produces a folder
    with no shards. Other columns are ignored. An out-of-vocabulary id fails the job.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    bits = required_bit_width(vocabulary_size)
    folder = qualify_path(spark, folder)
    docs = docs.select(col("doc_id").cast("long"), "ids").filter("doc_id IS NOT NULL")
    boundaries = compute_range_boundaries(
        docs, "doc_id", shards or get_shuffle_partitions(spark)
    )
    pack_udf = make_batched_udf(
        partial(_pack_documents, vocabulary_size), "tokens long, packed binary"
    )

    make_folder(spark, folder)
    shard_metadata = (
        docs.select(
            range_partition_id(col("doc_id"), boundaries).alias("shard"),
            "doc_id",
            pack_udf("ids").alias("document"),
        )
        .select("shard", "doc_id", "document.*")
        .repartitionById(max(1, len(boundaries)), "shard")
        .sortWithinPartitions("doc_id", "packed", "tokens")
        .mapInArrow(
            partial(_write_shard, folder, bits, block_tokens),
            "file string, first_doc_id long, tokens long",
        )
    )
    entries = sorted(
        (row.asDict() for row in shard_metadata.collect()),
        key=lambda shard: shard["first_doc_id"],
    )
    write_text(
        spark,
        folder,
        _MANIFEST,
        json.dumps({"vocabulary_size": vocabulary_size, "shards": entries}, indent=1),
    )
    return TokenFiles(folder)


class TokenFiles:
    """Reader for a folder of token shards. Only :meth:`read` needs Spark, so a training data loader can use the rest."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        fs, path = _resolve_filesystem(folder)
        with fs.open_input_stream(f"{path}/{_MANIFEST}") as stream:
            self._shards = json.loads(stream.read())["shards"]
        self._starts = lengths_to_offsets([shard["tokens"] for shard in self._shards])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at global offsets ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"The files hold {len(self)} ids, not those from {start} to {stop}."
            )
        chunks = [np.zeros(0, TOKEN_ID)]
        while start < stop:
            shard_idx = bisect_right(self._starts, start) - 1
            shard_start = self._starts[shard_idx]
            chunk_stop = min(stop, self._starts[shard_idx + 1])
            with self._open(shard_idx) as shard:
                chunks.append(
                    shard.tokens(start - shard_start, chunk_stop - shard_start)
                )
            start = chunk_stop
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, using the first match if ``doc_id`` is duplicated."""
        shard_idx = (
            bisect_right(self._shards, doc_id, key=lambda shard: shard["first_doc_id"])
            - 1
        )
        if shard_idx >= 0:
            with self._open(shard_idx) as shard:
                doc_idx = np.searchsorted(shard.doc_ids, doc_id)
                if doc_id in shard.doc_ids[doc_idx : doc_idx + 1]:
                    return shard.tokens(*shard.doc_starts[doc_idx : doc_idx + 2])
        raise KeyError(doc_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents as a DataFrame of ``doc_id``, ``start`` (global token offset) and ``ids``."""
        broadcast_reader = broadcast_model(self)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_idx in batch["id"].to_pylist():
                    yield from broadcast_reader.value._documents(shard_idx)

        shard_indices = spark.range(
            0, len(self._shards), numPartitions=max(1, len(self._shards))
        )
        return shard_indices.mapInArrow(
            read_shards, "doc_id long, start long, ids binary"
        )

    def _documents(self, shard_idx: int) -> Iterator[pa.RecordBatch]:
        with self._open(shard_idx) as shard:
            for first, stop in split_balanced_ranges(
                shard.doc_starts, _TOKENS_PER_READ
            ):
                starts = shard.doc_starts[first : stop + 1]
                ids = split_bytes(
                    shard.tokens(starts[0], starts[-1]), starts - starts[0]
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[first:stop],
                        "start": self._starts[shard_idx] + starts[:-1],
                        "ids": ids,
                    }
                )

    @contextmanager
    def _open(self, shard_idx: int) -> Iterator["_Shard"]:
        fs, path = _resolve_filesystem(self.folder)
        with fs.open_input_file(f"{path}/{self._shards[shard_idx]['file']}") as file:
            yield _Shard(file)


class _Shard:
    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = max(0, file.size() - struct.calcsize(_TRAILER_FORMAT))
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), trailer_offset)
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        self._bits, self._block_tokens, num_blocks, self._count, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._doc_starts_at = trailer_offset - 8 * (self._count + 1)
        self._doc_ids_at = self._doc_starts_at - 8 * self._count
        self._block_offsets_at = self._doc_ids_at - 8 * (num_blocks + 1)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        return self._integers(self._doc_ids_at, self._count)

    @cached_property
    def doc_starts(self) -> np.ndarray:
        return self._integers(self._doc_starts_at, self._count + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        block_size = self._block_tokens
        blocks = range(start // block_size, -(-stop // block_size))
        offsets = self._integers(
            self._block_offsets_at + 8 * blocks.start, len(blocks) + 1
        )
        packed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        chunks = [
            unpack_bits(
                packed[begin:end],
                self._bits,
                min(block_size, stop - block * block_size),
            )
            for block, begin, end in zip(
                blocks, offsets - offsets[0], offsets[1:] - offsets[0]
            )
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID), *chunks])[
            start - blocks.start * block_size :
        ]

    def _integers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, offset), "<i8")


def _pack_documents(vocabulary_size: int, values: pa.Array) -> pa.Array:
    documents = [np.frombuffer(value or b"", TOKEN_ID) for value in values.to_pylist()]
    if any(ids.max(initial=0) >= vocabulary_size for ids in documents):
        raise ValueError(
            f"A document has an id outside the vocabulary of {vocabulary_size}."
        )
    packed = pa.array(
        [pack_bits(ids, required_bit_width(vocabulary_size)) for ids in documents],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(len, documents), pa.int64()), packed], ["tokens", "packed"]
    )


def _write_shard(
    folder: str, bits: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = _resolve_filesystem(folder)
    filename = f"shard-{first_batch['shard'][0].as_py():06d}.bin"
    staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
    doc_ids = []
    lengths = []
    block_offsets = [0]
    buffer = np.zeros(0, TOKEN_ID)

    with fs.open_output_stream(staging_path) as stream:

        def write_blocks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), block_tokens):
                stream.write(pack_bits(ids[start : start + block_tokens], bits))
                block_offsets.append(stream.tell())

        for batch in chain([first_batch], batches):
            doc_ids.append(np.array(batch["doc_id"]))
            lengths.append(np.array(batch["tokens"]))
            for start, stop in split_balanced_ranges(
                lengths_to_offsets(lengths[-1]), _TOKENS_PER_READ
            ):
                documents = zip(
                    batch["packed"][start:stop].to_pylist(), lengths[-1][start:stop]
                )
                buffer = np.concatenate(
                    [
                        buffer,
                        *(
                            unpack_bits(packed, bits, count)
                            for packed, count in documents
                        ),
                    ]
                )
                full_blocks, buffer = np.split(
                    buffer, [len(buffer) - len(buffer) % block_tokens]
                )
                write_blocks(full_blocks)
        write_blocks(buffer)

        doc_ids, doc_starts = np.concatenate(doc_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        stream.write(
            np.concatenate([block_offsets, doc_ids, doc_starts]).astype("<i8").tobytes()
        )
        stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                bits,
                block_tokens,
                len(block_offsets) - 1,
                len(doc_ids),
                _MAGIC,
            )
        )
    fs.move(staging_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"file": [filename], "first_doc_id": doc_ids[:1], "tokens": doc_starts[-1:]}
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, separator, rest = folder.partition(":/")
    if not separator:
        return pyarrow.fs.LocalFileSystem(), folder
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )
