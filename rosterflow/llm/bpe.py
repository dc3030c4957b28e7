"""Byte-level BPE using a global shuffle of distinct words.

Encoding runs in three stages separated by two shuffles:

1. Split each block of documents into pre-tokens ("words"), record which word occurs at each position,
   and hash-partition the block's distinct words into buckets.
2. Deduplicate each bucket's words across blocks, encode each distinct word in the corpus once, and
   join the token ids back to every block that contains the word.
3. Reassemble each document's token ids from the positions recorded for its block.

Words are deduplicated within a block before the shuffle, so no word becomes a hot key. Each (block, bucket)
pair is shuffled as one compressed row, and both shuffles combined are smaller than the input text.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rosterflow.llm.arrays import (
    TOKEN_ID,
    split_balanced_ranges,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from rosterflow.llm.tasks import broadcast_model, sanitize_text
from rosterflow.session import get_shuffle_partitions

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The rank file is broadcast, so its size is capped.
MAX_RANK_FILE_BYTES = 64 * 2**20

# A shuffle record holds either a block's words for one bucket (token ids once encoded) or its word positions.
_SHUFFLE_RECORD_SCHEMA = (
    "block binary, bucket int, parts array<binary>, doc_ids array<long>"
)
_POSITIONS_BUCKET = -1

# Per-row overhead counted toward the block size, in addition to the text.
_ROW_BYTES = 256
_WORDS_PER_BATCH = 2**18
# Decoding explodes tokens in chunks of this size, because an extra row costs far more than an extra join.
_TOKENS_PER_CHUNK = 8


class Vocabulary:
    """A tiktoken-format rank file and its pre-tokenization pattern.

    The file is read on the driver and shipped with the job. Special tokens are not supported.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast.")
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        # Character classes limited to the BMP (up to U+FFFF) match several times faster and cover most texts.
        self._split_any, self._split_basic = (
            re.compile(expanded) for expanded in _expand_unicode_classes(pattern)
        )

    def words(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._split_basic if is_bmp_only else self._split_any).findall(text)

    def encode_word(self, word: bytes) -> bytes:
        return np.array(self._merger.encode_ordinary(word.decode()), TOKEN_ID).tobytes()

    def token_bytes(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from ``token`` to ``bytes``."""
        tokens = pa.array(self.ranks.values(), pa.int32())
        return spark.createDataFrame(
            pa.table(
                {"token": tokens, "bytes": pa.array(self.ranks.keys(), pa.binary())}
            )
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 32 * 2**20
) -> DataFrame:
    """Encode the full ``text`` of each row, matching tiktoken's output.

    Returns ``doc_id``, ``tokens`` (an array of token ids) and ``ids`` (the same ids packed as binary). There
    is one bucket per shuffle partition, and each task holds its bucket's distinct words in memory.

    Null or empty text produces no tokens. Each input row produces one output row, even if its ``doc_id`` is
    null or duplicated. Other columns are ignored.
    """
    buckets = get_shuffle_partitions(docs.sparkSession)
    shipped = broadcast_model(vocabulary)
    partition_id = when(
        col("bucket") == _POSITIONS_BUCKET, pmod(F.hash("block"), lit(buckets))
    ).otherwise(col("bucket"))
    return (
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        # Sort so that a retried task builds the same blocks regardless of input row order.
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_explode_blocks, shipped, buckets, block_bytes),
            _SHUFFLE_RECORD_SCHEMA,
        )
        .repartitionById(buckets, partition_id)
        .mapInArrow(partial(_encode_bucket, shipped), _SHUFFLE_RECORD_SCHEMA)
        .repartition(buckets, "block")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(_reassemble_blocks, "doc_id long, tokens array<int>, ids binary")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``tokens`` array with a binary ``decoded`` column, preserving all other columns.

    Tokens are exploded with their positions and broadcast-joined to the token lookup table to avoid a
    shuffle. A null or empty array decodes to empty bytes; a null or unknown token decodes to U+FFFD.
    """
    passthrough_df = docs.drop("tokens", "decoded")
    columns = (docs[f"`{name.replace('`', '``')}`"] for name in passthrough_df.columns)
    chunk_starts = sequence(
        lit(0), greatest(size("tokens") - 1, lit(0)), lit(_TOKENS_PER_CHUNK)
    )
    chunks_df = docs.select(
        struct(*columns).alias("row"), "tokens", explode(chunk_starts).alias("position")
    )

    lookup_df = vocabulary.token_bytes(docs.sparkSession)
    decoded_cols = []
    for offset in range(_TOKENS_PER_CHUNK):
        token_col = f"token_{offset}"
        bytes_col = f"bytes_{offset}"
        position = col("position") + offset
        join_condition = get("tokens", position) == col(token_col)
        chunks_df = chunks_df.join(
            broadcast(lookup_df.toDF(token_col, bytes_col)), join_condition, "left"
        )
        fallback = when(position < size("tokens"), lit("\ufffd".encode())).otherwise(
            lit(b"")
        )
        decoded_cols.append(coalesce(bytes_col, fallback))
    joined_df = chunks_df.select(
        expr("IF(position = 0, row, NULL) AS row"),
        "position",
        concat(*decoded_cols).alias("bytes"),
    )
    output_schema = StructType(
        passthrough_df.schema.fields + StructType.fromDDL("decoded binary").fields
    )
    return joined_df.mapInArrow(_concatenate_chunks, output_schema)


def _explode_blocks(
    shipped: Broadcast,
    buckets: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Hash the partition id and all input read so far to give each block a unique id.
    block_hasher = xxhash.xxh3_128(str(TaskContext.get().partitionId()).encode())
    doc_ids, doc_words, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            block_hasher.update(
                f"/{doc_id}/{xxhash.xxh3_64_intdigest(text.as_buffer())}".encode()
            )
            doc_ids.append(doc_id)
            doc_words.append(pa.array(shipped.value.words(text.as_py()), pa.string()))
            buffered_bytes += _ROW_BYTES + text.as_buffer().size
            if buffered_bytes >= block_bytes:
                yield from _build_block_records(
                    block_hasher.digest(), doc_ids, doc_words, buckets
                )
                doc_ids, doc_words, buffered_bytes = [], [], 0
    if doc_ids:
        yield from _build_block_records(
            block_hasher.digest(), doc_ids, doc_words, buckets
        )


def _build_block_records(
    block: bytes, doc_ids: list[int | None], doc_words: list[pa.Array], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's shuffle records. Clears ``doc_words`` (one word array per document) in place."""
    words_per_doc = list(map(len, doc_words))
    encoded = pa.chunked_array(doc_words).dictionary_encode().chunks or [
        doc_words[0].dictionary_encode()
    ]
    words, positions = encoded[-1].dictionary, np.concatenate(
        [chunk.indices for chunk in encoded]
    )
    # Release memory now: this worker stays alive alongside those of later stages and would retain its peak usage.
    del encoded, doc_words[:]
    pa.default_memory_pool().release_unused()

    words, positions = _reindex_by_frequency(words, positions)
    word_buckets = np.array(
        [xxhash.xxh3_64_intdigest(word) % buckets for word in _to_byte_strings(words)],
        np.int64,
    )
    layout = [
        _compress_ints(np.asarray(part))
        for part in (words_per_doc, positions, word_buckets)
    ]
    yield _build_shuffle_record(block, _POSITIONS_BUCKET, layout, doc_ids)

    words = words.take(np.argsort(word_buckets, kind="stable"))
    nonempty_buckets, counts = np.unique(word_buckets, return_counts=True)
    for bucket, start, count in zip(
        nonempty_buckets, lengths_to_offsets(counts), counts
    ):
        data, offsets = flatten_bytes(words[start : start + count])
        yield _build_shuffle_record(
            block,
            bucket,
            [_compress_ints(np.diff(offsets)), zstandard.compress(data.tobytes())],
        )


def _reindex_by_frequency(
    words: pa.Array, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Assign the smallest indices to the most frequent words to improve compression."""
    order = np.argsort(-np.bincount(positions), kind="stable")
    return words.take(order), np.argsort(order).astype(TOKEN_ID)[positions]


def _encode_bucket(
    shipped: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids_by_word: dict[bytes, bytes] = {}
    for row in _iter_rows(batches):
        if row["bucket"] != _POSITIONS_BUCKET:
            lengths, data = row["parts"]
            data = np.frombuffer(zstandard.decompress(data), np.uint8)
            words = _to_byte_strings(
                split_bytes(data, lengths_to_offsets(_decompress_ints(lengths)))
            )
            ids_by_word.update(
                (word, shipped.value.encode_word(word))
                for word in words
                if word not in ids_by_word
            )
            ids, offsets = flatten_bytes(
                pa.array([ids_by_word[word] for word in words], pa.binary())
            )
            row["parts"] = [
                _compress_ints(np.diff(offsets) // TOKEN_ID.itemsize),
                _compress_ints(ids.view(TOKEN_ID)),
            ]
        yield _build_shuffle_record(**row)


def _reassemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, (layout, *bucket_records) in groupby(
        _iter_rows(batches), lambda row: row["block"]
    ):
        words_per_doc, positions, word_buckets = map(_decompress_ints, layout["parts"])
        lengths, ids = (
            np.concatenate(
                [
                    np.zeros(0, TOKEN_ID),
                    *(
                        _decompress_ints(record["parts"][part])
                        for record in bucket_records
                    ),
                ]
            )
            for part in (0, 1)
        )
        if len(lengths) != len(word_buckets):
            raise RuntimeError(
                "Words of a block are missing: the input changed while it was encoded."
            )
        encoded_words = split_bytes(ids, lengths_to_offsets(lengths))
        encoded_indices = np.argsort(np.argsort(word_buckets, kind="stable"))

        doc_starts = lengths_to_offsets(words_per_doc)
        for start, stop in split_balanced_ranges(doc_starts, _WORDS_PER_BATCH):
            word_indices = encoded_indices[
                positions[doc_starts[start] : doc_starts[stop]]
            ]
            tokens = flatten_bytes(encoded_words.take(word_indices))[0].view(np.int32)
            offsets = lengths_to_offsets(lengths[word_indices])[
                doc_starts[start : stop + 1] - doc_starts[start]
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(layout["doc_ids"][start:stop], pa.int64()),
                    "tokens": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), tokens
                    ),
                    "ids": split_bytes(tokens, offsets).cast(pa.binary()),
                }
            )


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's decoded chunks, which must arrive in order and may span batches."""
    pending_row = None
    pending_parts = []
    last_position = -1
    for batch in batches:
        positions = batch["position"].to_numpy()
        if np.any(
            positions[np.diff(positions, prepend=last_position) != _TOKENS_PER_CHUNK]
        ):
            raise RuntimeError("The tokens of a row arrived out of order.")
        last_position = positions[-1]
        data, offsets = flatten_bytes(batch["bytes"])
        row_starts = np.flatnonzero(positions == 0)
        continuation, *texts = split_bytes(
            data, np.concatenate([[0], offsets[row_starts], offsets[-1:]])
        ).to_pylist()
        pending_parts.append(continuation)
        if texts:
            rows = batch["row"].take(row_starts)
            if pending_row is not None:
                rows = pa.concat_arrays([pending_row, rows])
                texts = [b"".join(pending_parts), *texts]
            yield _build_decoded_batch(rows[:-1], texts[:-1])
            pending_row, pending_parts = rows[-1:], texts[-1:]
    if pending_row is not None:
        yield _build_decoded_batch(pending_row, [b"".join(pending_parts)])


def _build_decoded_batch(rows: pa.StructArray, texts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        [*rows.flatten(), pa.array(texts, pa.binary())],
        names=[*rows.type.names, "decoded"],
    )


def _build_shuffle_record(
    block: bytes,
    bucket: int,
    parts: list[bytes],
    doc_ids: list[int | None] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [block],
            "bucket": pa.array([bucket], pa.int32()),
            "parts": [parts],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_byte_strings(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _compress_ints(values: np.ndarray) -> bytes:
    # Byte-shuffle first: grouping bytes by significance compresses much better.
    return zstandard.compress(
        values.astype(TOKEN_ID).view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(squeezed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(squeezed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(TOKEN_ID)
    )


def _expand_unicode_classes(pattern: str) -> tuple[str, str]:
    """Expand Unicode classes into code point ranges, returning full-Unicode and BMP-only patterns.

    The ranges come from tiktoken, because the Python and Java regex engines use different Unicode
    versions and would split some texts differently.
    """
    unicode_class = re.compile(r"\\[pP]\{\w+\}|\\[sS]")
    ranges_by_class = {
        name: _get_code_point_ranges(name)
        for name in set(unicode_class.findall(pattern))
    }

    def expand_pattern(max_code_point: int) -> str:
        expansions = {
            name: "".join(
                f"\\U{low:08x}-\\U{min(high, max_code_point):08x}"
                for low, high in ranges
                if low <= max_code_point
            )
            for name, ranges in ranges_by_class.items()
        }

        def expand_match(match: re.Match) -> str:
            expanded = unicode_class.sub(
                lambda class_match: expansions[class_match[0]], match[0]
            )
            return (
                expanded
                if match[0].startswith("[") or expanded == match[0]
                else f"[{expanded}]"
            )

        return re.sub(
            rf"\[(?:\\.|[^]])*]|{unicode_class.pattern}|\\.", expand_match, pattern
        )

    return expand_pattern(0x10FFFF), expand_pattern(0xFFFF)


def _get_code_point_ranges(unicode_class: str) -> list[tuple[int, int]]:
    all_characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=unicode_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(matcher.encode_ordinary(all_characters)).decode().encode("utf-32-le"),
        "<u4",
    )
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ]
