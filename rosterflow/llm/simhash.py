"""Near-duplicate detection and removal using SimHash over word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct
from pyspark.sql.window import Window

from rosterflow.llm.hamming import find_spanning_edges
from rosterflow.llm.tasks import make_batched_udf, sanitize_text
from rosterflow.operators.components import connected_components
from rosterflow.operators.joins import look_up
from rosterflow.operators.windows import find_duplicate_groups
from rosterflow.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. Text shorter than ``shingle_words`` forms
    a single shingle. Null or blank text hashes to zero.
    """
    return make_batched_udf(partial(_compute_fingerprints, shingle_words), "long")(
        sanitize_text(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Documents are linked, transitively, if their fingerprints are within Hamming distance ``max_distance``.
    The search is exact. Text is read once and never shuffled, and fingerprints are deduplicated before the search.

    Null and blank texts share fingerprint zero and are linked like any other. Each input row yields one output
    row, even if its ``doc_id`` is duplicated or null; a group with only null ids has a null ``component_id``.
    Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = _group_fingerprints(fingerprints, max_distance)
    return look_up(fingerprints, groups, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with the same id are treated as one document, keeping the row whose text sorts first. Rows with a
    null id cannot be distinguished from their duplicates, so they pass through unchanged. Documents are
    shuffled once, after map-side deduplication by id.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    fingerprints = docs_with_id.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    canonical_ids = (
        _group_fingerprints(fingerprints, max_distance)
        .selectExpr("component_id AS doc_id")
        .distinct()
    )
    # Use an inner join: Catalyst would push a semi join, and its shuffle, below the window.
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        docs_with_id.select("doc_id", struct("*").alias("row"))
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return (
        deduplicated.join(canonical_ids, "doc_id")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component_id``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    linked = distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    min_ids = find_duplicate_groups(
        linked, ["component"], member="fingerprint", rank="first_id"
    ).select("fingerprint", "least")
    return distinct.join(min_ids, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(least, first_id) AS component_id"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLES_PER_BATCH]
                for offset in range(width)
            )
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
