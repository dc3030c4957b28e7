"""Exact similarity self-join for strings within an edit distance of two.

Candidate pairs come from the segment filter of Li, Deng, Wang and Feng, "Pass-Join" (2011): if the
shorter string is split into three segments, two edits must leave one segment intact, at a nearby
position in the other string. Strings are compared only when they share such a segment's bucket,
which avoids comparing all pairs within a block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rosterflow.operators.rows import evaluate_once
from rosterflow.operators.windows import find_duplicate_groups
from rosterflow.session import get_shuffle_partitions
from rosterflow.storage import materialize

MAX_EDITS = 2
BUCKET_SKEW_THRESHOLD = 64
TILE_ROWS = 512

_NUM_SEGMENTS = MAX_EDITS + 1
_MAX_SPLITS = 6
_LONG_TEXT_THRESHOLD = 100


def find_similar_pairs(
    df: DataFrame,
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(left_id, right_id, distance)`` for all pairs in a ``block`` whose ``text`` is within two edits.

    ``df`` must have a unique ``id``. Most rows are in single-row blocks and are filtered out first.
    Texts are deduplicated before matching. The ids of each distinct text are hashed into tiles of about
    ``tile_rows`` rows, so the many output pairs of a frequent text are spread across tasks.
    """
    df = materialize(
        find_duplicate_groups(df, ["block"], member="id", rank="id").select(
            "id", "block", "text"
        )
    )
    distinct_texts = materialize(
        df.groupBy("block", "text").agg(
            expr(f"CAST(ceil(count(*) / {tile_rows}) AS int) AS tiles")
        )
    )
    exact_matches = distinct_texts.selectExpr(
        "*", "text AS other_text", "tiles AS other_tiles", "0 AS distance"
    )
    tile_pairs = (
        exact_matches.unionByName(_find_similar_texts(distinct_texts, skew_threshold))
        .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
        .withColumn("other_tile", expr("explode(sequence(0, other_tiles - 1))"))
    )
    tiled_ids = df.join(distinct_texts, ["block", "text"]).selectExpr(
        "block", "text", "CAST(pmod(xxhash64(id), tiles) AS int) AS tile", "id"
    )
    # An explicit count stops AQE from coalescing these partitions, which are small but fan out heavily in the join.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    other_join_keys = ["block", "other_text", "other_tile"]
    return (
        tile_pairs.join(tiled_ids, ["block", "text", "tile"])
        .repartition(num_partitions, *other_join_keys)
        .join(tiled_ids.toDF(*other_join_keys, "other_id"), other_join_keys)
        .filter("distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS left_id",
            "greatest(id, other_id) AS right_id",
            "distance",
        )
    )


def _find_similar_texts(distinct_texts: DataFrame, skew_threshold: int) -> DataFrame:
    entries = _build_bucket_entries(distinct_texts, skew_threshold)
    indexed = entries.filter("NOT probe").select("bucket", "block", "text", "tiles")
    probes = entries.filter("probe").selectExpr(
        "bucket", "block", "text AS other_text", "tiles AS other_tiles"
    )
    distance = when(
        length("text") <= _LONG_TEXT_THRESHOLD,
        levenshtein("text", "other_text", MAX_EDITS),
    )
    return (
        indexed.join(probes, ["bucket", "block"])
        .filter("struct(length(text), text) < struct(length(other_text), other_text)")
        .withColumn("distance", distance)
        .filter("distance IS DISTINCT FROM -1")
        .drop("bucket")
        .distinct()
        .transform(_fill_long_text_distances)
        .filter("distance > 0")
    )


def _fill_long_text_distances(pairs: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` where it is null, avoiding the quadratic cost of ``levenshtein``.

    The common prefix and suffix are found by binary search and stripped. Long remainders then differ at
    both ends, so they are within two edits only if one edit at each end makes them equal.
    """
    common_prefix_length = expr(
        """aggregate(transform(sequence(30, 0), bit -> 1 << bit), 0, (known, step) -> IF(
            known + step <= length(rest.a) AND left(rest.a, known + step) = left(rest.b, known + step),
            known + step, known))"""
    )
    reversed_remainders = expr(
        "struct(reverse(substr(rest.a, cut + 1)) AS a, reverse(substr(rest.b, cut + 1)) AS b)"
    )
    df = pairs.withColumn(
        "rest", expr("IF(distance IS NULL, struct(text AS a, other_text AS b), NULL)")
    )
    for _ in range(2):
        df = evaluate_once(df, "cut", when(isnull("distance"), common_prefix_length))
        df = evaluate_once(df, "rest", reversed_remainders)

    edits = "array((1 AS a, 1 AS b), (1 AS a, 0 AS b), (0 AS a, 1 AS b))"  # Characters consumed by each edit type.
    distance_sql = f"""CASE
        WHEN length(rest.a) <= {_LONG_TEXT_THRESHOLD} THEN levenshtein(rest.a, rest.b, {MAX_EDITS})
        WHEN exists({edits}, head -> exists({edits}, tail ->
            substr(rest.a, 1 + head.a, length(rest.a) - head.a - tail.a)
            = substr(rest.b, 1 + head.b, length(rest.b) - head.b - tail.b))) THEN 2 END"""
    return evaluate_once(
        df, "distance", expr(f"coalesce(distance, {distance_sql})")
    ).drop("rest", "cut")


def _build_bucket_entries(distinct_texts: DataFrame, skew_threshold: int) -> DataFrame:
    """Build index entries for each text's segments, and probe entries for texts up to two characters shorter.

    Many texts can share a segment, such as a first name. Two similar texts are still within two edits
    once the shared segment is removed, so skewed buckets are split recursively by the same rule.
    Buckets that are still skewed after the last split are salted and compared exhaustively.
    """
    entry_types = [
        "(false, 0)",
        *(f"(true, {length_diff})" for length_diff in range(_NUM_SEGMENTS)),
    ]
    pending = distinct_texts.selectExpr(
        "*", f"inline(array({', '.join(entry_types)})) AS (probe, extra)"
    ).selectExpr("*", "text AS rest", "xxhash64(block, length(text) - extra) AS bucket")
    completed = pending.limit(0)
    for _ in range(_MAX_SPLITS):
        pending = materialize(_split_buckets(pending))
        skewed_buckets = materialize(
            pending.filter(f"NOT probe AND length(rest) >= {_NUM_SEGMENTS}")
            .groupBy("bucket")
            .count()
            .filter(col("count") > skew_threshold)
        )
        if skewed_buckets.isEmpty():
            return completed.unionByName(pending)
        completed = completed.unionByName(
            pending.join(skewed_buckets, "bucket", "left_anti")
        )
        pending = pending.join(skewed_buckets, "bucket", "left_semi").distinct()
    return completed.unionByName(
        _slice_buckets(pending, skewed_buckets, skew_threshold)
    )


def _slice_buckets(
    entries: DataFrame, bucket_sizes: DataFrame, target_size: int
) -> DataFrame:
    """Salt each bucket into slices of about ``target_size`` indexed texts, replicating probes to every slice."""
    num_slices = ceil(col("count") / max(target_size, 1))
    all_slices = sequence(lit(0), num_slices - 1)
    hashed_slice = array(pmod(xxhash64("text"), num_slices))
    return (
        entries.join(bucket_sizes, "bucket")
        .withColumn(
            "slice", explode(when(col("probe"), all_slices).otherwise(hashed_slice))
        )
        .withColumn("bucket", xxhash64("bucket", "slice"))
        .drop("count", "slice")
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per segment of ``rest``, and remove that segment from ``rest``.

    A probe is ``extra`` characters longer than the texts it matches. Some intact segment ``k`` has at
    most ``k`` edits before it and ``2 - k`` after it, which bounds its shift.
    """
    segment_shifts = [
        f"({k}, {shift})" for k in range(_NUM_SEGMENTS) for shift in range(-k, k + 1)
    ]
    return (
        entries.selectExpr(
            "*", f"inline(array({', '.join(segment_shifts)})) AS (k, shift)"
        )
        .filter(f"IF(probe, abs(extra - shift) <= {MAX_EDITS} - k, shift = 0)")
        .selectExpr(
            "*",
            f"shift + k * (length(rest) - extra) div {_NUM_SEGMENTS} AS start",
            f"shift + (k + 1) * (length(rest) - extra) div {_NUM_SEGMENTS} AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .withColumns(
            {
                "bucket": expr(
                    "xxhash64(bucket, k, substr(rest, start + 1, stop - start))"
                ),
                "rest": expr("substr(rest, 1, start) || substr(rest, stop + 1)"),
            }
        )
        .drop("k", "shift", "start", "stop")
    )
