"""Exact top-k inner-product search, using branch and bound over one ball tree per shard.

The upper bound is from Ram and Gray, "Maximum inner-product search using cone trees" (2012): no vector in a
ball scores more than the query's inner product with the centre plus the query's norm times the radius.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType
from pyspark.sql.window import Window

from rosterflow.storage import materialize

# Each round multiplies the cumulative number of searched shards by this factor.
_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_TRAVERSAL = 4096


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    tile_rows: int = 65_536,
    leaf_rows: int = 256,
) -> DataFrame:
    """Find the top ``k`` items by inner product for each query. Both inputs need ``vec_id`` and ``vector``.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.
    Scores are exact longs if both inputs have integer vectors, and the job fails if a score could overflow.

    Items are hash-partitioned into shards and queries into blocks of up to about ``tile_rows`` rows, and
    each task searches one shard for one block. Shards are searched in rounds of increasing size. Each
    query's kth score from earlier rounds is used as a threshold, which prunes the tree and ensures that
    only candidates that improve the top k are shuffled.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. The result is
    empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "long" if is_integral else "double"
    queries, items = (
        materialize(_select_valid_vectors(df, element_type)) for df in (queries, items)
    )
    num_shards = max(math.ceil(items.count() / tile_rows), _ROUND_GROWTH_FACTOR)
    num_blocks = max(math.ceil(queries.count() / tile_rows), 1)
    search = partial(_search_tile, k, exclude_own_id, leaf_rows)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    hit_schema = f"query_id long, vec_id long, score {element_type}"
    top_hits = items.sparkSession.createDataFrame([], f"{hit_schema}, rank int").limit(
        0
    )
    shard_ids = range(1)
    while shard_ids:
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        round_queries = queries.join(thresholds, "vec_id", "left").withColumns(
            {"shard": _explode_range(shard_ids), "block": _hash_bucket(num_blocks)}
        )
        round_items = items.withColumn("shard", _hash_bucket(num_shards)).filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        candidates = (
            round_queries.groupBy("shard", "block")
            .cogroup(
                round_items.withColumn(
                    "block", _explode_range(range(num_blocks))
                ).groupBy("shard", "block")
            )
            .applyInArrow(lambda asked, held: search(asked, held), hit_schema)
        )
        ranked = candidates.union(top_hits.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_hits = materialize(ranked.filter(col("rank") <= k))
        shard_ids = range(
            shard_ids.stop, min(num_shards, shard_ids.stop * _ROUND_GROWTH_FACTOR)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def is_finite(vector: Column | str) -> Column:
    """Check whether a vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.select("vec_id", "vector").filter(
        isnotnull("vec_id") & is_finite("vector")
    )
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _search_tile(
    k: int, exclude_own_id: bool, leaf_rows: int, asked: pa.Table, held: pa.Table
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": asked["vec_id"][:0],
                "vec_id": held["vec_id"][:0],
                "score": asked["floor"][:0],
            }
        )
    ]
    if not len(asked) or not len(held):
        return results[0]
    dim = max(
        np.max(table["vector"].combine_chunks().value_lengths().to_numpy())
        for table in (asked, held)
    )
    (asked, queries), (held, items) = _deduplicate_vectors(
        asked, dim
    ), _deduplicate_vectors(held, dim)
    query_ids = asked["vec_id"].to_numpy()
    item_ids = held["vec_id"].to_numpy()
    thresholds = asked["floor"].fill_null(_min_value_for_dtype(queries)).to_numpy()
    self_rows = np.where(
        np.isin(query_ids, item_ids) & exclude_own_id,
        np.searchsorted(item_ids, query_ids),
        -1,
    )

    tree = _Ball.around(items, np.arange(len(items)), leaf_rows)
    for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
        batch = slice(start, start + _QUERIES_PER_TRAVERSAL)
        search = _BatchTreeSearch(
            items, queries[batch], self_rows[batch], thresholds[batch], k
        )
        search.visit(tree, np.arange(len(search.scores)))
        is_hit = search.rows < len(items)
        hits = [
            query_ids[batch][np.nonzero(is_hit)[0]],
            item_ids[search.rows[is_hit]],
            search.scores[is_hit],
        ]
        results.append(pa.table(hits, schema=results[0].schema))
    return pa.concat_tables(results)


def _deduplicate_vectors(table: pa.Table, dim: int) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate and sort rows by id, and return them along with their vectors as a zero-padded matrix."""
    vectors = table["vector"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(table), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort([*matrix.T[::-1], ids])
    )
    unique_rows = order[np.unique(ids[order], return_index=True)[1]]
    return table.drop_columns(["vector"]).take(unique_rows), matrix[unique_rows]


def _min_value_for_dtype(values: np.ndarray) -> float:
    return np.iinfo(np.int64).min if values.dtype.kind == "i" else -np.inf


@dataclass
class _Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["_Ball", ...]

    @classmethod
    def around(cls, items: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "_Ball":
        """Build a ball tree by recursively splitting the rows along the axis between two distant pivots.

        Splitting at the median keeps the tree balanced even with duplicate vectors.
        """
        points = items[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        # Pad the radius so that rounding error never pushes an upper bound below a true score.
        radius = distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= leaf_rows:
            return cls(centre, radius, rows, ())
        left_pivot = points[np.argmax(distances)]
        right_pivot = points[np.argmax(np.linalg.norm(points - left_pivot, axis=1))]
        splits = np.array_split(
            rows[np.argsort(points @ (right_pivot - left_pivot), kind="stable")], 2
        )
        return cls(
            centre,
            radius,
            rows,
            tuple(cls.around(items, child_rows, leaf_rows) for child_rows in splits),
        )


class _BatchTreeSearch:
    """Tracks the running top-k ``scores`` and item ``rows`` for a batch of queries traversing one ball tree.

    Row indices follow item id order. Unfilled slots hold the query's score threshold and an out-of-range
    sentinel row index.
    """

    def __init__(
        self,
        items: np.ndarray,
        queries: np.ndarray,
        self_rows: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> None:
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.rows = np.full(self.scores.shape, len(items))
        self._items, self._own = items, self_rows
        self._norms = np.linalg.norm(queries, axis=1)
        score_bound = self._norms.max() * np.linalg.norm(items, axis=1).max()
        if items.dtype.kind == "i" and score_bound >= 2**63:
            raise OverflowError(
                "These vectors can have an inner product beyond 64 bits."
            )
        # Floating-point products are much faster, and exact for integers below 2**53.
        self._queries = queries.astype(float) if score_bound < 2**52 else queries

    def visit(self, node: _Ball, active: np.ndarray) -> None:
        """Search a subtree for the ``active`` queries. Each visits the child with the higher upper bound first."""
        active = active[self._bound(node, active) >= self.scores[active, -1]]
        if not len(active):
            return
        if not node.halves:
            self._scan(node.rows, active)
            return
        left, right = node.halves
        left_first = self._bound(left, active) >= self._bound(right, active)
        self.visit(left, active[left_first])
        self.visit(right, active)
        self.visit(left, active[~left_first])

    def _bound(self, node: _Ball, active: np.ndarray) -> np.ndarray:
        return self._queries[active] @ node.centre + self._norms[active] * node.radius

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = (
            self._queries[active] @ self._items[rows].astype(self._queries.dtype).T
        ).astype(self.scores.dtype)
        kth_score = self.scores[active, -1:]
        kth_row = self.rows[active, -1:]
        better = ((scores > kth_score) | (scores == kth_score) & (rows < kth_row)) & (
            rows != self._own[active, None]
        )
        improved = better.any(axis=1)
        active = active[improved]
        scores = scores[improved]
        better = better[improved]
        scores = np.hstack(
            [
                self.scores[active],
                np.where(better, scores, _min_value_for_dtype(scores)),
            ]
        )
        rows = np.hstack([self.rows[active], np.where(better, rows, len(self._items))])
        order = np.lexsort([-rows, scores])[:, : -k - 1 : -1]
        self.scores[active] = np.take_along_axis(scores, order, axis=1)
        self.rows[active] = np.take_along_axis(rows, order, axis=1)
