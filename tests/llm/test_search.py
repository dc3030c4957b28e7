import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from rosterflow.llm import queries, search
from rosterflow.llm.search import top_k
from tests.llm.corpus import get_test_data_dir, write_corpus
from tests.support.data import assert_rows_equal, make_df, rows


def make_vectors_df(spark, pairs, element_type="bigint"):
    records = [{"vec_id": vec_id, "vector": vector} for vec_id, vector in pairs]
    return make_df(
        spark,
        records,
        f"vec_id bigint, vector array<{element_type}>, score string, shard string, floor string",
    )


def brute_force_search(query_vectors, corpus, k, exclude_own_id=True):
    expected = []
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_own_id
        ]
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    return expected


def test_top_k_handles_ties_and_duplicate_vectors_across_rounds_and_blocks(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (600, 4))
    matrix[::3] = matrix[0]
    corpus = [
        *enumerate(matrix.tolist(), -300),
        (2**63 - 1, [9, 9, 9, 9]),
        (700, [0, 0, 0, 0]),
    ]
    result = top_k(
        make_vectors_df(spark, corpus[1::8]),
        make_vectors_df(spark, corpus),
        5,
        tile_rows=50,
        leaf_rows=4,
    )
    assert_rows_equal(result, brute_force_search(corpus[1::8], corpus, 5))


def test_scores_are_exact_beyond_double_precision(spark):
    corpus = [(i, [2**30 + i, 2**30 - 2 * i, i % 3]) for i in range(40)]
    result = top_k(
        make_vectors_df(spark, corpus[:3]),
        make_vectors_df(spark, corpus),
        2,
        exclude_own_id=False,
        leaf_rows=2,
    )
    assert_rows_equal(
        result, brute_force_search(corpus[:3], corpus, 2, exclude_own_id=False)
    )


def test_overflow_fails_the_job(spark):
    large_vectors = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="beyond 64 bits"):
        top_k(large_vectors, large_vectors, 1)


def test_top_k_skips_invalid_vectors_and_duplicate_ids(spark):
    valid = [(1, [1.5, -2.0]), (2, [0.25]), (3, []), (4, [-1.0, 1.0, 7.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf, 1.0]),
        (None, [1.0]),
    ]
    vectors = make_vectors_df(spark, [*valid, *invalid, valid[0], (2, [8.0])], "double")
    assert_rows_equal(top_k(vectors, vectors, 5), brute_force_search(valid, valid, 5))


def test_clustered_items_and_shared_score_threshold_prune_ball_tree(monkeypatch):
    rng = np.random.default_rng(1)
    items = rng.integers(-1000, 1000, (32, 6)).repeat(64, axis=0) + rng.integers(
        -9, 10, (2048, 6)
    )
    tree = search._Ball.around(items, np.arange(2048), 16)
    scan_calls = []
    original_scan = search._BatchTreeSearch._scan
    monkeypatch.setattr(
        search._BatchTreeSearch,
        "_scan",
        lambda *args: (scan_calls.append(1), original_scan(*args)),
    )

    def count_scanned_leaves(min_score):
        scan_calls.clear()
        search._BatchTreeSearch(
            items, items[:1], np.array([-1]), np.array([min_score]), 3
        ).visit(tree, np.arange(1))
        return len(scan_calls)

    assert count_scanned_leaves(10**9) == 0 < count_scanned_leaves(-(10**9)) < 128 // 4


def test_nearest_vectors_match_reference_sql(spark):
    conn = duckdb.connect()
    conn.read_parquet(f"{get_test_data_dir('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table().to_pylist()
    result = queries.nearest_vectors(spark, get_test_data_dir("sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected
    assert_rows_equal(result, expected)


def test_no_valid_vectors_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, embeddings=[{"vec_id": 0, "embedding": [math.inf]}, {"vec_id": 50}]
    )
    assert not rows(queries.nearest_vectors(spark, data_dir))
