import random
import re
import string
from itertools import product

import numpy as np
import pytest
import xxhash

from rosterflow.llm import queries
from rosterflow.llm.hamming import (
    allocate_thresholds,
    partition_bits,
    find_spanning_edges,
)
from rosterflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    given,
    get_test_data_dir,
    get_physical_plan,
    generate_text,
)
from tests.support import plain
from tests.support.data import assert_rows_equal, make_df, rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(fingerprints, max_distance: int) -> list[list[int]]:
    values = np.array(sorted(set(fingerprints)), np.uint64)
    pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    )
    return sorted(
        map(sorted, plain.connected_components(values.tolist(), values[pairs].tolist()))
    )


def expected_groups(docs: list[dict]) -> list[dict]:
    docs = [{**doc, "fingerprint": reference_simhash(doc["text"])} for doc in docs]
    docs_by_fingerprint = plain.group_by(docs, "fingerprint")
    for group in reference_groups(docs_by_fingerprint, 4):
        members = [
            doc for fingerprint in group for doc in docs_by_fingerprint[fingerprint]
        ]
        for doc in members:
            doc["component_id"] = min(
                (doc["doc_id"] for doc in members if doc["doc_id"] is not None),
                default=None,
            )
    return docs


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(1, 65_536), (4, 65_536), (4, 500), (9, 4000)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    values += [
        flip_random_bits(rng, value, max_distance + extra)
        for value in values[:300]
        for extra in (0, 1)
    ]
    values += [flip_random_bits(rng, values[5], rng.randint(1, 5)) for _ in range(700)]
    values += [rng.getrandbits(24) << 20 for _ in range(200)]
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    fingerprints = make_df(
        spark, [{"fingerprint": value} for value in signed], "fingerprint bigint"
    )

    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(fingerprints, max_distance, tile_rows).collect()
    ]
    assert sorted(
        map(sorted, plain.connected_components(set(values), edges))
    ) == reference_groups(values, max_distance)
    assert len(edges) < 6 * len(values)


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).integers(0, 50, (3, 6, 40)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and thresholds.min() == -1
    for row in range(40):
        valid_allocations = (
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        )
        min_cost = min(
            costs[range(3), allocation, row].sum() for allocation in valid_allocations
        )
        assert costs[range(3), thresholds[:, row] + 1, row].sum() == min_cost


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (2000, 64))
    signs[:, ::4] = signs[:, :1]
    partitions = partition_bits(signs.T @ signs / 2000, 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4)) and sorted(
        sum(partitions, [])
    ) == list(range(64))


def test_groups_match_reference_on_edge_cases(spark):
    docs = make_edge_case_documents()
    actual = rows(find_near_duplicate_groups(documents(spark, docs)))
    assert_rows_equal(
        [{**row, "fingerprint": row["fingerprint"] % 2**64} for row in actual],
        expected_groups(docs),
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 5000)
    other_text = generate_text(random.Random(2), 50)
    texts = [
        (5, text),
        (3, f"{text} more"),
        (9, text.upper()),
        (7, other_text),
        (7, other_text),
    ]
    texts += [(None, text), (11, ""), (12, None)]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "row"),
        [{"doc_id": doc_id, "row": "extra"} for doc_id in (3, 7, None, 11)],
    )


def test_repeated_rows_are_deduplicated_map_side_before_shuffle_or_join(spark):
    rng = random.Random(3)
    docs = [{"doc_id": doc_id, "text": generate_text(rng, 30)} for doc_id in range(20)]
    deduplicated = drop_near_duplicates(documents(spark, docs + docs[:1] * 500))
    upstream_plan = re.search(
        r"WindowGroupLimit[^\n]*Partial(.*?)Scan",
        get_physical_plan(deduplicated),
        re.DOTALL,
    )[1]
    assert "Join" not in upstream_plan and "hashpartitioning" not in upstream_plan
    assert_rows_equal(deduplicated.select("doc_id", "text"), docs)


def test_groups_match_reference_on_corpus(spark):
    expected = [
        {**doc, "fingerprint": f"{doc['fingerprint']:016x}"}
        for doc in expected_groups(given("documents"))
    ]
    assert len({doc["component_id"] for doc in expected}) < len(
        {doc["fingerprint"] for doc in expected}
    )
    assert_rows_equal(queries.simhash_groups(spark, get_test_data_dir()), expected)
