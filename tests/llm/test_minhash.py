import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rosterflow.llm.minhash import MinHash, as_hex, shingle_hashes
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.data import make_df, rows


def estimate_similarities(spark, minhash, pairs) -> np.ndarray:
    texts = make_df(spark, [{"a": a, "b": b} for a, b in pairs], "a string, b string")
    fingerprints = texts.select(
        minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b")
    )
    return np.array(
        [row[0] for row in fingerprints.select(minhash.likeness("a", "b")).collect()]
    )


def jaccard(a: str, b: str) -> float:
    left, right = (
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in (a, b)
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bins=256, bits=1)])
@pytest.mark.parametrize("words", [12, 400])
def test_jaccard_estimate_is_unbiased_for_sparse_and_full_bins(spark, minhash, words):
    rng = random.Random(words)
    prefixes = [generate_text(rng, words * 3 // 4) for _ in range(150)]
    pairs = [
        (
            f"{text} {generate_text(rng, words // 4)}",
            f"{text} {generate_text(rng, words // 4)}",
        )
        for text in prefixes
    ]
    errors = estimate_similarities(spark, minhash, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    similarities = estimate_similarities(
        spark, MinHash(), [(f"a{i}", f"b{i}") for i in range(600)]
    )
    assert similarities.min() == 0 and similarities.max() < 0.06


def test_similarity_ignores_case_and_whitespace(spark):
    pairs = [
        (None, ""),
        ("", " \n"),
        ("One  two\nthree", "one two three "),
        ("a b c d e " * 2, "a b c d e " * 9),
    ]
    assert estimate_similarities(spark, MinHash(), pairs).tolist() == [1, 1, 1, 1]


def test_bins_keep_minimum_hash_and_densification_fills_empty_bins_evenly(spark):
    minhash, rng = MinHash(), random.Random(3)
    texts = make_df(
        spark,
        [{"text": generate_text(rng, words)} for words in (0, 8, 60, 3000)],
        "text string",
    )
    binned = texts.select(shingle_hashes("text").alias("hashes"))
    binned = binned.withColumn("minima", minhash._bin_minima(col("hashes")))
    for row in rows(binned.withColumn("dense", minhash._densified(col("minima")))):
        minima = [
            min((h for h in row["hashes"] if h >> 57 == bin_id), default=None)
            for bin_id in range(-64, 64)
        ]
        assert row["minima"] == minima
        assert all(
            bin_min in (None, dense) for bin_min, dense in zip(minima, row["dense"])
        )
        assert set(row["dense"]) == set(minima) - {None}
        assert max(map(row["dense"].count, row["dense"])) <= 6 + 2 * 128 / len(
            set(row["dense"])
        )


def test_fingerprint_handles_edge_cases_without_python_udf_or_shuffle(spark, tmp_path):
    minhash = MinHash()
    docs = make_edge_case_documents()
    documents(spark, docs).write.parquet(str(tmp_path / "docs"))
    result = spark.read.parquet(str(tmp_path / "docs")).select(
        "text", as_hex(minhash.fingerprint("text")).alias("hex")
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    actual = rows(result)
    assert len(actual) == len(docs) and {len(row["hex"]) for row in actual} == {256}
    assert len({(row["text"], row["hex"]) for row in actual}) == len(
        {doc["text"] for doc in docs}
    )
    assert not documents(spark, []).select(minhash.fingerprint("text")).collect()
    null_fingerprint = lit(None).cast("array<long>")
    assert (
        spark.range(1)
        .select(minhash.likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=100)
