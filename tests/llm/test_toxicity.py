import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from rosterflow.llm import queries
from rosterflow.llm.segments import ExtremeValues, find_maximal_segments
from rosterflow.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.corpus import (
    SCHEMAS,
    make_edge_case_documents,
    documents,
    given,
    get_test_data_dir,
    generate_text,
)
from tests.support.data import assert_rows_equal, make_df, rows

# Synthetic toxic words.
TOXIC_WORDS = ["grozzle", "grozzler", "grozzling", "Blärgh", "snurf"]


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    words = generate_text(rng, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def reference_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [(generate_text(rng, 120), 0) for _ in range(400)] + [
        (generate_toxic_text(rng, 120), 1) for _ in range(60)
    ]
    duplicated_text = generate_toxic_text(rng, 200) + " harmless bystander"
    texts += [(f"{duplicated_text} {i}", 1) for i in range(100)] + [
        (None, 1),
        ("", 0),
        ("snurf", None),
    ]
    docs = [
        {"doc_id": doc_id, "text": text, "toxic": toxic}
        for doc_id, (text, toxic) in enumerate(texts)
    ]
    labels = [*docs, docs[0], {"doc_id": -1, "toxic": 1}, {"toxic": 1}]
    return fit_toxicity_model(
        documents(spark, [*docs, docs[1]]), make_df(spark, labels, SCHEMAS["labels"])
    )


def assess(model, text: str) -> dict:
    return model.assess_texts(pa.array([text]))[0].as_py()


@for_all(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_extreme_value_p_values_are_calibrated_at_different_sequence_length():
    rng = np.random.default_rng(0)
    scores = [
        segment.score
        for segment in find_maximal_segments(rng.normal(-0.5, 1, 300_000))
        if segment.score >= 3
    ]
    distribution = ExtremeValues.fit(
        3, 300_000, len(scores), sum(scores) - 3 * len(scores)
    )
    max_scores = [
        max(
            segment.score for segment in find_maximal_segments(rng.normal(-0.5, 1, 500))
        )
        for _ in range(1000)
    ]
    assert 0.06 < np.mean(np.exp(-distribution.surprise(max_scores, 500)) < 0.1) < 0.14
    assert np.isfinite(distribution.surprise([3, 10**6], 10**9)).all()


def test_finds_all_toxic_passages_in_long_text(model):
    rng = random.Random(1)
    passages = ["GROZZLE, you snurf… blärgh", "snurf 🙂 grozzler\nBlärgh"]
    text = f"ünï 🙂 {generate_text(rng, 30_000)} «{passages[0]}» {generate_text(rng, 30_000)} {passages[1]}"
    result = assess(model, text)
    assert result["score"] > 0.9
    assert [
        text[passage["start"] : passage["end"]] for passage in result["passages"]
    ] == passages


def test_generalizes_to_unseen_word_forms_without_overfitting_to_duplicates(model):
    assert assess(model, "ka grozzled lo grozzlish")["score"] > 0.7
    assert assess(model, "ka harmless bystander")["score"] < 0.5


def test_drop_toxic_keeps_edge_case_rows_and_preserves_columns(spark, model):
    clean = make_edge_case_documents()
    docs = documents(
        spark,
        [*clean, {"doc_id": 1, "text": generate_toxic_text(random.Random(2), 80)}],
    )
    assert_rows_equal(drop_toxic(docs, model, 0.7), rows(documents(spark, clean)))
    assert 0 < assess(model, "")["score"] < 0.1 and not assess(model, "")["passages"]


@pytest.mark.parametrize("labels", [[], [{"doc_id": 1, "toxic": 0}]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    model = fit_toxicity_model(
        documents(spark, [{"doc_id": 1, "text": "ka"}]),
        make_df(spark, labels, SCHEMAS["labels"]),
    )
    assert assess(model, "ka snurf")["score"] <= 0.5


def test_held_out_precision_and_recall_on_corpus(spark):
    true_labels = {
        label["doc_id"]: label["toxic"] for label in given("labels", "sf0.1")
    }
    actual = rows(queries.toxicity_scores(spark, get_test_data_dir("sf0.1")))
    assert len(actual) == len(given("documents", "sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in actual
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in actual
    )
    pairs = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in actual
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.95 * (true_positives + pairs.count((1, 0)))
    # About 5% of texts labelled toxic contain no toxic words. Require 90% recall on the rest.
    assert true_positives >= 0.9 * 0.95 * (true_positives + pairs.count((0, 1)))
