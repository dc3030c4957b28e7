import random
import zlib

import pytest

from rosterflow.llm import queries
from rosterflow.llm.language import fit_language_model, filter_by_language_score
from rosterflow.llm.learning import sample_per_label
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    given,
    get_test_data_dir,
    generate_text,
)
from tests.support.data import assert_rows_equal, rows

# Synthetic languages in two families. Languages within a family differ by two syllables.
SYLLABLES = {
    "aa": "ka lo mi ten ur sa vo ni",
    "cc": "ka lo mi ten ur sa gü ré",
    "bb": "ши ра до ве ку зо ны ля",
    "dd": "ши ра до ве ку зо ї ґє",
}


def make_labelled_documents(
    seed: int, docs_per_lang: int, words: int = 40
) -> list[dict]:
    rng = random.Random(seed)
    langs = list(SYLLABLES) * docs_per_lang
    return [
        {"doc_id": i, "lang": lang, "text": generate_text(rng, words, SYLLABLES[lang])}
        for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_labelled_documents(0, 60) + make_edge_case_documents()),
        max_examples=50,
    )


def test_groups_related_languages_and_distinguishes_them(model):
    assert model.families == [["aa", "cc"], ["bb", "dd"]]
    for doc in [
        *make_labelled_documents(1, 25),
        *make_labelled_documents(2, 1, words=100_000),
    ]:
        lang, score = model.identify_text(doc["text"])
        assert lang == doc["lang"] and 0.5 < score <= 1


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.identify_text(
            f"{generate_text(rng, 2000, SYLLABLES['aa'])} {generate_text(rng, 30_000, SYLLABLES['dd'])}"
        )[0]
        == "dd"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [*make_edge_case_documents(), {"doc_id": 1, "text": "12 + 3 = 🙂"}]
    )
    for row in rows(docs.select("text", model.identify("text").alias("found"))):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["found"]["lang"] in (SYLLABLES if has_letter else ["und"])
        assert (
            0 < row["found"]["score"] <= 1 if has_letter else row["found"]["score"] == 0
        )


def test_filter_keeps_high_confidence_rows_and_preserves_columns(spark, model):
    confident_docs = make_labelled_documents(4, 2)
    docs = documents(
        spark,
        [
            *confident_docs,
            confident_docs[0],
            {"doc_id": 50},
            {"doc_id": 51, "text": "..."},
            {"text": "日本語"},
        ],
    )
    assert_rows_equal(
        filter_by_language_score(docs, model),
        rows(documents(spark, [*confident_docs, confident_docs[0]])),
    )


def test_fit_uses_explicit_families_and_ignores_row_order(spark):
    docs = make_labelled_documents(0, 12)
    families = [["aa", "bb", "cc"]]
    models = [
        fit_language_model(documents(spark, docs[::step], 2 + step), 10, families)
        for step in (1, -1)
    ]
    assert models[0].families == [["aa", "bb", "cc"], ["dd"]]
    for doc in make_labelled_documents(5, 2):
        assert models[0].identify_text(doc["text"]) == models[1].identify_text(
            doc["text"]
        )
        assert models[0].identify_text(doc["text"])[0] == doc["lang"]


def test_fit_with_single_language_or_no_labels(spark):
    assert fit_language_model(
        documents(spark, make_labelled_documents(0, 1)[:1])
    ).identify_text("x") == ("aa", 1.0)
    unlabelled = documents(
        spark, [{"doc_id": 1, "text": "x"}, {"doc_id": 2, "text": "1"}]
    )
    empty_model = fit_language_model(unlabelled)
    assert empty_model.identify_text("x") == ("und", 0.0)
    assert [
        row["doc_id"] for row in rows(filter_by_language_score(unlabelled, empty_model))
    ] == [1]


def test_sample_is_capped_per_label_and_deduplicated(spark):
    label_expr = "IF(id < 5, 'rare', IF(id < 10, NULL, 'common')) AS label"
    keys = spark.range(9000).selectExpr(label_expr, "least(id, 6000) AS id")
    sample = rows(sample_per_label(keys, "id", 300))
    assert sorted(row["id"] for row in sample if row["label"] == "rare") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert 280 <= len(sample) - 5 == len({row["id"] for row in sample}) - 5 <= 300
    assert sum(row["weight"] for row in sample) == pytest.approx(6000, rel=0.1)


def test_held_out_accuracy_on_corpus(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in given("documents")}
    actual = rows(queries.document_languages(spark, get_test_data_dir()))
    assert sorted(row["doc_id"] for row in actual) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in actual
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in actual
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
