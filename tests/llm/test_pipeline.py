import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMAS,
    get_reference_token_ids,
    generate_text,
    write_corpus,
)
from tests.support import plain
from tests.support.data import make_arrow_table, rows

# Synthetic languages and toxic words.
SYLLABLES = {"aa": "ka lo mi ten ur sa vo ni", "bb": "ши ра до ве ку зо ны ля"}
TOXIC_TEXT = " grozzle snurf "


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (lang, generate_text(rng, words, SYLLABLES[lang]))
        for lang in SYLLABLES
        for words in [3000, *[60] * 80]
    ]
    cases = {
        "clean": clean,
        "language_id": [("aa", None), (None, ""), ("bb", "1 2 3")],
        "toxicity": [
            (
                lang,
                TOXIC_TEXT.join(
                    generate_text(rng, 20, SYLLABLES[lang]) for _ in range(2)
                ),
            )
            for lang, _ in clean[::8]
        ],
        "simhash_near_dedup": [clean[1], clean[1], (None, f"{clean[0][1]} ka")],
    }
    case_rows = [(source, *doc) for source, docs in cases.items() for doc in docs]
    docs = [
        dict(zip(("doc_id", "source", "lang", "text"), (doc_id, *doc)))
        for doc_id, doc in enumerate(case_rows)
    ]
    labels = [
        {"doc_id": doc["doc_id"], "toxic": int(doc["source"] == "toxicity")}
        for doc in docs
    ]
    data_dir = write_corpus(tmp_path, documents=[*docs, docs[2]], labels=labels)

    chunks_by_doc = plain.group_by(
        rows(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))), "doc_id"
    )

    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        docs = [doc for doc in docs if doc["source"] != stage_name]
        stage_output = pq.read_table(tmp_path / "out" / stage_name)
        assert (
            stage_output.column_names
            == make_arrow_table([], SCHEMAS["documents"]).column_names
        )
        assert set(stage_output["doc_id"].to_pylist()) == {
            doc["doc_id"] for doc in docs
        }
    token_counts = {
        doc_id: sum(len(row["ids"]) // 4 for row in chunks)
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert token_counts == {
        doc["doc_id"]: len(get_reference_token_ids("byte_bpe_50k.json", doc["text"]))
        + 1
        for doc in docs
    }


def test_empty_tables(spark, tmp_path):
    assert not rows(corpus_pipeline.run(spark, write_corpus(tmp_path)))
