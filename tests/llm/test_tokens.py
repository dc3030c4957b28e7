import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from rosterflow.llm import queries
from rosterflow.llm.arrays import TOKEN_ID, split_balanced_ranges, lengths_to_offsets
from rosterflow.llm.tasks import tokenizer_path
from rosterflow.llm.tokens import Tokenizer, token_count, token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    given,
    get_test_data_dir,
    get_reference_token_ids,
    get_physical_plan,
)
from tests.support.data import assert_rows_equal

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t.,'sA1é\u0301\u00a0\u2003\u0085\x1fΣ日",
    "  ",
    " the",
    "'re",
    "<|endoftext|>",
    " word",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def cramped(request):
    """Return the file name and a tokenizer with tiny batch and cache limits to force chunking and cache eviction."""
    return request.param, Tokenizer(
        tokenizer_path(request.param), batch_bytes=32, memo_bytes=600
    )


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4)
)
def test_chunking_and_caching_preserve_token_ids(cramped, texts):
    name, tokenizer = cramped
    expected = [get_reference_token_ids(name, text) for text in texts]
    actual = tokenizer.ids(pa.array(texts, pa.string()), end_id=2).to_pylist()
    assert [np.frombuffer(ids, TOKEN_ID).tolist() for ids in actual] == [
        [*ids, 2] for ids in expected
    ]
    assert tokenizer.lengths(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_and_ids_match_reference_on_edge_cases(spark, name):
    docs = make_edge_case_documents()
    tokenizer = Tokenizer(tokenizer_path(name), batch_bytes=2**16)
    result = documents(spark, docs).select(
        "doc_id",
        token_count("text", tokenizer).alias("tokens"),
        token_ids("text", tokenizer).alias("ids"),
    )
    expected = [
        (doc["doc_id"], np.array(get_reference_token_ids(name, doc["text"]), TOKEN_ID))
        for doc in docs
    ]
    assert_rows_equal(
        result,
        [
            {"doc_id": doc_id, "tokens": len(ids), "ids": ids.tobytes()}
            for doc_id, ids in expected
        ],
    )
    assert not documents(spark, []).select(token_count("text", tokenizer)).collect()


def test_sentencepiece_counts(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = make_edge_case_documents()
    result = documents(spark, docs).select(
        "doc_id", token_count("text", Tokenizer(path)).alias("tokens")
    )
    assert_rows_equal(
        result,
        [
            {**doc, "tokens": len(reference_tokenizer.encode(doc["text"] or ""))}
            for doc in docs
        ],
    )


def test_texts_are_not_chunked_or_truncated_when_tokens_span_word_boundaries(tmp_path):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(TOKENIZER_FILES[0])
    )
    reference_tokenizer.add_tokens(["Two  words"])
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [len(reference_tokenizer.encode(text)) for text in texts]
    reference_tokenizer.enable_truncation(2)
    reference_tokenizer.save(str(tmp_path / "changed.json"))
    assert (
        Tokenizer(str(tmp_path / "changed.json"), batch_bytes=16)
        .lengths(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text")
    count = invalid_utf8_df.select(
        token_count("text", Tokenizer(tokenizer_path(TOKENIZER_FILES[0])))
    ).first()[0]
    assert count == len(get_reference_token_ids(TOKENIZER_FILES[0], "a\ufffdb"))


def test_ranges_are_balanced_by_size_not_count():
    offsets = lengths_to_offsets([1] * 300 + [50] * 6 + [0, 0])
    ranges = list(split_balanced_ranges(offsets, 100))
    assert [offsets[stop] - offsets[start] for start, stop in ranges] == [100] * 6
    assert (ranges[0][0], ranges[-1][1]) == (0, 308)


def test_token_counts_match_reference_on_corpus(spark):
    result = queries.token_counts(spark, get_test_data_dir("sf0.001"))
    expected = [
        {
            **doc,
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for doc in given("documents", "sf0.001")
        for count in [len(get_reference_token_ids(TOKENIZER_FILES[0], doc["text"]))]
    ]
    assert_rows_equal(result, expected)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
