import hashlib

import numpy as np
import pytest
import tiktoken

from rosterflow.llm import bpe, queries
from rosterflow.llm.arrays import TOKEN_ID
from rosterflow.llm.tasks import tokenizer_path
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    given,
    get_test_data_dir,
    get_physical_plan,
)
from tests.support.data import assert_rows_equal, make_df, rows

# A pattern with possessive quantifiers, inline flags and Unicode properties inside character classes.
ALTERNATE_PATTERN = r"'(?i:[sdmt]|ll)|[^\r\n\p{L}\p{N}]?+\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]++[\r\n]*|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))


def build_reference_encoding(vocabulary, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "pattern", "block_bytes"),
    [
        ("byte_bpe_50k.tiktoken", bpe.SPLIT_PATTERN, 1),
        ("byte_bpe_multi_50k.tiktoken", ALTERNATE_PATTERN, 2**20),
    ],
    ids=["a block per row", "another pattern"],
)
def test_edge_case_documents_match_tiktoken_and_round_trip(
    spark, name, pattern, block_bytes
):
    vocabulary = bpe.Vocabulary(tokenizer_path(name), pattern)
    docs = make_edge_case_documents()
    encode = build_reference_encoding(vocabulary, pattern).encode_ordinary
    expected = [
        {
            **doc,
            "ids": np.array(encode(text), TOKEN_ID).tobytes(),
            "decoded": text.encode(),
        }
        for doc in docs
        for text in [doc["text"] or ""]
    ]
    assert_rows_equal(
        bpe.decode(
            bpe.encode(documents(spark, docs), vocabulary, block_bytes), vocabulary
        ),
        expected,
    )


def test_each_distinct_word_is_encoded_once(spark, tmp_path):
    log_path = str(tmp_path / "words")

    class LoggingVocabulary(bpe.Vocabulary):
        def encode_word(self, word):
            with open(log_path, "ab") as log_file:
                log_file.write(word + b"\n")
            return super().encode_word(word)

    docs = [{"doc_id": i, "text": f"the same words and {i % 3}"} for i in range(60)]
    assert (
        len(
            rows(
                bpe.encode(
                    documents(spark, docs),
                    LoggingVocabulary(tokenizer_path("byte_bpe_50k.tiktoken")),
                    900,
                )
            )
        )
        == 60
    )
    assert sorted((tmp_path / "words").read_text().splitlines()) == [
        " 0",
        " 1",
        " 2",
        " and",
        " same",
        " words",
        "the",
    ]


def test_decode_preserves_other_columns_and_replaces_unknown_tokens(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    cases = [
        (None, ""),
        ([], ""),
        ([token_id], "a"),
        ([None, token_id, 10**6], "\ufffda\ufffd"),
        ([token_id], "a"),
    ]
    records = [
        {"position": str(ids), "tokens": ids, "row": 1, "decoded": text.encode()}
        for ids, text in cases
    ]
    docs = make_df(spark, records, "position string, tokens array<int>, row int")
    assert_rows_equal(bpe.decode(docs, vocabulary), records)
    assert_rows_equal(bpe.decode(docs.select("tokens"), vocabulary), records)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not rows(
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
    )


def test_corpus_round_trip(spark, vocabulary):
    result = queries.bpe_round_trip(spark, get_test_data_dir())
    encode = build_reference_encoding(vocabulary).encode_ordinary
    assert get_physical_plan(result).count(
        " Exchange "
    ) == 2 and "BroadcastHashJoin" in get_physical_plan(result)
    expected = [
        {
            **doc,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in given("documents")
        for ids in [np.array(encode(doc["text"]), TOKEN_ID)]
    ]
    assert_rows_equal(result, expected)
