import random
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from rosterflow.llm import queries
from rosterflow.llm.arrays import TOKEN_ID
from rosterflow.llm.bit_packing import required_bit_width, pack_bits, unpack_bits
from rosterflow.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpus import given, get_test_data_dir, get_reference_token_ids
from tests.support.data import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, ids binary, shard string, tokens string"


def binary(ids) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 41), [0, 2**bits - 1]
    )
    packed = pack_bits(values, bits)
    expected_int = sum(int(value) << bits * index for index, value in enumerate(values))
    assert packed == expected_int.to_bytes(-(-bits * len(values) // 8), "little")
    assert unpack_bits(packed, bits, len(values)).tolist() == values.tolist()
    assert unpack_bits(pack_bits(values[:0], bits), bits, 0).tolist() == []


def test_bit_width_is_minimal_for_vocab_size():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


def test_round_trip_and_random_access(spark, tmp_path):
    rng = random.Random(1)
    doc_ids = [-(2**63), *range(-40, 200, 3), 2**63 - 2, 2**63 - 1]
    docs = {
        doc_id: rng.choices(range(5000), k=rng.choice([0, 1, 7, 64, 900]))
        for doc_id in doc_ids
    }
    records = [
        {"doc_id": doc_id, "ids": binary(ids) or None} for doc_id, ids in docs.items()
    ]
    records += [records[9], {"doc_id": None, "ids": binary([1])}]
    rng.shuffle(records)
    output_dir = tmp_path / "token files #1"
    write_token_files(
        make_df(spark, records, SCHEMA),
        str(output_dir),
        5000,
        shards=4,
        block_tokens=50,
    )

    files, stream, expected = TokenFiles(str(output_dir)), [], []
    for doc_id in sorted([*docs, doc_ids[9]]):
        expected.append(
            {"doc_id": doc_id, "start": len(stream), "ids": binary(docs[doc_id])}
        )
        stream += docs[doc_id]
        assert files.document(doc_id).tolist() == docs[doc_id]
    assert_rows_equal(files.read(spark), expected)
    assert len(files) == len(stream) and len(list(output_dir.glob("shard-*.bin"))) == 4
    for start, stop in [
        (0, 0),
        (0, len(stream)),
        *(sorted(rng.sample(range(len(stream)), 2)) for _ in range(30)),
    ]:
        assert files.tokens(start, stop).tolist() == stream[start:stop]
    with pytest.raises(KeyError):
        files.document(0)
    with pytest.raises(IndexError):
        files.tokens(0, len(stream) + 1)


def test_shard_size_matches_vocab_bit_width(spark, tmp_path):
    docs = make_df(
        spark, [{"doc_id": 1, "ids": binary(np.arange(3_000_000) % 5000)}], SCHEMA
    )
    files = write_token_files(docs, str(tmp_path / "files"), 5000)
    assert (
        0
        < (tmp_path / "files" / "shard-000000.bin").stat().st_size - 3_000_000 * 13 // 8
        < 1000
    )
    assert files.tokens(2_999_998, 3_000_000).tolist() == [4998, 4999]


def test_write_accepts_empty_input_and_rejects_existing_output_or_invalid_tokens(
    spark, tmp_path
):
    files = write_token_files(make_df(spark, [], SCHEMA), str(tmp_path / "empty"), 10)
    assert len(files) == 0 and not files.read(spark).collect()
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, [], SCHEMA), str(tmp_path / "empty"), 10)
    with pytest.raises(PythonException, match="outside the vocabulary"):
        write_token_files(
            make_df(spark, [{"doc_id": 1, "ids": binary([10])}], SCHEMA),
            str(tmp_path / "bad"),
            10,
        )
    assert not (tmp_path / "bad" / "manifest.json").exists()


def test_token_files_match_reference_on_corpus(spark):
    expected, start = [], 0
    for doc in sorted(given("documents", "sf0.001"), key=lambda doc: doc["doc_id"]):
        ids = [*get_reference_token_ids("word_bpe_49k.json", doc["text"]), 2]
        expected.append(
            {
                **doc,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(binary(ids)),
            }
        )
        start += len(ids)
    assert_rows_equal(
        queries.packed_token_files(spark, get_test_data_dir("sf0.001")), expected
    )
