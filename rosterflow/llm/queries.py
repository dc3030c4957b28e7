"""Queries that apply the LLM operators to the full corpus tables in a data directory.

Large outputs, such as token ids, are returned as checksums, so that two runs can be compared row by row.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    floor,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from rosterflow.llm import bpe
from rosterflow.llm.arrays import TOKEN_ID
from rosterflow.llm.language import LanguageModel, fit_language_model
from rosterflow.llm.learning import in_fold
from rosterflow.llm.packing import pack_documents
from rosterflow.llm.search import is_finite, top_k
from rosterflow.llm.simhash import find_near_duplicate_groups
from rosterflow.llm.tasks import sanitize_text, tokenizer_path
from rosterflow.llm.token_files import write_token_files
from rosterflow.llm.tokens import Tokenizer, token_count, token_ids
from rosterflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from rosterflow.storage import make_scratch_path

TOXIC_FROM = 0.7

# DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_inner_product(query.vector, item.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON item.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each id divisible by ``query_step``.

    Components are first quantized as ``floor(256 * x)``, so scores are exact integers.
    """
    valid_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = valid_df.withColumn(
        "vector", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    eos_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to binary files, then read them back and summarize each document."""
    tokenizer = Tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", token_ids("text", tokenizer, eos_id).alias("ids"))
    files = write_token_files(
        encoded,
        output_dir or make_scratch_path(spark, "token-files"),
        tokenizer.vocabulary_size,
    )
    return files.read(spark).select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return a digest of both results."""
    vocabulary = bpe.Vocabulary(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    hashed = encoded.select(
        "doc_id", _n_tokens(), sha2("ids", 256).alias("ids_sha256"), "tokens"
    )
    return (
        bpe.decode(hashed, vocabulary)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    tokenizer = Tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on two thirds of the labels in ``data_dir``, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Return each document's toxicity probability, predicted label at ``threshold``, and toxic passage count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", train_toxicity_model(docs, data_dir).assess("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "found.score",
        (col("found.score") >= threshold).cast("int").alias("predicted"),
        size("found.passages").alias("n_passages"),
    )


def tokenize_and_pack(
    docs: DataFrame,
    keep_ids: bool = False,
    eos_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2,048 tokens, with a checksum of each chunk."""
    tokenizer = Tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    encoded = docs.select("doc_id", token_ids("text", tokenizer, eos_id).alias("ids"))
    ids_payload = {"ids": col("ids")} if keep_ids else {}
    packed = pack_documents(encoded, payload={"ids_crc32": crc32("ids"), **ids_payload})
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        *ids_payload,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences by best fit and return each chunk's sequence and offset."""
    return tokenize_and_pack(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on three quarters of the documents, holding out the rest for evaluation."""
    return fit_language_model(docs.filter(~_is_language_holdout()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, along with the prediction's probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", train_language_model(docs).identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", folds=3, fold=1)


def _is_language_holdout() -> Column:
    return in_fold("doc_id", folds=4, fold=2)


def _n_tokens() -> Column:
    return expr(f"length(ids) DIV {TOKEN_ID.itemsize}").alias("n_tokens")
