"""Pipeline that turns raw documents into packed training sequences using ``rosterflow.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every
stage but the last filters the documents and preserves their schema. If no Arrow batch size is configured
on the session, the stages set it to 8 MB and do not reset it.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import queries
from rosterflow.llm.language import filter_by_language_score
from rosterflow.llm.simhash import drop_near_duplicates
from rosterflow.llm.toxicity import drop_toxic
from rosterflow.storage import make_scratch_path, save

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language with a probability above 0.5.

    The language model is trained on ``docs``. If no document has a ``lang``, every text with a letter is kept.
    """
    _set_default_arrow_batch_size(spark)
    return filter_by_language_score(docs, queries.train_language_model(docs))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels`` in ``sf_dir``. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXIC_FROM
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate documents, keeping the lowest id in each group."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ``ids``, a position in a sequence. Null text is treated as empty."""
    _set_default_arrow_batch_size(spark)
    return queries.tokenize_and_pack(docs, keep_ids=True)


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<output_dir>/<stage name>`` and reading it back."""
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    # A task holds several off-heap copies of a batch. Spark only reads this setting at query execution time.
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")
