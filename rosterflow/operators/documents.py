"""Strict parsing of JSON with an unknown schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rosterflow.operators.rows import evaluate_once


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as ``from_json`` does.

    Spark would otherwise reject the whole document. There is no per-call option and the setting is
    read at execution time, so it must remain enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a column for :func:`extract_json_path`; null unless it is exactly one valid JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is
    wrapped as ``[<text>, <checksum>]``: the checksum is the second element only if there is none.
    """
    allow_duplicate_json_keys(df.sparkSession)
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == checksum
    return evaluate_once(df, output_col, wrapped).withColumn(
        output_col, when(is_valid, col(output_col))
    )


def extract_json_path(
    document_col: str, path: str = "", as_type: str = "variant"
) -> Column:
    """Extract the value at a path such as ``.results[0]``; null if it is missing or cannot be cast to ``as_type``."""
    return try_variant_get(document_col, f"$[0]{path}", as_type)
