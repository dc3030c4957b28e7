"""Lossless CSV reading and writing for arbitrary strings.

Fields are quoted per RFC 4180. In addition, nulls are written as ``\\N``, and a backslash, line feed,
carriage return or NUL in a value is escaped as ``\\\\``, ``\\n``, ``\\r`` or ``\\0``. This keeps values
distinct from the null marker and each record on one line, so large files can be read in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\0"))
# Replace escaped backslashes with the placeholder \b first, so they cannot form an escape with the next character.
_UNESCAPES = (
    (r"\\", r"\b"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    (r"\0", "\0"),
    (r"\b", "\\"),
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns to a new folder of CSV files with headers."""
    df.withColumns(
        {name: _apply_replacements(name, _ESCAPES) for name in df.columns}
    ).write.csv(path, **_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_csv`. A header mismatch or malformed record fails the job."""
    df = spark.read.csv(
        path, schema=schema, mode="FAILFAST", enforceSchema=False, **_OPTIONS
    )
    return df.withColumns(
        {name: _apply_replacements(name, _UNESCAPES) for name in df.columns}
    )


def _apply_replacements(
    column_name: str, replacements: Sequence[tuple[str, str]]
) -> Column:
    column = col(column_name)
    for old, new in replacements:
        column = replace(column, lit(old), lit(new))
    return column
