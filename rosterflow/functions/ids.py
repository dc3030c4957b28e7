"""UUID validation and generation for user ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    transform,
    translate,
    when,
)

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def canonical_uuid(text: Column) -> Column:
    """Normalise a UUID to lowercase 8-4-4-4-12 form, or return null if it is invalid.

    Accepts either case, ``urn:`` and ``uuid:`` markers, surrounding braces and hyphens in any position.
    Spaces are rejected, and the version digit is not validated.
    """
    stripped = replace(replace(text, lit("urn:")), lit("uuid:"))
    digits = replace(btrim(stripped, lit("{}")), lit("-"))
    lowercased = translate(
        digits, "ABCDEF", "abcdef"
    )  # lower() makes every executor load Unicode tables first.
    hyphenated = regexp_replace(
        lowercased, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(text.rlike(rf"\A{UUID_PATTERN}\z"), text).when(
        digits.rlike(r"\A[0-9a-fA-F]{32}\z"), hyphenated
    )


def deterministic_uuid(salt: Column | str, *source_keys: Column | str) -> Column:
    """Generate a version 8 UUID that depends only on ``salt`` and the keys identifying the row's source.

    A randomly generated id would change on every task retry or batch replay, creating duplicate
    rows. Anyone who knows the salt can predict these ids.
    """
    return _format_uuid(md5(concat_ws(":", lit(salt), *source_keys)), version=8)


def random_uuid(secret: str, source_key: Column) -> Column:
    """Generate a version 4 UUID that is deterministic per ``source_key`` but unpredictable without ``secret``."""
    return _format_uuid(sha2(concat_ws(":", lit(secret), source_key), 256), version=4)


def extract_uuids(text: Column) -> Column:
    """Find UUIDs of any accepted format in a string and return their distinct canonical forms."""
    standard_matches = regexp_extract_all(text, lit(f"(?i){UUID_PATTERN}"), 0)
    stripped = regexp_replace(text, "urn:|uuid:|-", "")
    hex_matches = regexp_extract_all(
        stripped, lit(r"(?<!\p{XDigit})\p{XDigit}{32}(?!\p{XDigit})"), 0
    )
    return array_distinct(
        transform(concat(standard_matches, hex_matches), canonical_uuid)
    )


def _format_uuid(digest: Column, version: int) -> Column:
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", f"$1-$2-{version}$3-8$4-$5"
    )
