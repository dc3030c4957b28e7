"""Normalise free text for comparison. Only U+0020 counts as a space, and no Unicode normalisation is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    sha2,
    trim,
    url_encode,
    when,
)

MIN_PHONE_DIGITS = 7


def normalise(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return lower(nullif(trim(text), lit("")))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def mailbox(email: Column | str) -> Column:
    """Return the normalised email, or null for values without an ``@``, such as the placeholder ``n/a``."""
    return when(contains(email, lit("@")), normalise(email))


def phone_digits(phone: Column | str) -> Column:
    """Return the ASCII digits of a phone number, or null if there are fewer than :data:`MIN_PHONE_DIGITS`."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def real_phone(phone: Column | str) -> Column:
    """Like :func:`phone_digits`, but also return null for the all-zero placeholder."""
    return when(rlike(phone, lit("[1-9]")), phone_digits(phone))


def shape(text: Column | str) -> Column:
    """Return the text's format pattern, replacing each letter with ``a`` and each digit with ``9``."""
    return regexp_replace(regexp_replace(text, r"\p{L}", "a"), "[0-9]", "9")


def folder_name(text: Column | str) -> Column:
    """Encode a value as a short ASCII partition directory name.

    File systems restrict name length and characters, and Spark reserves some names for null,
    so raw values are never used directly as directory names. Values that are already safe are unchanged.
    """
    encoded = url_encode(text)
    return when(encoded.rlike(r"\A(?!__).{1,64}\z"), encoded).otherwise(sha2(text, 256))
