"""Date and time bucketing helpers. Days and hours are in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    regexp_extract,
    timestamp_seconds,
    unix_micros,
    when,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def date_of(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a string, or return null if there is no valid one."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age on ``as_of``, or null if born later. In non-leap years, 29 February counts as 1 March."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return when(
        birth_date <= lit(as_of),
        as_of.year - year(birth_date) - is_before_birthday.cast("int"),
    )


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(moment)
    bucket_micros = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_hour(moment: Column | str) -> Column:
    return timestamp_seconds(time_bucket(moment, HOUR) * HOUR)


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration in microseconds, which is negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def as_utc(moment: datetime) -> datetime:
    """Interpret a naive datetime as UTC rather than as the system's local time."""
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
