"""UTC date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def parse_instant(text: Column) -> Column:
    """An ISO 8601 time with an offset, like ``2026-07-06T11:07:55.000-0700``; null for anything else."""
    return when(text.rlike(_ISO_WITH_OFFSET), text.try_cast("timestamp"))


def utc_instant(value: Column) -> Column:
    """Convert a string, date or ``timestamp_ntz`` to a timestamp, assuming UTC when there is no offset."""
    text = value.cast("string")
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return coalesce(parse_instant(text), utc_text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week in UTC."""
    return trunc(utc_date(timestamp), "week")


def day_of_next_year(year: Column, month_day: tuple[int, int]) -> Column:
    """Build a date in the filing season, which falls in the year after the reporting year."""
    month, day = month_day
    return make_date(year + 1, lit(month), lit(day))
