"""Parsing and normalisation of free-text fields from the form and the registry."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    when,
)

INVALID_YEAR = -1


def parse_year(text: Column) -> Column:
    """Parse a year string as an integer. Nulls are preserved, and unparseable values become -1."""
    digits = regexp_extract(text, r"^\s*([+-]?[0-9]{1,9})\s*\z", 1)
    return when(text.isNotNull(), coalesce(digits.try_cast("int"), lit(INVALID_YEAR)))


def is_calendar_year(text: Column) -> Column:
    """Check whether a year string is exactly four ASCII digits."""
    return text.rlike(r"^[0-9]{4}\z")


def short_id(facility_id: Column) -> Column:
    """Convert a facility ID to the short ID used by the registry: ``SW0123`` becomes ``123``.

    The third character is dropped along with the prefix, so different facilities can share a short ID.
    """
    return ltrim(substr(facility_id, lit(4)), lit("0"))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. Unlike ``initcap`` this turns ``CINDER-TOR`` into ``Cinder-Tor``."""
    segments = split(text, r"(?<=\P{L})(?=\p{L})")
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def name_key(name: Column) -> Column:
    """Normalise a name to lowercase ASCII letters and digits. Returns null if the result is empty."""
    return nullif(lower(regexp_replace(name, "[^A-Za-z0-9]+", "")), lit(""))


def phone_key(phone: Column) -> Column:
    """Strip non-digits from a phone number. Returns null unless exactly ten digits remain."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) == 10, digits)


def web_key(website: Column) -> Column:
    """Trim and lowercase a URL. Returns null for placeholder values without a dot, such as ``none``."""
    return when(website.contains("."), lower(trim(website)))


def concat_flags(**conditions: Column) -> Column:
    """Return the comma-separated names of the true conditions, in argument order, or null if none is true."""
    flags = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(flags, lit(""))
