"""Parsing for the filing system's change feed, where each raw JSON response is a page of records.

All transformations here are stateless and work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    when,
)

from weighbridge.functions.arrays import evaluate_once

PAGE_SCHEMA = "page_id bigint, fetched_at timestamp, http_status int, body string"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r"""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"""
# Captures object keys and their string values in full, but only the quotes of string array elements.
_JSON_STRING_PATTERN = (
    rf'((?<=:)\s*+"{_STRING_CONTENT}"|"{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")'
)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``records`` (each record's JSON string) for valid pages and ``fault`` (the error reason) for invalid ones.

    Only invalid pages keep their ``body``. Spark's parser stops after the first value, so to detect trailing content
    the body is wrapped in an array and followed by a sentinel: its own hash, which it cannot contain. The parser also
    strips the quotes from string array elements, so these are blanked first to avoid mistaking them for records.
    """
    sentinel = sha2("body", 256)
    body = regexp_replace("body", _JSON_STRING_PATTERN, "$1$2$3")
    wrapped = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = col("_both")
    is_object = (size(elements) == 2) & (get(elements, 1)["seal"] == sentinel)
    error_reason = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("body").isNull(), "no_body")
        .when(is_object, when(get(elements, 0)["records"].isNull(), "no_records_array"))
        .when(
            get(from_json(wrapped, "array<string>", _STRICT_JSON), 1).contains(
                sentinel
            ),
            "no_records_array",
        )
        .otherwise("invalid_json")
    )
    parsed = from_json(
        wrapped, "array<struct<records: array<string>, seal: string>>", _STRICT_JSON
    )
    is_valid = col("fault").isNull()
    columns = {
        "records": when(is_valid, get(elements, 0)["records"]),
        "body": when(~is_valid, col("body")),
    }
    validated_df = pages_df.withColumn("_both", evaluate_once(parsed)).withColumn(
        "fault", evaluate_once(error_reason)
    )
    return validated_df.withColumns(columns).drop("_both")


def blank_string_values(record: Column | str) -> Column:
    """Blank all JSON strings except keys, since ``"12"`` and ``12`` are indistinguishable after parsing."""
    return regexp_replace(
        record, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )


def bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid pages with their original columns and ``fault``."""
    return parsed_df.filter(col("fault").isNotNull()).drop("records")


def explode_page_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into rows of ``page_id``, ``fetched_at``, 1-based ``record_no`` and the JSON ``record``."""
    records_df = parsed_df.select(
        "page_id", "fetched_at", posexplode("records").alias("record_no", "record")
    )
    return records_df.withColumn("record_no", col("record_no") + 1)
