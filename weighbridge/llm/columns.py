"""Column helpers: array expressions that Spark lacks, and Arrow UDF wrappers for element-wise Python functions."""

import json
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    floor,
    from_json,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Workers flush their results after this many input bytes or array elements, regardless of Spark's batch size.
_FLUSH_THRESHOLD = 1 << 19


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would inline it into each filter and lambda using it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum, in O(n log n) operations."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also changes other letters, so it is used only on ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def map_batches(
    values: Column, func: Callable[[Iterator], Iterator], return_type: str
) -> Column:
    """Apply ``func`` to each Arrow batch of a non-null binary or array column. It must yield one result per value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            results, pending_size = [], 0
            for result, size in zip(
                func(value.as_py() for value in batch), sizes.to_pylist(), strict=True
            ):
                results.append(result)
                if (pending_size := pending_size + size) >= _FLUSH_THRESHOLD:
                    yield pa.array(results, arrow_type)
                    results, pending_size = [], 0
            if results:
                yield pa.array(results, arrow_type)

    return apply(values)


def map_text_batches(
    text: Column | str, func: Callable[[Iterator[str]], Iterator], return_type: str
) -> Column:
    """Apply :func:`map_batches` to a string column. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    utf8 = text_or_empty(text).cast("binary")
    return map_batches(
        utf8,
        lambda batch: func(value.decode(errors="replace") for value in batch),
        return_type,
    )


def map_values(
    values: Column, make_mapper: Callable[[], Callable[[Any], Any]], return_type: str
) -> Column:
    """Apply a per-value function via :func:`map_batches`. ``make_mapper`` creates the function once per batch."""
    return map_batches(values, lambda batch: map(make_mapper(), batch), return_type)


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[str], Any]],
    return_type: str,
) -> Column:
    """Apply a per-string function via :func:`map_text_batches`. ``make_mapper`` creates the function once per batch."""
    return map_text_batches(text, lambda batch: map(make_mapper(), batch), return_type)
