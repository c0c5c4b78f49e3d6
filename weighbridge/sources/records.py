"""Parsing for JSON records from the filing system's change feed and exports.

Values are read as strings and then cast individually, so one malformed value does not affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lower
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.functions.numbers import decimal_number
from weighbridge.functions.times import parse_instant

_JSON_OBJECT_SCHEMA = "map<string, string>"


def parse_record_fields(record: Column | str) -> Column:
    """Parse a JSON record into a map of field name to string value, including fields newly added to the form."""
    return from_json(record, _JSON_OBJECT_SCHEMA)


def with_export_columns(
    records_df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse the JSON in ``record`` and add the export columns and a ``fields`` map.

    Keys are case-insensitive; missing or malformed values become null. If ``strict``, a record that is not a JSON
    object fails the job. Map lookups are linear scans, so they are used only for the few non-numeric fields. The many
    numeric fields are unaffected by case and are parsed directly into columns from a lowercased copy of the record.
    """
    numeric_ddl = ", ".join(
        f"`{f.name.lower()}` string"
        for f in schema
        if isinstance(f.dataType, NumericType)
    )
    options = {"mode": "FAILFAST" if strict else "PERMISSIVE"}
    return (
        records_df.withColumn(
            "_numbers", evaluate_once(from_json(lower("record"), numeric_ddl, options))
        )
        .withColumn("fields", evaluate_once(parse_record_fields("record")))
        .withColumn("_keys", evaluate_once(expr(_lowercase_keys_sql("fields"))))
        .select(*records_df.columns, "fields", *map(_extract_typed_column, schema))
    )


def _lowercase_keys_sql(map_sql: str) -> str:
    return f"transform(map_keys({map_sql}), key -> lower(key))"


def _field_value_sql(map_sql: str, keys_sql: str, field: StructField) -> str:
    return f"get(map_values({map_sql}), int(array_position({keys_sql}, '{field.name.lower()}')) - 1)"


def _try_cast_sql(value_sql: str, field: StructField) -> str:
    return f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _extract_typed_column(field: StructField) -> Column:
    value_sql = _field_value_sql("fields", "_keys", field)
    match field.dataType:
        case DoubleType():
            return decimal_number(col(f"_numbers.`{field.name.lower()}`")).alias(
                field.name
            )
        case NumericType():
            return expr(_try_cast_sql(f"_numbers.`{field.name.lower()}`", field))
        case TimestampType():
            return parse_instant(expr(value_sql)).alias(field.name)
        case StructType() as struct_type:
            map_sql = f"from_json({value_sql}, '{_JSON_OBJECT_SCHEMA}')"
            casts = ", ".join(
                _try_cast_sql(
                    _field_value_sql(map_sql, _lowercase_keys_sql(map_sql), f), f
                )
                for f in struct_type
            )
            return expr(
                f"if({value_sql} IS NULL, NULL, struct({casts})) AS `{field.name}`"
            )
    return expr(_try_cast_sql(value_sql, field))
