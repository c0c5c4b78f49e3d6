"""Reader for the filing system's wide export, which has one row per record regardless of type or status."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lower, trim
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from weighbridge import fields
from weighbridge.operators.reports import require_columns, resolve_columns
from weighbridge.sources.records import with_export_columns

FORMATS = ("parquet", "json")

_RECORD_FIELDS = {
    "id": LongType(),
    "facility__c": LongType(),
    "facility__r": StructType(
        [StructField("solid_waste_facility_id_number__c", StringType())]
    ),
    "status__c": StringType(),
    "recordtype": StructType([StructField("name", StringType())]),
    "recordtypeid": StringType(),
    "lastmodifieddate": TimestampType(),
    "calendar_year__c": StringType(),
    "classifications__c": StringType(),
    "facility_name__c": StringType(),
    "facility_phone_number__c": StringType(),
    "facility_website__c": StringType(),
    "are_materials_accepted_for_drop_off__c": StringType(),
    "comments__c": StringType(),
}


def build_export_schema(county_columns: Iterable[str]) -> StructType:
    """Build the export schema for the given county share columns."""
    types = _RECORD_FIELDS | dict.fromkeys(
        fields.number_columns(county_columns), DoubleType()
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read an export from Parquet, or from JSON Lines with case-insensitive keys.

    The schema is merged across all files or records, so county columns present in only some are kept. Pass a schema
    from :func:`build_export_schema` to set the columns explicitly. In both cases, required fields missing from the
    entire export raise a single ``MissingColumnsError``, and a line that is not a JSON object fails the job instead of
    producing an empty row.
    """
    if file_format not in FORMATS:
        raise ValueError(f"Exports are {' or '.join(FORMATS)}, not {file_format}")
    if file_format == "parquet":
        export_df = spark.read.parquet(path, mergeSchema=True)
        resolve_columns(export_df.schema)
        return spark.read.schema(schema).parquet(path) if schema else export_df
    records_df = spark.read.text(path).toDF("record").filter(trim("record") != "")
    present_fields = _find_present_fields(records_df)
    require_columns(present_fields)
    schema = schema or build_export_schema(
        sorted(fields.county_columns(present_fields))
    )
    return with_export_columns(records_df, schema, strict=True).drop("record", "fields")


def _find_present_fields(df: DataFrame) -> set[str]:
    """Return the lowercase paths of the known fields and county columns present in at least one record."""
    base_schema = build_export_schema([])
    nested = {
        field.name: field.dataType.names
        for field in base_schema
        if isinstance(field.dataType, StructType)
    }
    paths = [
        *base_schema.names,
        *(f"{name}.{child}" for name, children in nested.items() for child in children),
    ]
    subkeys = (
        f"nvl(transform(json_object_keys(it['{name}']), key -> '{name}.' || key), array())"
        for name in nested
    )
    parsed = from_json(lower("record"), "map<string, string>", {"mode": "FAILFAST"})
    keys_df = df.select(parsed.alias("it")).selectExpr(
        f"explode(concat(map_keys(it), {', '.join(subkeys)})) AS key"
    )
    key_filter = col("key").isin(paths) | col("key").contains(
        fields.COUNTY_COLUMN_MARKER
    ) & ~col("key").contains(".")
    return {row.key for row in keys_df.filter(key_filter).distinct().collect()}
