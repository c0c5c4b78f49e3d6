"""CSV readers and writer for the registry's manually maintained worksheets."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weighbridge.sources.workspace import write_with_count

# Spreadsheet-style CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a worksheet as string columns named after its normalised headers.

    Cells and headers may span lines, so files are not splittable; export a large sheet as several files.
    Columns with a blank header contain ad hoc notes and are dropped.
    """
    df = spark.read.options(**CSV_DIALECT).csv(path, multiLine=True)
    names = [
        "" if header == f"_c{index}" else column_name(header)
        for index, header in enumerate(df.columns)
    ]
    return df.toDF(*names).drop("")


def column_name(header: str) -> str:
    """Normalise a header: collapse line breaks, lowercase, and replace non-alphanumeric characters with underscores."""
    return (
        re.sub(r"\W", "_", re.sub(r"\s*\n\s*", " ", header).lower())
        if header.strip()
        else ""
    )


def write_sheet(df: DataFrame, path: str) -> int:
    """Write spreadsheet-compatible CSV to a new directory and return the row count. Nulls become empty cells."""
    return write_with_count(df, path, "csv", **CSV_DIALECT)


def read_typed_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_sheet`. Empty strings and nulls are indistinguishable, so both become null."""
    return spark.read.options(**CSV_DIALECT).csv(path, schema, multiLine=True)
