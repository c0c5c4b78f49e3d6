"""Reader for polygon layers exported by a map service as JSON documents with a list of features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, transform, when

from weighbridge.functions.geometry import polygon, vertex

FEATURE_DOCUMENT_SCHEMA = """
    features array<struct<
        attributes: struct<objectid: bigint, name: string>,
        geometry: struct<srid: int, rings: array<array<array<double>>>>
    >>
"""


def read_layer(
    spark: SparkSession, path: str, one_document_per_file: bool = False
) -> DataFrame:
    """Read ``objectid``, ``name`` and ``shape`` from JSON with one document per line or per file."""
    raw_df = spark.read.json(
        path,
        schema=FEATURE_DOCUMENT_SCHEMA,
        multiLine=one_document_per_file,
        mode="FAILFAST",
    )
    geometry = col("geometry")
    rings = transform(
        geometry.rings,
        lambda ring: transform(ring, lambda xy: vertex(get(xy, 0), get(xy, 1))),
    )
    return raw_df.select(inline("features")).select(
        "attributes.objectid",
        "attributes.name",
        when(geometry.isNotNull(), polygon(rings, geometry.srid)).alias("shape"),
    )
