"""Aggregate sites by map grid cell and by county."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    try_divide,
)

from weighbridge.fields import UNKNOWN_COUNTY
from weighbridge.functions.numbers import total
from weighbridge.operators.facilities import TONS_DIVERTED
from weighbridge.operators.registry import USED_OIL_SHEET, gallons, is_public
from weighbridge.operators.skew import exact_medians
from weighbridge.sources.workspace import stage


def map_grid(facility_layer: DataFrame, zoom_levels: Sequence[int]) -> DataFrame:
    """Aggregate in-state sites into one row per non-empty grid cell at each zoom level, given in cells per degree."""
    zoom = col("cells_per_degree")
    return (
        facility_layer.filter(col("county_name").isNotNull())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            floor(col("longitude") * zoom).cast("int").alias("cell_x"),
            floor(col("latitude") * zoom).cast("int").alias("cell_y"),
        )
        .agg(
            count("*").alias("sites"),
            count_if(col("type_filter") == "Recycling Facility").alias(
                "recycling_sites"
            ),
            count_if(col("sheet") == USED_OIL_SHEET).alias("used_oil_sites"),
            avg("latitude").alias("mean_latitude"),
            avg("longitude").alias("mean_longitude"),
            F.sum(TONS_DIVERTED).alias("tons_diverted"),
        )
    )


def used_oil_by_county(sites_with_county: DataFrame) -> DataFrame:
    """Compute each county's used-oil site counts, total and median gallons, and share of statewide gallons."""
    county = coalesce("county_name", lit(UNKNOWN_COUNTY)).alias("county_name")
    site_columns = [
        county,
        "sheet_row",
        gallons().alias("gallons"),
        is_public().alias("is_public"),
    ]
    sites = stage(sites_with_county.select(*site_columns))
    county_totals = sites.groupBy("county_name").agg(
        count("*").alias("sites"),
        count("gallons").alias("sites_reporting"),
        count_if("is_public").alias("public_sites"),
        total("gallons").alias("gallons"),
    )
    medians = exact_medians(sites, ["county_name"], "gallons", "sheet_row")
    medians = medians.selectExpr("county_name", "median AS median_gallons")
    statewide_gallons = sites.agg(total("gallons")).scalar()
    return county_totals.join(medians, "county_name", "left").withColumn(
        "share_of_state", try_divide("gallons", statewide_gallons)
    )
