"""Jobs for the used-oil collection programme, whose metrics come only from the used-oil worksheet."""

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import depots, registry, site_totals, spatial
from weighbridge.plans.inputs import Inputs


def used_oil_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collection centres and sum the gallons collected per county."""
    inputs = Inputs(spark, data_dir)
    return site_totals.used_oil_by_county(inputs.placed(inputs.used_oil_sheet))


def used_oil_depot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot location in each county that minimizes the transport distance for its collected oil."""
    inputs = Inputs(spark, data_dir)
    centres_df = spatial.with_grid_position(inputs.placed(inputs.used_oil_sheet))
    return depots.depot_locations(centres_df.withColumn("gallons", registry.gallons()))
