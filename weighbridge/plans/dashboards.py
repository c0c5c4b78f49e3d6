"""Tables for the dashboard's drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import counties, dashboards
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR


def county_waste_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly origin-destination matrix of recycled and landfilled waste by county."""
    inputs = Inputs(spark, data_dir)
    return dashboards.waste_flows(inputs.dated, inputs.placed(inputs.facility_sheet))


def top_facilities_per_county(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank each county's top facilities by diverted tonnage, to show how much the county depends on them."""
    return dashboards.top_facilities(Inputs(spark, data_dir).dated, count)


def county_change_drivers(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR, count: int = 5
) -> DataFrame:
    """Return the facilities with the largest year-over-year tonnage changes for each county."""
    return dashboards.change_drivers(Inputs(spark, data_dir).dated, year, count)


def county_rate_trends(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute each county's yearly recycling rate, rank and three-year pooled rate."""
    return dashboards.rate_trends(
        counties.summaries(Inputs(spark, data_dir).current), year
    )


def diversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of tonnage, facility counts and rates over year, classification and origin."""
    return dashboards.diversion_cube(Inputs(spark, data_dir).dated)
