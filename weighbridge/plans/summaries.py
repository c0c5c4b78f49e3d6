"""Tonnage and rate aggregations by facility, county, material and state that feed the published tables."""

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import counties, facilities, materials
from weighbridge.plans.inputs import Inputs


def facility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute municipal solid waste (MSW) tonnage and the recycling rate per facility and year."""
    return facilities.metrics(Inputs(spark, data_dir).current)


def facility_tons_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tons diverted from landfill per facility and year."""
    return facilities.tons_diverted(Inputs(spark, data_dir).current)


def facility_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility's yearly diverted tons with its latest contact details."""
    return facilities.summaries(Inputs(spark, data_dir).current)


def allocate_to_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each report's MSW tonnage to its origins according to their reported shares."""
    current_df = Inputs(spark, data_dir).current.withColumnRenamed("id", "report_id")
    return counties.allocate(
        current_df, ["report_id", "facility_id", "year_text", "data_year"]
    )


def county_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MSW tonnage by year and county of origin, with recycling rates and a statewide subtotal."""
    return counties.summaries(Inputs(spark, data_dir).current)


def statewide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the in-state county summaries by year, excluding out-of-state tonnage."""
    return counties.statewide_metrics(county_summaries(spark, data_dir))


def recovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly uncontaminated share of the material received for recycling."""
    return materials.recovery_rates(Inputs(spark, data_dir).current)


def material_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down in-state MSW tonnage by material for each facility classification."""
    return materials.by_classification(Inputs(spark, data_dir).current)


def county_material_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the MSW tonnage of each recycled and composted material by year and county of origin."""
    return materials.by_county(Inputs(spark, data_dir).dated)
