"""Approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import reports, sketches
from weighbridge.plans.inputs import Inputs
from weighbridge.sources.store import Store


def approx_facilities_per_origin(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct count of facilities reporting waste from each origin, using stored mergeable sketches."""
    yearly_sketches = sketches.origin_sketches(Inputs(spark, data_dir).submitted)
    return sketches.facility_estimates(
        Store(spark, output).save("origin_sketches", yearly_sketches)
    )


def approx_tonnage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of every tonnage field, for use as plausibility limits in data entry."""
    return sketches.tonnage_quantiles(Inputs(spark, data_dir).dated)


def approx_frequent_filers(
    spark: SparkSession, data_dir: str, fraction: float = 0.001
) -> DataFrame:
    """Find heavy-hitter facility ids in the source, such as placeholders or ids resubmitted by faulty software."""
    return sketches.frequent_facilities(
        reports.conform(Inputs(spark, data_dir).export), fraction
    )
