"""Record linkage jobs for shared operators, duplicate sites and facilities with mistyped ids."""

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import duplicates, facilities, layers, linking
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR, RUN_DATE


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities by shared phone numbers and websites so staff can follow up once per operator."""
    return linking.operator_groups(Inputs(spark, data_dir).dated)


def duplicate_site_clusters(
    spark: SparkSession, data_dir: str, within_km: float = 0.25
) -> DataFrame:
    """Cluster registry rows that describe the same physical site so they can be deduplicated on the map."""
    return duplicates.site_clusters(Inputs(spark, data_dir).located(), within_km)


def match_unlisted_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registry row by fuzzy name match for each facility whose id is missing or mistyped in the sheet."""
    inputs = Inputs(spark, data_dir)
    return linking.suggest_registry_rows(
        facilities.get_latest_contacts(inputs.current), inputs.facility_sheet
    )


def nearest_drop_off_site(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Find the nearest public drop-off site of the same type for each mapped site without public drop-off."""
    inputs = Inputs(spark, data_dir)
    layer_df = layers.facility_layer(
        inputs.located(), inputs.county_index, inputs.current, year, RUN_DATE
    )
    return linking.nearest_public_sites(layer_df)
