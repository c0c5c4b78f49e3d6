"""Recover tonnage missing from the published figures because a report has no facility id or origins.

These jobs only write suggestions to their own tables. They do not modify the reports or the published tables.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weighbridge.models import origins, orphans
from weighbridge.operators import counties
from weighbridge.operators.reports import FACILITY_YEAR
from weighbridge.plans.inputs import Inputs
from weighbridge.session import run_concurrently
from weighbridge.sources.store import Store
from weighbridge.sources.workspace import stage

log = logging.getLogger(__name__)


def _overwrite_tables(store: Store, **tables: DataFrame) -> None:
    run_concurrently(
        store.spark,
        *(partial(store.table(name).replace, df) for name, df in tables.items())
    )


def relink_orphan_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the facility for each report without a facility id, and for held-out reports as an evaluation.

    Writes the links with their evidence, the unlinked orphans for manual review, and the effect on statewide tonnage.
    """
    submitted_df = Inputs(spark, data_dir).submitted
    store = Store(spark, output)
    links_df = stage(orphans.link(stage(orphans.build_match_keys(submitted_df))))
    orphans_df = links_df.filter(col("split") == orphans.ORPHAN).select(
        "id", "linked_facility_id", "score", "evidence"
    )
    linked_df = orphans_df.filter("linked_facility_id IS NOT NULL")
    unlinked_df = orphans_df.filter("linked_facility_id IS NULL")
    details_df = submitted_df.select(
        "id", "year_text", "facility_name", "phone", "website", "classification"
    )
    _overwrite_tables(
        store,
        orphan_links=linked_df,
        unlinked_orphans=details_df.join(unlinked_df, "id", "left_semi").distinct(),
        relinked_statewide_tons=orphans.statewide_effect(submitted_df, linked_df),
        orphan_link_evaluation=orphans.evaluate(links_df),
    )
    log.info(
        "Links of held-out reports: %s",
        store.table("orphan_link_evaluation").read().first().asDict(),
    )
    return links_df.drop("score", "evidence")


def estimate_missing_origins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute origin shares for each report without origins, and for held-out reports as an evaluation.

    Writes the imputed tonnage per county and year.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    examples_df, home_counties_df = run_concurrently(
        spark,
        partial(stage, origins.build_examples(inputs.dated)),
        partial(
            stage, origins.home_counties(inputs.facility_sheet, inputs.county_index)
        ),
    )
    estimates_df = stage(origins.estimate(examples_df, home_counties_df))
    origin_names = counties.origin_names(inputs.dated)
    imputed_tons_df = origins.compute_imputed_tons(estimates_df, origin_names)
    _overwrite_tables(
        store,
        regained_origin_tons=imputed_tons_df,
        origin_evaluation=origins.evaluate(estimates_df),
    )
    log.info(
        "Origins of held-out reports: %s",
        store.table("origin_evaluation").read().first().asDict(),
    )
    output_columns = (
        "id",
        *FACILITY_YEAR,
        "split",
        "origin",
        "reported_share",
        "estimated_share",
    )
    return origins.unpivot_by_origin(estimates_df, origin_names).select(*output_columns)
