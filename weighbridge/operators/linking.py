"""Record linkage for related records that have no shared id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from weighbridge.functions.text import name_key, phone_key, web_key
from weighbridge.operators import graph
from weighbridge.operators.names import similar_names
from weighbridge.operators.nearest import COORDINATE_COLUMNS, nearest
from weighbridge.operators.registry import SITE_KEY, is_public
from weighbridge.operators.skew import salted_lookup
from weighbridge.sources.workspace import stage


def operator_groups(dated: DataFrame) -> DataFrame:
    """Group facilities that have ever shared a phone number or website, directly or transitively."""
    contact_keys = explode(array(phone_key(col("phone")), web_key(col("website"))))
    contacts = dated.select("facility_id", "phone", "website").distinct()
    node_contacts = stage(
        contacts.select(
            struct("facility_id").alias("node"), contact_keys.alias("contact")
        )
    )
    edges = graph.star_edges(
        node_contacts.filter(col("contact").isNotNull()), ["contact"]
    )
    components = graph.connected_components(
        node_contacts.select("node").distinct(), edges
    )
    return components.selectExpr(
        "node.facility_id", "first.facility_id AS group_id", "size AS group_size"
    )


def nearest_public_sites(facility_layer: DataFrame) -> DataFrame:
    """Find the nearest public drop-off site of the same type for each non-public site that has a county."""
    eligible_sites = facility_layer.dropna(subset=["county_name", "type_filter"])
    sites = stage(
        eligible_sites.select(
            *SITE_KEY,
            "type_filter",
            *COORDINATE_COLUMNS,
            is_public().alias("is_public"),
        )
    )
    private = sites.filter("NOT is_public")
    public = sites.filter("is_public").withColumn("target", struct(*SITE_KEY))
    matches = nearest(private, public, ["type_filter"])
    return salted_lookup(
        private, matches, [*COORDINATE_COLUMNS, "type_filter"], by="sheet_row"
    ).selectExpr(
        *SITE_KEY,
        "type_filter",
        "target.sheet AS nearest_sheet",
        "target.sheet_row AS nearest_sheet_row",
        "distance_km",
    )


def suggest_registry_rows(
    facility_info: DataFrame, facility_sheet: DataFrame
) -> DataFrame:
    """Suggest the unmatched sheet row with the most similar name for each facility whose id is not in the sheet.

    Names are deduplicated before matching and their rows are only counted, to avoid join fan-out for large chains.
    """
    name = name_key(col("facility_name")).alias("name")
    facilities = stage(facility_info.select("facility_id", "id_", name))
    sheet_rows = facility_sheet.select("sheet_row", "id_", name)
    unmatched_facilities = stage(
        _filter_unmatched_with_name(facilities, sheet_rows, "facility_id")
    )
    unmatched_sheet_names = stage(
        _filter_unmatched_with_name(sheet_rows, facilities, "sheet_row")
        .groupBy("name")
        .agg(F.min("sheet_row").alias("sheet_row"), count("*").alias("sites"))
    )
    best_matches = (
        similar_names(
            unmatched_facilities.select("name").distinct(), unmatched_sheet_names
        )
        .join(
            unmatched_sheet_names.withColumnRenamed("name", "listed_name"),
            "listed_name",
        )
        .groupBy("name")
        .agg(
            F.min(struct("distance", "sheet_row")).alias("best"),
            F.sum("sites").alias("candidates"),
        )
    )
    suggestions = salted_lookup(
        unmatched_facilities, best_matches, ["name"], by="facility_id", how="inner"
    )
    return suggestions.select(
        "facility_id", "best.sheet_row", "best.distance", "candidates"
    )


def _filter_unmatched_with_name(
    df: DataFrame, other_df: DataFrame, row_id: str
) -> DataFrame:
    return salted_lookup(
        df.dropna(subset="name"),
        other_df.select("id_").distinct(),
        ["id_"],
        row_id,
        "left_anti",
    )
