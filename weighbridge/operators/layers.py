"""Build the tables published as map service layers. Each stores its geometry in ``shape``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weighbridge.fields import MaterialFamily
from weighbridge.functions.geometry import GEOGRAPHIC_SRID, placeholder_point
from weighbridge.functions.projection import reproject_polygon
from weighbridge.operators import counties, facilities, materials, registry, spatial


def facility_layer(
    located_sites: DataFrame,
    county_index: spatial.CountyIndex,
    current_reports: DataFrame,
    year: int,
    run_date: date,
) -> DataFrame:
    """Build one point per site with its county, tonnage for ``year`` and latest contact details.

    The county lookup runs last because the join with the reports scans the sites twice.
    """
    matched = registry.with_reports(
        located_sites, facilities.summary_per_short_id(current_reports, year)
    )
    updated = registry.overlay_contacts(registry.with_reported_tons(matched)).drop(
        "reported"
    )
    return spatial.with_point(
        registry.with_map_fields(county_index.assign(updated), run_date)
    )


def county_layer(county_summaries: DataFrame, display_shapes: DataFrame) -> DataFrame:
    """Left join county summaries by name to their boundaries, reprojected to geographic coordinates."""
    boundaries = display_shapes.select(
        "objectid",
        "name",
        reproject_polygon(col("shape"), GEOGRAPHIC_SRID).alias("shape"),
    )
    boundaries = spatial.with_extent(boundaries)
    joined = county_summaries.join(boundaries, "name", "left")
    return joined.select(*county_summaries.columns, *boundaries.drop("name").columns)


def material_layer(current_reports: DataFrame, *families: MaterialFamily) -> DataFrame:
    """Build the yearly breakdown of the given families, renaming columns to avoid the map service's reserved words."""
    breakdown = materials.family_by_year(current_reports, *families)
    return with_placeholder_geometry(
        breakdown.withColumnsRenamed({"data_year": "year_", "percent": "percent_"})
    )


def statewide_layer(current_reports: DataFrame) -> DataFrame:
    """Build the layer of yearly statewide metrics for the dashboard."""
    return with_placeholder_geometry(counties.statewide_dashboard(current_reports))


def with_placeholder_geometry(df: DataFrame) -> DataFrame:
    """Add a placeholder ``shape`` so a non-spatial table can be published as a layer."""
    return df.withColumn("shape", placeholder_point())


def with_flat_point(layer: DataFrame) -> DataFrame:
    """Flatten a point ``shape`` into ``shape_x``, ``shape_y`` and ``shape_srid`` for consumers that need scalars."""
    return layer.withColumns(
        {f"shape_{field}": col("shape")[field] for field in ("x", "y", "srid")}
    ).drop("shape")


def align_to_layer_schema(
    layer: DataFrame, layer_fields: DataFrame, layer_name: str
) -> DataFrame:
    """Select the columns that exist in the published schema, in schema order, omitting fields that no job produces.

    ``objectid`` is also omitted: in a published table it is the map service's own row number, not a boundary id.
    """
    available = [column for column in layer.columns if column != "objectid"]
    matching_fields = layer_fields.filter(
        (col("layer_name") == layer_name) & col("field_name").isin(available)
    )
    columns = dict.fromkeys(
        name
        for _, name in sorted(
            matching_fields.select("field_id", "field_name").collect()
        )
    )
    if not columns:
        raise ValueError(
            f"The published table {layer_name} has none of the fields {', '.join(available)}"
        )
    return layer.select(*columns)
