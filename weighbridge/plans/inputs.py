"""Input tables in a data directory and the derived views shared by most jobs."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weighbridge.operators import registry, reports
from weighbridge.operators.skew import first_per_group
from weighbridge.operators.spatial import CountyIndex
from weighbridge.sources import feed, files
from weighbridge.sources.export import read_export
from weighbridge.sources.layers import read_layer
from weighbridge.sources.sheets import read_sheet

# Tables that may be delivered in their source system's format instead of Parquet.
_RAW_FORMATS: dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]] = {
    "annual_reports": ("json", partial(read_export, file_format="json")),
    "facility_sheet": ("csv", read_sheet),
    "used_oil_sheet": ("csv", read_sheet),
    "county_boundaries": ("json", read_layer),
    "county_display_shapes": ("json", read_layer),
}


class Inputs:
    """A folder with one file or subfolder per table, such as ``annual_reports.parquet`` or ``facility_sheet.csv``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a raw input table, preferring Parquet over the source system's format."""
        base_path = f"{self.data_dir}/{name}"
        if name in _RAW_FORMATS and not files.exists(
            self.spark, f"{base_path}.parquet"
        ):
            extension, reader = _RAW_FORMATS[name]
            if files.exists(self.spark, f"{base_path}.{extension}"):
                return reader(self.spark, f"{base_path}.{extension}")
        if name == "annual_reports":
            return read_export(self.spark, f"{base_path}.parquet")
        return self.spark.read.parquet(f"{base_path}.parquet")

    @cached_property
    def export(self) -> DataFrame:
        """All records exported from the filing system."""
        return self.table("annual_reports")

    @cached_property
    def submitted(self) -> DataFrame:
        """All versions of the submitted annual reports."""
        return reports.submitted_reports(self.export)

    @cached_property
    def current(self) -> DataFrame:
        """The latest submitted report per facility and ``year_text``."""
        return reports.current_reports(self.submitted)

    @cached_property
    def dated(self) -> DataFrame:
        """Current reports that have a facility id and a four-digit year."""
        return reports.current_reports(reports.dated(self.submitted))

    @cached_property
    def feed(self) -> DataFrame:
        """Change feed pages available at the time of first access."""
        return self.table("report_pages")

    @cached_property
    def raw_pages(self) -> DataFrame:
        """Change feed pages, deduplicated by ``page_id``."""
        return first_per_group(self.feed, ["page_id"], ["page_id"])

    @cached_property
    def pages(self) -> DataFrame:
        """The parsed :attr:`raw_pages`."""
        return feed.parse_pages(self.raw_pages)

    @cached_property
    def facility_sheet(self) -> DataFrame:
        """The normalized worksheet of solid-waste facilities."""
        return registry.normalize(
            self.table("facility_sheet"), registry.FACILITIES_SHEET
        )

    @cached_property
    def used_oil_sheet(self) -> DataFrame:
        """The normalized worksheet of used-oil collection centers."""
        return registry.normalize(self.table("used_oil_sheet"), registry.USED_OIL_SHEET)

    @cached_property
    def sites(self) -> DataFrame:
        """The union of both worksheets, regardless of site status."""
        return registry.union_sheets(self.facility_sheet, self.used_oil_sheet)

    @cached_property
    def outlines(self) -> DataFrame:
        """Both sets of county boundaries, labeled by ``layer`` as ``lookup`` or the coarser ``display``."""
        lookup_df, display_df = (
            self.table(name).select(
                lit(layer).alias("layer"), "objectid", "name", "shape"
            )
            for layer, name in (
                ("lookup", "county_boundaries"),
                ("display", "county_display_shapes"),
            )
        )
        return lookup_df.unionByName(display_df)

    @cached_property
    def county_index(self) -> CountyIndex:
        """A spatial index of county boundaries for point-in-polygon lookups."""
        return CountyIndex(self.table("county_boundaries"))

    @cached_property
    def layer_fields(self) -> DataFrame:
        """Field definitions for the published tables."""
        return self.table("layer_fields")

    def located(self, sites: DataFrame | None = None) -> DataFrame:
        """Return open sites with coordinates from the given worksheet, or from both by default."""
        return registry.located(
            registry.open_sites(self.sites if sites is None else sites)
        )

    def placed(self, sites: DataFrame | None = None) -> DataFrame:
        """Return the :meth:`located` sites with ``county_name`` added."""
        return self.county_index.assign(self.located(sites))
