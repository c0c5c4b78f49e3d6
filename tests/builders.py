"""Builders for small test input tables. All facilities, places and phone numbers in the tests are fictional."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weighbridge import fields
from weighbridge.functions.measures import REGION_METRICS
from weighbridge.sources.export import build_export_schema

ASH, BIG_ELM, YEW = COUNTIES = ("ash_county__c", "big_elm_county__c", "yew_county__c")
DROP_OFF_COLUMN = "accept_material_dropped_off_by_the_public"
GALLONS_COLUMN = "gallons_of_used_oil_collected_for_recycling_last_year"

_COLUMN_ALIASES = {
    "status": "status__c",
    "classification": "classifications__c",
    "name": "facility_name__c",
    "phone": "facility_phone_number__c",
    "website": "facility_website__c",
    "drop_off": "are_materials_accepted_for_drop_off__c",
    "msw": "municipal_solid_waste__c",
    "contamination": "annual_recycling_contamination_rate__c",
    "ash": ASH,
    "elm": BIG_ELM,
    "out_of_state": "out_of_state__c",
    "recycled": "combined_total_of_material_recycled__c",
    "composted": "total_materials_sent_to_composting__c",
    "digested": "total_material_managed_by_adc__c",
    "landfilled": "municipal_waste_in_state_in_tons__c",
    "paper": "total_paper_materials_recycled__c",
    "glass": "total_glass_materials_recycled__c",
}
_SITE_COLUMNS = (
    *(
        "id_",
        "facility_name",
        "status",
        "class",
        "facility_type",
        "address",
        "city",
        "phone_no_",
        "website",
    ),
    *(DROP_OFF_COLUMN, "latitude", "longitude_"),
)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RINGS_TYPE = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
_BOUNDARY_FIELDS = {
    "objectid": pa.int64(),
    "name": pa.string(),
    "shape": pa.struct({"rings": _RINGS_TYPE, "srid": pa.int32()}),
}


def _sheet_schema(columns: Iterable[str]) -> pa.Schema:
    return pa.schema({"sheet_row": pa.int64(), **dict.fromkeys(columns, pa.string())})


SCHEMAS = {
    "annual_reports": to_arrow_schema(build_export_schema(COUNTIES)),
    "report_pages": pa.schema(
        {
            "page_id": pa.int64(),
            "fetched_at": _TIMESTAMP_TYPE,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
    "facility_sheet": _sheet_schema(
        [
            *_SITE_COLUMNS,
            "tons_of_material_diverted_from_landfills_last_year",
            "unnamed",
        ]
    ),
    "used_oil_sheet": _sheet_schema(
        [
            *("type" if name == "class" else name for name in _SITE_COLUMNS),
            GALLONS_COLUMN,
        ]
    ),
    "county_boundaries": pa.schema(_BOUNDARY_FIELDS),
    "county_display_shapes": pa.schema(_BOUNDARY_FIELDS),
    "layer_fields": pa.schema(
        {"field_id": pa.int64(), "layer_name": pa.string(), "field_name": pa.string()}
    ),
    "trigger_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "publish_time": _TIMESTAMP_TYPE,
            "message_data": pa.string(),
        }
    ),
}
PUBLISHED_FIELDS = {
    "facilities": """
        objectid id_ facility_name facility_type type_filter class status county_name address opening_hours phone_no_
        website accept_material_dropped_off_by_ latitude longitude tons_of_material_diverted_from_
        tons_recycled_at_recycle_fac gallons_of_used_oil_collected_f last_updated shape
    """.split(),
    "counties": [
        "objectid",
        "name",
        "data_year",
        *(f"county_wide_{metric}" for metric in REGION_METRICS),
        "shape",
    ],
    "materials_recycled": ["year_", "material", "amount", "percent_", "shape"],
    "materials_composted": ["year_", "material", "amount", "percent_", "shape"],
    "statewide": [
        "data_year",
        *(f"statewide_{metric}" for metric in REGION_METRICS),
        "shape",
    ],
}

_ids = count(1000)


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def report(
    facility: str | None = "SW01",
    year: str | None = "2025",
    modified: str | None = "2026-02-01",
    tons: Sequence[float | None] = (),
    record_type: str | None = "Annual Report",
    **overrides,
) -> dict:
    """Build a submitted annual report. ``tons`` lists the recycled, composted, digested and landfilled amounts."""
    return {
        "id": next(_ids),
        "facility__r": {"solid_waste_facility_id_number__c": facility},
        "status__c": "Submitted",
        "recordtype": {"name": record_type},
        "lastmodifieddate": parse_utc_timestamp(modified),
        "calendar_year__c": year,
        "classifications__c": "Recycling",
        "facility_name__c": f"Facility {facility}",
        "municipal_solid_waste__c": 100,
        **{
            _COLUMN_ALIASES[name]: value
            for name, value in zip(
                ("recycled", "composted", "digested", "landfilled"), tons
            )
        },
        **{_COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()},
    }


def make_feed_record(row: dict) -> dict:
    """Convert an export row to a feed record, using the source system's field name casing."""
    source_names = {
        fields.column_for(label): fields.exported_name(label)
        for label in fields.REQUIRED_LABELS
    } | {
        "recordtype": "RecordType",
        "lastmodifieddate": "LastModifiedDate",
        "solid_waste_facility_id_number__c": "Solid_Waste_Facility_ID_Number__c",
    }

    def serialize(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%dT%H:%M:%S.000%z")
        return make_feed_record(value) if isinstance(value, dict) else value

    return {
        source_names.get(
            k, k.title().replace("__C", "__c").replace("__R", "__r")
        ): serialize(v)
        for k, v in row.items()
    }


def make_page(
    page_id: int, *rows: dict, fetched: str = "2026-07-01", status: int = 200
) -> dict:
    body = json.dumps(
        {
            "totalSize": len(rows),
            "done": True,
            "records": [make_feed_record(row) for row in rows],
        }
    )
    return {
        "page_id": page_id,
        "fetched_at": parse_utc_timestamp(fetched),
        "http_status": status,
        "body": body,
    }


def make_site(
    row: int, id_: str | None = None, at: tuple = (-111.5, 40.5), **overrides
) -> dict:
    """Build a sheet row for an open site. ``at`` is (longitude, latitude) and defaults to a point in Ash County."""
    longitude, latitude = (None if value is None else str(value) for value in at)
    return {
        "sheet_row": row,
        "id_": id_,
        "status": "Open",
        "longitude_": longitude,
        "latitude": latitude,
        **overrides,
    }


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Build a clockwise polygon ring from a bounding box."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def make_boundary(
    objectid: int, name: str | None, *rings: Sequence[tuple], srid: int | None = 4326
) -> dict:
    points = [ring and [{"x": x, "y": y} for x, y in ring] for ring in rings]
    return {
        "objectid": objectid,
        "name": name,
        "shape": {"rings": points, "srid": srid} if rings else None,
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for two default counties and the published fields."""
    published = [
        (layer, name) for layer, names in PUBLISHED_FIELDS.items() for name in names
    ]
    defaults = {
        "county_boundaries": [
            make_boundary(1, "ASH", make_box_ring(-112, 40, -111, 41)),
            make_boundary(2, "BIG ELM", make_box_ring(-111, 40, -110, 41)),
        ],
        "county_display_shapes": [
            make_boundary(
                1, "Ash County", make_box_ring(420e3, 4430e3, 500e3, 4540e3), srid=26912
            )
        ],
        "layer_fields": [
            dict(zip(SCHEMAS["layer_fields"].names, (n, *f)))
            for n, f in enumerate(published)
        ][::-1],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist((defaults | tables).get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_dataframe(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples without starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])
