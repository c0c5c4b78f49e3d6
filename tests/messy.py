"""Generate a small synthetic dataset of edge cases. All data, including the malformed pages, is made up for the tests.

Values are sampled from short lists to produce duplicate keys, tied timestamps and sums that cancel out. Numbers are
exactly representable in binary floating point, so sums do not depend on aggregation order.
"""

from base64 import b64encode
from datetime import timedelta, timezone
from math import inf, isfinite, nan
from pathlib import Path
from random import Random

from tests.builders import (
    COUNTIES,
    DROP_OFF_COLUMN,
    GALLONS_COLUMN,
    make_box_ring,
    parse_utc_timestamp,
    make_boundary,
    make_page,
    report,
    make_site,
    write_tables,
)
from weighbridge import fields

_EDGE_CASE_FACILITIES = ["SW1007", "sw0003", "SW0000", "", "S", "É𝒳ü9", None]
_FACILITIES = [
    *(f"SW{n:04d}" for n in range(1, 26)),
    *["SW0007"] * 12,
    *_EDGE_CASE_FACILITIES,
]
_EDGE_CASE_YEARS = [
    " 2024",
    "2025 ",
    "2025\n",
    "+2024",
    "2023.0",
    "٢٠٢٤",
    "",
    "2052",
    "2019",
]
_YEARS = [*map(str, range(2021, 2026))] * 8 + _EDGE_CASE_YEARS
_TIMES = [
    *(
        f"{year}-{day}"
        for year in (2024, 2025, 2026)
        for day in ("03-31T23:59:59", "04-01", "05-19T23:00", "06-01")
    ),
    *(
        "2026-03-01T23:40",
        "2026-03-02T00:10",
        "2026-03-02T00:40:01",
        "2026-03-02T00:45",
        "1969-12-31T23:59",
        None,
    ),
]
_EDGE_CASE_NAMES = ['The "Pit",\nInc.', " Côte \\ Tip ", "Z", "ZZ", "", "…", None]
_NAMES = ["Oak Yard", "oak yard", "Oak Yards", "Oak-Yurt", *_EDGE_CASE_NAMES]
_CLASSES = [
    *["Recycling"] * 3,
    "Recycling Facility Non-Permitted",
    *["Composts"] * 2,
    "Class 1",
    "recycling",
    None,
]
_PHONES = [None] * 150 + [
    "",
    "call us",
    "(100) 555-0101",
    "1005550101",
    "100.555.0102",
    "1-100-555-0101",
]
_WEBSITES = [None] * 150 + ["", "none", " A.example ", "a.example", "b.example"]
_TONS = [None, None, 0, -0.0, 1, 4, 8, 8, 16, 32, 80, 16_000, -8, nan, inf, -inf]
_PERCENTS = [None, None, 0, 0, 25, 50, 50, 75, 100, 100, 150, -25, nan]
_LONGITUDES = [
    "-111.5",
    "-111.501",
    "-111.25",
    "-111",
    "-110.5",
    " -110.25 ",
    "-1.1175e2",
    "-109.5",
    "111.5",
    "40.5",
]
_LATITUDES = ["40.5", "40.501", "40.503", "40.25", "+40.75", "41", "40.", "-111.5"]
_INVALID_COORDINATES = [
    None,
    "",
    "  ",
    "0",
    "-0.0",
    "NaN",
    "Infinity",
    "40,7",
    "40.5d",
    "0x28",
    "1e400",
    "1e300",
    "91",
    "\t40.5",
]


def _random_report(rng: Random, **overrides) -> dict:
    choice = rng.choice
    row = report(
        choice(_FACILITIES),
        None if rng.random() < 0.01 else choice(_YEARS),
        choice(_TIMES),
        record_type=choice(["Annual Report"] * 20 + ["Application", None]),
        status=choice(["Submitted"] * 20 + ["Withdrawn", "submitted", None]),
        classification=choice(_CLASSES),
        name=choice(_NAMES[:1] * 10 + _NAMES),
        phone=choice(_PHONES),
        website=choice(_WEBSITES),
        drop_off=choice(["Yes", "No", "", None]),
        **{column: choice(_PERCENTS) for column in fields.percent_columns(COUNTIES)},
        **overrides,
    )
    tonnage_rng = Random(0) if rng.random() < 0.3 else rng
    return row | {
        column: tonnage_rng.choice(_TONS) for column in fields.TONNAGE_COLUMNS
    }


def _change(rng: Random) -> dict:
    row = _random_report(
        rng,
        id=rng.choice([None, *range(460, 520)]),
        new_county__c=25,
        total_foam_recycled__c=2,
    )
    if row["lastmodifieddate"]:
        row["lastmodifieddate"] = row["lastmodifieddate"].astimezone(
            timezone(timedelta(hours=rng.choice([0, -7])))
        )
    return {
        name: value
        for name, value in row.items()
        if not isinstance(value, float) or isfinite(value)
    }


def _pages(rng: Random) -> list[dict]:
    fetch_times = ["2026-07-01T23:59", "2026-07-02"]
    valid_pages = [
        make_page(
            n, *(_change(rng) for _ in range(n % 9)), fetched=rng.choice(fetch_times)
        )
        for n in range(30)
    ]
    body = valid_pages[5]["body"]
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        body + "]",
        f"[{body}]",
        '{"records": {}}',
        '{"records": null}',
        "{}",
    ]
    return [
        *valid_pages,
        *valid_pages[3:6],
        *(
            make_page(100 + n, fetched="2026-07-03") | {"body": text}
            for n, text in enumerate(malformed_bodies)
        ),
        make_page(200, _change(rng), status=503),
        make_page(201) | {"body": '{"records": [null, 7, [], {}]}'},
    ]


def _random_site(rng: Random, row_number: int) -> dict:
    choice = rng.choice
    cells = {
        "status": choice(["Open"] * 6 + ["OPEN", "open", "Open ", "Closed", None]),
        "facility_name": choice(_NAMES),
        "facility_type": choice(
            ["Recycling Facility", "Recycling Facility - MRF", "Landfill", "", None]
        ),
        "phone_no_": choice(_PHONES[-8:]),
        "address": choice(["007 Main St", "a\\", '"', "x\r\ny", "#1", "null", None]),
        DROP_OFF_COLUMN: choice(["Yes", "yes", "No", None]),
        GALLONS_COLUMN: choice(
            ["1,024", " 16 ", "0", "-8", "2.5", "12 est.", "", None]
        ),
    }
    coordinates = [
        choice(_INVALID_COORDINATES if rng.random() < 0.12 else candidates)
        for candidates in (_LONGITUDES, _LATITUDES)
    ]
    return make_site(
        row_number,
        choice([*map(str, range(1, 16)), "7", "07", "7.0", "", "TBD", None]),
        coordinates,
        **cells,
    )


def write(data_dir: Path, seed: int = 1) -> str:
    """Generate the input tables and write them to `data_dir`."""
    rng = Random(seed)
    reports = [_random_report(rng, id=n) for n in range(-3, 500)]
    commands = [
        b"facility updates",
        b"validate",
        b"Validate",
        b"validate\n",
        b"",
        b"\xff\xfe",
        "é".encode(),
    ]
    messages = [
        *(b64encode(command).decode() for command in commands),
        "dmFsaWRhdGU",
        "dmFs aWRhdGU=",
        "====",
        None,
    ]
    concave_ring = [
        (-111, 40),
        (-111, 41),
        (-110, 41),
        (-110.5, 40.5),
        (-110, 40),
        (-111, 40),
    ]
    interior_ring = make_box_ring(-111.375, 40.125, -111.125, 40.375)
    return write_tables(
        data_dir,
        annual_reports=[
            *reports,
            *rng.choices(reports, k=40),
            report(id=600) | {"facility__r": None},
        ],
        report_pages=_pages(rng),
        facility_sheet=[_random_site(rng, row_number) for row_number in range(-2, 200)],
        used_oil_sheet=[_random_site(rng, row_number) for row_number in range(100)],
        county_boundaries=[
            make_boundary(
                3, "ASH", make_box_ring(-112, 40, -111, 41), interior_ring[::-1]
            ),
            make_boundary(
                2,
                "BIG-ELM O'DELL",
                concave_ring,
                make_box_ring(-109.75, 40, -109.25, 40.625),
            ),
            make_boundary(1, "YEW", make_box_ring(-112, 40.625, -111.625, 41)),
            make_boundary(4, None, make_box_ring(-109.75, 40.6875, -109.25, 41.5)),
            make_boundary(5, "NOWHERE"),
        ],
        county_display_shapes=[
            make_boundary(
                1, "Ash County", make_box_ring(420e3, 4430e3, 500e3, 4540e3), srid=26912
            ),
            make_boundary(2, "Ash County", make_box_ring(-112, 40, -111, 41)),
            make_boundary(3, "Big Elm County", make_box_ring(0, 0, 1, 1), srid=3857),
            make_boundary(
                4,
                "Out of State",
                [(430e3, 4430e3), (None, 4440e3), (440e3, 4450e3)],
                None,
                srid=26912,
            ),
            make_boundary(
                5, "yew county", make_box_ring(-112, 40, -111, 41), srid=None
            ),
            make_boundary(6, "Yew County"),
        ],
        trigger_messages=[
            {
                "message_id": n,
                "publish_time": parse_utc_timestamp(f"2026-0{1 + n % 2}-01T23:30"),
                "message_data": messages[n % 11],
            }
            for n in [*range(44), 0, 1, 1]
        ],
    )
