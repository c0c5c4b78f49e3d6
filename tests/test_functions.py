from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from tests.builders import make_dataframe, parse_utc_timestamp, rows
from weighbridge import fields
from weighbridge.functions import arrays, labels, numbers, text, times
from weighbridge.operators.triggers import decode_command

CASES = {
    text.parse_year: {
        "2023": 2023,
        " 2023\t": 2023,
        "+2023": 2023,
        "0024": 24,
        "2023.0": -1,
        "": -1,
        "٢٠٢٣": -1,
        "1234567890": -1,
        None: None,
    },
    text.is_calendar_year: {"2023": True, "2023\n": False, "٢٠٢٣": False, "23": False},
    text.short_id: {
        "SW0120": "120",
        "SW1234": "234",
        "SW0000": "",
        "S": "",
        None: None,
    },
    text.title_case: {
        "CINDER-TOR": "Cinder-Tor",
        "O'DELL 2ND": "O'Dell 2Nd",
        "ÉLAN  vale": "Élan  Vale",
        "": "",
    },
    text.name_key: {"Côte & Sons, Inc.": "ctesonsinc", "…": None},
    text.phone_key: {
        "(100) 555-0101": "1005550101",
        "1-100-555-0101": None,
        "call us": None,
    },
    text.web_key: {" A.Example ": "a.example", "none": None},
    numbers.decimal_number: {
        " -40.5 ": -40.5,
        ".5": 0.5,
        "4e1": 40,
        **dict.fromkeys(["40,7", "4d", "NaN", "1e999"]),
    },
    numbers.amount: {"1,234.5": 1234.5, "12 est.": None, "": None},
    labels.material_label: {
        "Total_Corrugated_Boxes_received__c": "Corrugated Boxes",
        "Combined_Total_of_Material_Received__c": "Combined Total of Material Received",
        "Total_Paper_Materials_recycled__c": "Paper and Paperboard",
        "Total_Paper_and_Paperboard_receiced_C__c": "Paper and Paperboard",
        "Total_Other_CM_received__c": "Other Compostable Material",
        "Total_Materials_recycled__c": "Materials",
    },
    labels.type_filter: {
        "Recycling Facility - MRF": "Recycling Facility",
        "Landfill": "Landfill",
        None: None,
    },
    times.parse_instant: {
        "2026-07-06T11:07:55.000-0700": parse_utc_timestamp("2026-07-06T18:07:55"),
        "2026-07-06T11:07:55Z": parse_utc_timestamp("2026-07-06T11:07:55"),
        "2026-07-06T11:07:55": None,
        "2026-02-30T11:07:55.000+0000": None,
    },
    times.utc_instant: {
        "2022-01-01": parse_utc_timestamp("2022-01-01"),
        "2022-01-01T10:00:00.000+0100": parse_utc_timestamp("2022-01-01T09:00"),
    },
    decode_command: {
        "dmFsaWRhdGU=": "validate",
        "": "",
        "dmFsaWRhdGU": None,
        "//4=": None,
        "====": None,
        "A===": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    df = make_dataframe(spark, "text string", [(value,) for value in CASES[function]])
    assert (
        dict(rows(df.select("text", function(col("text")).alias("result"))))
        == CASES[function]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_infinity_with_numerator_sign(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = [
        (6, 3, 2),
        (5, 0, inf),
        (5, -0.0, inf),
        (-5, 0, -inf),
        (0, 0, None),
        (None, 0, None),
        (inf, inf, None),
    ]
    df = make_dataframe(session, "a double, b double, expected double", cases)
    for expected, actual in rows(
        df.select("expected", numbers.divide(col("a"), col("b")))
    ):
        assert actual == expected


def test_non_finite_numbers_become_null(spark):
    df = make_dataframe(spark, "x double", [(nan,), (inf,), (-inf,), (None,), (-2,)])
    assert rows(df.select(numbers.finite_or_null(col("x")))) == [(None,)] * 4 + [(-2,)]


def test_weeks_start_on_monday_in_utc(spark):
    df = make_dataframe(
        spark,
        "at timestamp",
        [
            (parse_utc_timestamp("2026-03-01T23:59:59"),),
            (parse_utc_timestamp("2026-03-02"),),
        ],
    )
    assert rows(df.select(times.week_start(col("at")))) == [
        (date(2026, 2, 23),),
        (date(2026, 3, 2),),
    ]


def test_name_at_preserves_special_characters(spark):
    names = ["${home}", "a\\b", "it's"]
    assert rows(
        spark.range(3).select(arrays.name_at(names, col("id").cast("int")))
    ) == [(name,) for name in names]


def test_labels_map_to_exported_column_names():
    assert (
        fields.exported_name("Municipal Waste In-State (in Tons)")
        == "Municipal_Waste_In_State_in_Tons__c"
    )
    assert (
        fields.exported_name("Total Material managed by AD/C")
        == "Total_Material_managed_by_ADC__c"
    )
    assert (
        fields.column_for("Combined Total Material for Composting")
        == "combined_total_material_for_compostion__c"
    )
