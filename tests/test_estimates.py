from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from tests.builders import make_dataframe, rows
from tests.comparison import run_sql
from weighbridge import fields
from weighbridge.operators import sketches
from weighbridge.plans import estimates
from weighbridge.plans.inputs_sql import (
    CONFORMED_RECORDS,
    DATED_REPORTS,
    IS_DATED,
    SUBMITTED_REPORTS,
)
from weighbridge.plans.summaries_sql import unpivot_origins


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_data) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else messy_data


def query_to_dict(sql: str, data_dir: str) -> dict:
    return {
        (key1, key2): value
        for key1, key2, value in map(dict.values, run_sql(sql, data_dir).to_pylist())
    }


def test_approx_distinct_facility_counts_are_within_five_percent(spark, data_dir):
    exact = query_to_dict(
        f"""
        SELECT name, coalesce(year_text, 'all'), count(DISTINCT facility_id) FROM ({unpivot_origins(SUBMITTED_REPORTS)})
        WHERE {IS_DATED} AND share > 0 GROUP BY name, ROLLUP (year_text)
        """,
        data_dir,
    )
    estimated = {
        (origin, year): count
        for origin, year, count in rows(
            estimates.approx_facilities_per_origin(spark, data_dir)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = query_to_dict(
        f"""
        SELECT data_year, field, list(tons ORDER BY tons)
        FROM ({DATED_REPORTS}) UNPIVOT (tons FOR field IN ({", ".join(fields.TONNAGE_COLUMNS)}))
        WHERE tons > 0 GROUP BY ALL
        """,
        data_dir,
    )
    estimated = rows(estimates.approx_tonnage_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for year, column, count, *quantiles in estimated:
        values = exact[year, column]
        tolerance = 0.005 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_ids_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"hot": 70_000, "": 201, "rare": 99} | {f"edge {n}": 200 for n in range(40)}
    )
    counts.update(str(n) for n in range(200_000 - counts.total()))
    ids = [*counts.elements(), *[None] * 500]
    Random(7).shuffle(ids)
    heavy_hitters = rows(
        sketches.frequent_facilities(
            make_dataframe(spark, "facility_id string", zip(ids)), 0.001
        )
    )
    assert {facility_id for facility_id, _, _ in heavy_hitters} == {
        facility_id for facility_id, count in counts.items() if count >= 200
    }
    assert all(
        abs(estimate - counts[facility_id]) <= 100 and total == 200_000
        for facility_id, estimate, total in heavy_hitters
    )


def test_frequent_filers_are_counted_over_records_of_any_status(spark, data_dir):
    ids = run_sql(
        f"SELECT facility_id FROM ({CONFORMED_RECORDS}) WHERE facility_id IS NOT NULL",
        data_dir,
    )
    counts = Counter(ids["facility_id"].to_pylist())
    threshold = 0.001 * ids.num_rows
    heavy_hitters = rows(estimates.approx_frequent_filers(spark, data_dir))
    assert {facility_id for facility_id, _, _ in heavy_hitters} >= {
        facility_id for facility_id, count in counts.items() if count >= threshold
    }
    for facility_id, estimate, total in heavy_hitters:
        assert (
            counts[facility_id] >= threshold / 2 >= abs(estimate - counts[facility_id])
            and total == ids.num_rows
        )
