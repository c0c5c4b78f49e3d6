"""Helpers for comparing a job's output with a DuckDB reference result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Floating-point sums depend on summation order, and two series expansions of a map projection differ by under 1 mm.
_RELATIVE, _ABSOLUTE = 1e-9, 1e-6
_ABS_TOLERANCE_BY_COLUMN = {"easting": 2e-3, "northing": 2e-3}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort by the non-float columns, then by the float columns rounded to float32."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    exact = [column for column in columns if not pa.types.is_floating(column.type)]
    rounded = [
        column.cast(pa.float32(), safe=False)
        for column in columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(order)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            values = (
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            )
            matches = np.isclose(
                *values,
                rtol=_RELATIVE,
                atol=_ABS_TOLERANCE_BY_COLUMN.get(name, _ABSOLUTE),
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        if not matches.all():
            row = int(matches.argmin())
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first {actual_col[row]} instead of {expected_col[row]}"
                f" in {actual.slice(row, 1).to_pylist()[0]}"
            )
