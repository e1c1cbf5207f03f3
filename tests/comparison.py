"""Helpers for comparing Spark and DuckDB results on the same landing directory."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.sources.landing import SCHEMAS


def query_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return _strip_timezones(result).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    rounding_steps: Mapping[str, float] | None = None,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits.

    A mean at a rounding tie can round either way depending on summation order, so a few values in the
    columns listed in `rounding_steps` may differ by one rounding step.
    """
    actual, expected = _strip_timezones(actual), _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    left = _sort_for_comparison(actual, double_columns)
    right = _sort_for_comparison(expected, double_columns)
    for name in actual.column_names:
        assert (
            left[name].is_null().equals(right[name].is_null())
        ), f"nulls differ in {name}"
        if name not in double_columns:
            assert left[name].equals(right[name]), f"values differ in {name}"
            continue
        actual_values = left[name].drop_null().to_numpy()
        expected_values = right[name].drop_null().to_numpy()
        mismatches = ~np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-7)
        if name in (rounding_steps or {}):
            assert (
                mismatches.sum() <= 1 + len(actual_values) // 100
            ), f"too many rounding ties in {name}"
            mismatches &= ~np.isclose(
                abs(actual_values - expected_values), rounding_steps[name]
            )
        assert (
            not mismatches.any()
        ), f"{name}: {actual_values[mismatches][:5]} is not {expected_values[mismatches][:5]}"


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_for_comparison(table: pa.Table, double_columns: list[str]) -> pa.Table:
    """Sort by non-double columns, then by rounded doubles, so floating-point error does not reorder rows."""
    keys = table.drop_columns(double_columns)
    for name in double_columns:
        keys = keys.append_column(
            name,
            pa.array(np.round(table[name].to_numpy() * np.pi, 5), from_pandas=True),
        )
    indices = pa.compute.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    )
    return table.take(indices)
