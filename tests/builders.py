"""Helpers for building small test tables and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.sources.landing import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_or_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table given a landing table name or a DDL schema such as `id bigint, name string`."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_or_ddl: str, *rows: Sequence) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def make_reading(
    zone_id: int,
    time_text: str | None,
    load: float | None,
    received: str = "2026-01-01",
) -> tuple:
    """Build a `grid_load` row."""
    return zone_id, time_text, "PT15M", load, None, None, at(received)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows without reordering them, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls last."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)
