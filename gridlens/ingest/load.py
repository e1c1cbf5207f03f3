"""Parse raw grid load readings and aggregate them to hourly means per zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, unix_micros
from pyspark.sql.types import StructType

from gridlens.functions.numbers import finite, is_finite
from gridlens.functions.times import hour_start, parse_instant
from gridlens.operators.columns import (
    numeric_columns,
    evaluate_once,
    quoted,
    require_columns,
)
from gridlens.operators.ranking import latest_per_group
from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.sinks.warehouse import Warehouse

HOURLY_LOAD = "hourly_load"

# Column names that feeds use for measured load, in priority order.
LOAD_COLUMN_NAMES = ("eliagridload", "totalload", "total_load", "load")
# Columns that hold metadata rather than measurements.
_METADATA_COLUMNS = ("datetime", "resolutioncode")
_KEY_COLUMNS = ("zone_id", "response_id", "record_no")

LATENESS_THRESHOLD = timedelta(hours=2)


def is_load_column_candidate(name: str) -> bool:
    """Return whether a numeric column can be used as a fallback when none of `LOAD_COLUMN_NAMES` is present."""
    return name not in _METADATA_COLUMNS and "forecast" not in name


def pick_load_column(schema: StructType) -> str | None:
    known_columns = [name for name in LOAD_COLUMN_NAMES if name in schema.names]
    fallback_columns = [
        name
        for name in numeric_columns(schema)
        if is_load_column_candidate(name) and name not in _KEY_COLUMNS
    ]
    return next(iter(known_columns + fallback_columns), None)


def parse_readings(raw_df: DataFrame, load_column: str = "totalload") -> DataFrame:
    """Add `ts` and `load_mw` to every raw row, using null for invalid or missing values."""
    return _with_timestamp(raw_df).withColumn(
        "load_mw", finite(_parse_load(load_column))
    )


def valid_readings(raw_df: DataFrame, load_column: str = "totalload") -> DataFrame:
    """Return rows with a valid timestamp and a finite load. Duplicates, corrections and spikes are retained."""
    valid_load_df = raw_df.withColumn("load_mw", _parse_load(load_column)).filter(
        is_finite(col("load_mw"))
    )
    return _with_timestamp(valid_load_df).filter(col("ts").isNotNull())


def is_valid() -> Column:
    return col("ts").isNotNull() & col("load_mw").isNotNull()


def is_late(threshold: timedelta = LATENESS_THRESHOLD) -> Column:
    return unix_micros("received_at") - unix_micros("ts") > threshold // timedelta(
        microseconds=1
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by zone and timestamp, keeping the latest arrival and breaking ties by highest load."""
    projected_df = readings.select("zone_id", "ts", "load_mw", "received_at")
    return latest_per_group(projected_df, ["zone_id", "ts"], ["received_at", "load_mw"])


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Compute the mean load and reading count per zone and hour. Hours without readings are omitted."""
    return readings.groupBy("zone_id", hour_start("ts").alias("ts")).agg(
        avg("load_mw").alias("load_mw"), count("*").alias("readings")
    )


def build_hourly_load(warehouse: Warehouse, raw_df: DataFrame | None) -> Outcome:
    """Overwrite the hourly load table, or leave it unchanged if the source or its load column is missing."""
    if raw_df is None:
        return log_outcome(
            HOURLY_LOAD, Action.ABSENT, detail="no load readings have landed"
        )
    load_column = pick_load_column(raw_df.schema)
    if load_column is None:
        return log_outcome(
            HOURLY_LOAD, Action.ABSENT, detail="the source has no load column"
        )
    hourly_df = resample_hourly(valid_readings(raw_df, load_column))
    # Sorting lets a single-zone filter skip nearly all Parquet pages.
    return warehouse.replace(
        HOURLY_LOAD, hourly_df.sortWithinPartitions("zone_id", "ts")
    )


def _with_timestamp(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, ["zone_id", "datetime"])
    return raw_df.withColumn(
        "ts", evaluate_once(parse_instant(col("datetime").cast("string")))
    )


def _parse_load(column: str) -> Column:
    return col(quoted(column)).try_cast("double")
