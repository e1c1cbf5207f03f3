"""Normalize timestamps and units in the production, wind and radiation tables.

Column suffixes encode the unit, so the schema alone determines what still needs converting and
normalization is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridlens.functions import units
from gridlens.functions.numbers import finite
from gridlens.functions.times import parse_instant
from gridlens.ingest.radiation import RADIATION
from gridlens.operators.columns import numeric_columns, evaluate_once, quoted
from gridlens.outcomes import Action, Outcome, isolate_failures, log_outcome
from gridlens.session import run_concurrently
from gridlens.sinks.warehouse import Warehouse

PRODUCTION = "production"
WIND = "wind"

PRODUCTION_SOURCES = ("regional_solar", "regional_wind", "grid_solar", "grid_wind")
WIND_SOURCES = ("model", "mast", "city", "archive")


def normalize_production(rows: DataFrame) -> DataFrame:
    """Parse timestamps and convert each source from kWh to MW, assuming each row covers one hour."""
    sources = [
        source for source in PRODUCTION_SOURCES if f"{source}_kwh" in rows.columns
    ]
    renames = {f"{source}_kwh": f"{source}_mw" for source in sources}
    return _convert_columns(_with_timestamp(rows, "time_text"), renames, units.kw_to_mw)


def normalize_wind(rows: DataFrame, keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """Parse timestamps and convert numeric columns from m/s to km/h, skipping `keys` and already converted columns."""
    speed_columns = [
        name
        for name in numeric_columns(rows.schema)
        if name not in keys and not name.endswith("_kmh")
    ]
    return _convert_columns(
        _with_timestamp(rows, "time_text"),
        {name: f"{name}_kmh" for name in speed_columns},
        units.ms_to_kmh,
    )


def normalize_radiation(rows: DataFrame) -> DataFrame:
    """Parse timestamps and drop the leftover row index in the legacy daily schema. Hourly data is unchanged."""
    if "date_text" in rows.columns and "radiation" in rows.columns:
        rows = rows.withColumn("radiation", finite("radiation"))
    return _with_timestamp(rows, "date_text").drop("id")


NORMALIZERS = {
    PRODUCTION: normalize_production,
    WIND: normalize_wind,
    RADIATION: normalize_radiation,
}


def sort_by_zone_and_time(rows: DataFrame) -> DataFrame:
    """Sort within partitions by zone and time, without a shuffle, so panel filters can skip most Parquet pages."""
    keys = [name for name in ("zone_id", "ts") if name in rows.columns]
    return rows.sortWithinPartitions(*keys) if keys else rows


def normalize_tables(warehouse: Warehouse) -> list[Outcome]:
    """Normalize stored tables where needed. Each is replaced atomically, so none is left partially converted."""

    def normalize_table(table: str) -> Outcome:
        if not warehouse.exists(table):
            return log_outcome(table, Action.ABSENT)
        stored_df = warehouse.read(table)
        normalized_df = NORMALIZERS[table](stored_df)
        if normalized_df.dtypes == stored_df.dtypes:
            return log_outcome(table, Action.SKIPPED, detail="already normalised")
        return warehouse.replace(table, sort_by_zone_and_time(normalized_df))

    return run_concurrently(
        warehouse.spark,
        [isolate_failures(table, normalize_table, table) for table in NORMALIZERS],
    )


def convert_amounts(requests: DataFrame) -> DataFrame:
    """Convert each `amount` from `from_unit` to `to_unit`, adding the `supported` and `converted` columns."""
    unit_pair = col("from_unit"), col("to_unit")
    return requests.withColumn("amount", finite("amount")).withColumns(
        {
            "supported": units.is_convertible(*unit_pair),
            "converted": units.convert(col("amount"), *unit_pair),
        }
    )


def _with_timestamp(rows: DataFrame, text_column: str) -> DataFrame:
    """Replace `text_column`, if present, with a parsed `ts` column and drop rows that fail to parse."""
    if text_column not in rows.columns:
        return rows
    parsed_df = rows.withColumn(
        text_column, evaluate_once(parse_instant(col(text_column).cast("string")))
    )
    return parsed_df.withColumnRenamed(text_column, "ts").filter(col("ts").isNotNull())


def _convert_columns(
    rows: DataFrame, renames: dict[str, str], converter: Callable[[Column], Column]
) -> DataFrame:
    converted_columns = {
        name: converter(finite(col(quoted(name)).try_cast("double")))
        for name in renames
    }
    return rows.withColumns(converted_columns).withColumnsRenamed(renames)
