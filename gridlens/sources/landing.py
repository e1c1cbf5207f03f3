"""The landing zone: one Parquet table per raw data feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridlens.session import use_utc

SCHEMAS = {
    "grid_load": (
        "zone_id bigint, datetime string, resolutioncode string, totalload double, "
        "mostrecentforecast double, dayaheadforecast double, received_at timestamp"
    ),
    "grid_responses": (
        "response_id bigint, fetched_at timestamp, zone_id bigint, feed string, http_status int, "
        "payload string"
    ),
    "production_raw": (
        "zone_id bigint, time_text string, regional_solar_kwh double, regional_wind_kwh double, "
        "grid_solar_kwh double, grid_wind_kwh double, received_at timestamp"
    ),
    "wind_raw": (
        "zone_id bigint, time_text string, wind_model double, wind_mast double, wind_city double, "
        "wind_archive double"
    ),
    "radiation_responses": (
        "response_id bigint, fetched_at timestamp, zone_id bigint, latitude double, longitude double, "
        "hourly struct<time: array<string>, shortwave_radiation: array<double>, "
        "direct_radiation: array<double>, diffuse_radiation: array<double>>"
    ),
    "radiation_legacy": "zone_id bigint, id bigint, date_text string, radiation double",
    "weather_forecasts": (
        "zone_id bigint, issued_at timestamp, valid_at timestamp, shortwave_radiation double, "
        "wind_model double"
    ),
    "municipal_files": "file_id bigint, fetched_at timestamp, zone_id bigint, file_name string, csv_text string",
    "register_files": "file_name string, csv_bytes binary",
    "meter_files": "file_id bigint, fetched_at timestamp, site_id bigint, file_name string, csv_text string",
    "unit_conversions": "from_unit string, to_unit string, amount double",
}


def read_if_exists(read_fn: Callable[[], DataFrame]) -> DataFrame | None:
    """Return the result of `read_fn`, or None if its path does not exist. Other errors propagate."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Landing:
    """A directory containing a `<table>.parquet` file or subdirectory for the tables in `SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = use_utc(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, avoiding a Spark job for schema inference."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def find(self, table: str) -> DataFrame | None:
        """Read the table with an inferred schema, or return None if it does not exist."""
        return read_if_exists(lambda: self.spark.read.parquet(self.path(table)))

    def has(self, table: str) -> bool:
        return read_if_exists(lambda: self.read(table)) is not None
