"""Curated tables as lazy DataFrames over a landing zone, for reports that do not need persisted tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridlens.ingest import load, meters, municipal, normalize, radiation, register
from gridlens.periods import ALL_DAYS, INGEST_WINDOW, DateWindow
from gridlens.sources.landing import Landing


@dataclass(frozen=True)
class Curated:
    landing: Landing
    window: DateWindow = ALL_DAYS

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Curated:
        """Create an instance for a Parquet landing folder, using the date window of the built-in reports."""
        return cls(Landing(spark, folder), INGEST_WINDOW)

    def readings(self) -> DataFrame:
        return load.valid_readings(self.landing.read("grid_load"))

    def hourly_load(self) -> DataFrame:
        return load.resample_hourly(self.readings())

    def production(self) -> DataFrame:
        return normalize.normalize_production(self.landing.read("production_raw"))

    def wind(self) -> DataFrame:
        return normalize.normalize_wind(self.landing.read("wind_raw"))

    def radiation(self) -> DataFrame:
        return radiation.hourly_radiation(
            self.landing.read("radiation_responses"), self.window
        )

    def municipality_lookup(self) -> DataFrame:
        return register.build_join_lookup(self.landing.read("register_files"))

    def municipal(self) -> DataFrame:
        daily_files = municipal.get_latest_daily_files(
            self.landing.read("municipal_files"), self.window
        )
        return municipal.build_municipal_rows(daily_files, self.municipality_lookup())

    def district_meters(self) -> DataFrame:
        return meters.district_rows(self.landing.read("meter_files"))

    def apartment_meters(self) -> DataFrame:
        return meters.apartment_rows(self.landing.read("meter_files"))
