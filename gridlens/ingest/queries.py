"""Entry points that run each ingest job on a landing folder. Tables are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.ingest import load, meters, municipal, normalize, radiation, register
from gridlens.ingest.curated import Curated
from gridlens.outcomes import require_success
from gridlens.periods import INGEST_WINDOW
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import Landing


def hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mean load per zone and hour."""
    warehouse = Warehouse.scratch(spark)
    load.build_hourly_load(warehouse, Landing(spark, folder).find("grid_load"))
    if warehouse.exists(load.HOURLY_LOAD):
        return warehouse.read(load.HOURLY_LOAD)
    return spark.createDataFrame(
        [], "zone_id bigint, ts timestamp, load_mw double, readings bigint"
    )


def municipal_production(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return solar and wind output and capacity per municipality and timestamp."""
    warehouse = Warehouse.scratch(spark)
    curated = Curated.at(spark, folder)
    files = curated.landing.read("municipal_files")
    municipal.load_municipal(
        warehouse, files, curated.municipality_lookup(), INGEST_WINDOW
    )
    return warehouse.read(municipal.MUNICIPAL_PRODUCTION).select(*municipal.COLUMNS)


def district_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return power readings for each site's shared facilities and their total, in kW."""
    return _build_meter_table(spark, folder, meters.DISTRICT_METERS)


def apartment_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return power readings per apartment and tariff, in kW."""
    return _build_meter_table(spark, folder, meters.APARTMENT_METERS)


def hourly_radiation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return global, direct and diffuse radiation per zone and hour."""
    warehouse = Warehouse.scratch(spark)
    radiation.load_radiation(
        warehouse, Landing(spark, folder).read("radiation_responses"), INGEST_WINDOW
    )
    return warehouse.read(radiation.RADIATION)


def normalize_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return production rows with parsed timestamps and all four sources in MW."""
    return Curated.at(spark, folder).production().drop("received_at")


def normalize_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Return wind rows with parsed timestamps and all speeds in km/h."""
    return Curated.at(spark, folder).wind()


def normalize_legacy_radiation(spark: SparkSession, folder: str) -> DataFrame:
    """Return legacy daily radiation rows with parsed timestamps and the row index dropped."""
    return normalize.normalize_radiation(
        Landing(spark, folder).read("radiation_legacy")
    )


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each amount from its source unit to its target unit, where the conversion is supported."""
    return normalize.convert_amounts(Landing(spark, folder).read("unit_conversions"))


def scan_csv_mixed_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded lines of the municipality register, with each file's detected encoding."""
    return register.parse_register_lines(Landing(spark, folder).read("register_files"))


def municipality_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lookup table with one name per municipality code."""
    return register.municipality_lookup(Landing(spark, folder).read("register_files"))


def _build_meter_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    files = Landing(spark, folder).read("meter_files")
    require_success(meters.load_meters(warehouse, files, tables=[table]))
    if warehouse.exists(table):
        return warehouse.read(table)
    return (
        meters.district_rows
        if table == meters.DISTRICT_METERS
        else meters.apartment_rows
    )(files.limit(0))
