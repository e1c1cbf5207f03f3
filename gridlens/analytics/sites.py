"""Reports on housing estate meter data. Duplicate readings are averaged first to avoid double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    min_by,
    rint,
    struct,
    try_divide,
    when,
)

from gridlens.functions.times import utc_day
from gridlens.ingest.meters import COMPONENTS

HOURS_PER_READING = 0.25
BASE_YEAR = 2021


def deduplicate_meter_readings(apartment_readings: DataFrame) -> DataFrame:
    """Average non-null readings into one row per apartment, tariff and timestamp."""
    return (
        apartment_readings.filter(col("power_kw").isNotNull())
        .groupBy("site_id", "apartment", "tariff", "ts")
        .agg(avg("power_kw").alias("power_kw"))
    )


def compute_tariff_energy(apartment_readings: DataFrame) -> DataFrame:
    """Compute daily energy and peak power per apartment and tariff, as a basis for billing."""
    apartment_day_window = Window.partitionBy("site_id", "apartment", "day")
    return (
        deduplicate_meter_readings(apartment_readings)
        .groupBy("site_id", "apartment", "tariff", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("quarters"),
            (F.sum("power_kw") * HOURS_PER_READING).alias("energy_kwh"),
            F.max("power_kw").alias("peak_kw"),
        )
        .withColumn(
            "tariff_share",
            try_divide("energy_kwh", F.sum("energy_kwh").over(apartment_day_window)),
        )
    )


def compute_component_shares(
    district_readings: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each shared facility's fraction of a site's annual energy and its mean power relative to the base year."""
    avg_exprs = [
        avg(f"{component}_kw").alias(component) for component in COMPONENTS.values()
    ]
    site_year_window = Window.partitionBy("site_id", "year")
    is_base_year = col("year") == base_year
    base_kw = F.max(when(is_base_year, col("avg_kw"))).over(
        Window.partitionBy("site_id", "component")
    )
    return (
        district_readings.groupBy("site_id", "year", "ts")
        .agg(*avg_exprs)
        .unpivot(["site_id", "year"], list(COMPONENTS.values()), "component", "kw")
        .filter(col("kw").isNotNull())
        .groupBy("site_id", "year", "component")
        .agg(
            avg("kw").alias("avg_kw"),
            (F.sum("kw") * HOURS_PER_READING).alias("energy_kwh"),
        )
        .withColumns(
            {
                "share": try_divide(
                    "energy_kwh", F.sum("energy_kwh").over(site_year_window)
                ),
                f"ratio_to_{base_year}": when(
                    ~is_base_year, try_divide("avg_kw", base_kw)
                ),
            }
        )
    )


def compute_daily_peaks(
    district_readings: DataFrame, apartment_readings: DataFrame
) -> DataFrame:
    """Compute each site's daily peak of combined district and apartment demand, over timestamps present in both."""
    district_demand = district_readings.groupBy("site_id", "ts").agg(
        avg("total_kw").alias("district_kw")
    )
    apartment_demand = (
        deduplicate_meter_readings(apartment_readings)
        .groupBy("site_id", "ts")
        .agg(F.sum("power_kw").alias("apartments_kw"))
    )
    total_demand = col("district_kw") + col("apartments_kw")
    peak_candidate = struct(
        col("ts").alias("peak_ts"),
        total_demand.alias("peak_kw"),
        "district_kw",
        "apartments_kw",
    )
    # Floating-point sums of the same readings can differ slightly; round so that ties go to the earliest timestamp.
    peak_sort_key = struct(-rint(total_demand * 1e9), "ts")
    return (
        district_demand.join(apartment_demand.hint("merge"), ["site_id", "ts"])
        .groupBy("site_id", utc_day("ts").alias("day"))
        .agg(
            min_by(peak_candidate, peak_sort_key).alias("peak"),
            avg(total_demand).alias("avg_kw"),
        )
        .select("site_id", "day", "peak.*", "avg_kw")
        .withColumn("load_factor", try_divide("avg_kw", "peak_kw"))
    )
