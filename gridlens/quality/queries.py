"""Entry points that run each audit on a landing folder. Tables are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.analytics.balance import aggregate_hourly_totals
from gridlens.ingest import meters, municipal, radiation
from gridlens.ingest.curated import Curated
from gridlens.periods import INGEST_WINDOW
from gridlens.quality import deliveries, readings, tables
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import Landing


def validate_load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined load rows, and count the validation results per zone and arrival day."""
    warehouse = Warehouse.scratch(spark)
    readings.quarantine_readings(warehouse, Landing(spark, folder).read("grid_load"))
    return readings.count_verdicts(warehouse.read(readings.LOAD_VERDICTS))


def load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps where a zone has no valid hourly load."""
    return readings.find_gaps(Curated.at(spark, folder).hourly_load())


def load_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly load with gaps of up to six hours interpolated and flagged."""
    return readings.fill_gaps(Curated.at(spark, folder).hourly_load())


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that are outliers for their zone, hour and day type (weekday or weekend)."""
    return readings.detect_anomalies(Curated.at(spark, folder).readings())


def stuck_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive identical load values in each zone."""
    return readings.find_stuck_runs(Curated.at(spark, folder).readings())


def load_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the grid operator's load forecasts per zone and month."""
    return readings.forecast_accuracy(Curated.at(spark, folder).readings())


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the load duration curve per zone and across all zones."""
    return readings.duration_curve(Curated.at(spark, folder).readings())


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts by arrival day."""
    return readings.estimate_distinct_arrivals(Curated.at(spark, folder).readings())


def grid_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the payload shape and record count of each fetched grid response."""
    return deliveries.audit_responses(
        Landing(spark, folder).read("grid_responses"), INGEST_WINDOW
    )


def grid_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all fields seen in the grid feeds to reveal schema drift."""
    return deliveries.profile_feed_columns(
        Landing(spark, folder).read("grid_responses")
    )


def municipal_file_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delivery status of each expected daily municipal file."""
    return deliveries.build_file_calendar(
        Landing(spark, folder).read("municipal_files"), INGEST_WINDOW
    )


def municipal_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count municipal rows by register lookup outcome."""
    curated = Curated.at(spark, folder)
    daily_files_df = municipal.get_latest_daily_files(
        curated.landing.read("municipal_files"), INGEST_WINDOW
    )
    return deliveries.build_match_report(
        municipal.unpivot_files(daily_files_df), curated.municipality_lookup()
    )


def meter_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delimiter and header validation results for each current meter file."""
    return deliveries.audit_meter_files(Landing(spark, folder).read("meter_files"))


def meter_site_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing files and invalid headers that exclude sites from the meter tables."""
    return meters.find_rejections(Landing(spark, folder).read("meter_files"))


def radiation_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """List invalid radiation responses that must be fetched again."""
    return radiation.find_rejected_responses(
        Landing(spark, folder).read("radiation_responses")
    )


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the four curated tables."""
    return tables.row_counts(_curated_tables(spark, folder)).orderBy("table_name")


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min, max, mean, null count and time range of each measurement in the four curated tables."""
    return tables.column_ranges(_curated_tables(spark, folder))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the hours common to load, production, wind and radiation, per zone."""
    curated = Curated.at(spark, folder)
    # Only row presence matters, so skip load resampling and radiation deduplication.
    radiation_df = radiation.explode_responses(
        curated.landing.read("radiation_responses"), curated.window
    )
    return tables.source_overlap(
        {
            "load": curated.readings(),
            "production": curated.production(),
            "wind": curated.wind(),
            "radiation": radiation_df,
        }
    )


def hour_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report matched hours, unmatched hours and fan-out per day for the join of load and production."""
    curated = Curated.at(spark, folder)
    return tables.join_coverage(
        aggregate_hourly_totals(curated.readings(), curated.production())
    )


def wind_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the wind model and weather stations pairwise."""
    return tables.wind_agreement(Curated.at(spark, folder).wind())


def _curated_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    curated = Curated.at(spark, folder)
    return {
        "load": curated.hourly_load(),
        "production": curated.production(),
        "wind": curated.wind(),
        "radiation": curated.radiation(),
    }
