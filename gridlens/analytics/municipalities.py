"""Reports on long-format municipal data: regional output, rankings and installed capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    last,
    substring_index,
    trunc,
    try_divide,
    when,
)

from gridlens.functions.times import hour_start, month_start, utc_day
from gridlens.ingest.municipal import CAPACITY_FEEDS, FEEDS, OUTPUT_FEEDS
from gridlens.operators.columns import union_by_name
from gridlens.operators.ranking import top_n_per_group
from gridlens.operators.runs import find_equal_value_runs

COMBINED_PRODUCTION = "combined_production"
CAPACITY_HISTORY = "capacity_history"

# The grid operator's feed for each energy source.
GRID_FEEDS = {"solar": "solar_pv", "wind": "wind_power"}
MISMATCH_TOLERANCE = 0.05


def aggregate_hourly_output(municipal_df: DataFrame) -> DataFrame:
    """Compute mean output per municipality and hour, which equals that hour's energy in MWh."""
    return (
        _filter_valid_measurements(municipal_df, OUTPUT_FEEDS)
        .groupBy(
            "zone_id", "feed", "code", "municipality", hour_start("ts").alias("ts")
        )
        .agg(avg("power_mw").alias("power_mw"))
    )


def combine_production(grid_records: DataFrame, municipal_df: DataFrame) -> DataFrame:
    """Build the hourly four-source production table from the grid feeds and municipal data."""
    grid_df = grid_records.filter(
        col("feed").isin(*GRID_FEEDS.values()) & col("measured").isNotNull()
    )
    combined_df = union_by_name(
        [
            grid_df.select("zone_id", "feed", hour_start("ts").alias("ts"), "measured"),
            aggregate_hourly_output(municipal_df),
        ]
    )
    return combined_df.groupBy("zone_id", "ts").agg(
        *[
            avg(_value_for_feed(feed, "measured")).alias(f"grid_{source}_mw")
            for source, feed in GRID_FEEDS.items()
        ],
        *[
            F.sum(_value_for_feed(feed, "power_mw")).alias(f"regional_{feed}_mw")
            for feed in OUTPUT_FEEDS
        ],
    )


def reconcile(
    municipal_df: DataFrame,
    production: DataFrame,
    tolerance: float = MISMATCH_TOLERANCE,
) -> DataFrame:
    """Reconcile daily municipal output with reported regional production, using only hours present in both."""
    renamed_df = production.withColumnsRenamed(
        {f"regional_{feed}_mw": feed for feed in OUTPUT_FEEDS}
    )
    reported_df = renamed_df.withColumn("ts", hour_start("ts")).unpivot(
        ["zone_id", "ts"], OUTPUT_FEEDS, "feed", "reported"
    )
    municipal_mwh = col("municipal_mwh")
    reported_mwh = col("reported_mwh")
    return (
        union_by_name([aggregate_hourly_output(municipal_df), reported_df])
        .groupBy("zone_id", "feed", "ts")
        .agg(F.sum("power_mw").alias("municipal"), avg("reported").alias("reported"))
        .dropna(subset=["municipal", "reported"])
        .groupBy("zone_id", "feed", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("hours"),
            F.sum("municipal").alias("municipal_mwh"),
            F.sum("reported").alias("reported_mwh"),
        )
        .withColumns(
            {
                "ratio": try_divide(municipal_mwh, reported_mwh),
                "mismatch": F.abs(municipal_mwh - reported_mwh)
                > tolerance * F.abs(reported_mwh),
            }
        )
    )


def rank_top_producers(municipal_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top municipalities by energy per zone, feed and month, with their share of the total."""
    group_keys = ["zone_id", "feed", "month_start"]
    monthly_df = (
        aggregate_hourly_output(municipal_df)
        .withColumn("month_start", month_start("ts"))
        .groupBy(*group_keys, "code", "municipality")
        .agg(F.sum("power_mw").alias("energy_mwh"))
        .withColumn(
            "share",
            try_divide(
                "energy_mwh", F.sum("energy_mwh").over(Window.partitionBy(*group_keys))
            ),
        )
    )
    ranked_df = top_n_per_group(
        monthly_df, group_keys, [desc("energy_mwh"), "code"], top_n
    )
    return ranked_df.select(
        *group_keys, "place", "code", "municipality", "energy_mwh", "share"
    )


def build_capacity_periods(municipal_df: DataFrame) -> DataFrame:
    """Collapse daily capacity snapshots into validity periods that end when the capacity changes (SCD Type 2)."""
    series_keys = ["zone_id", "feed", "code"]
    snapshots = (
        _filter_valid_measurements(municipal_df, CAPACITY_FEEDS)
        .groupBy(*series_keys, "ts")
        .agg(F.max("power_mw").alias("capacity_mw"))
    )
    return find_equal_value_runs(snapshots, series_keys, "capacity_mw").select(
        *series_keys,
        col("start_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        "capacity_mw",
        col("length").alias("snapshots"),
    )


def compute_capacity_factors(municipal_df: DataFrame) -> DataFrame:
    """Compute monthly output relative to the capacity installed at the time of each reading.

    This is a two-level as-of join, so the sort of raw readings is bounded to one day of one municipality.
    Readings are first matched to the latest preceding snapshot on the same day. Unmatched readings are
    aggregated, then forward-filled with an earlier day's closing capacity in a window over the daily totals.
    """
    series_keys = ["zone_id", "feed", "code", "municipality"]
    is_snapshot = col("feed").isin(*CAPACITY_FEEDS)
    measurements = _filter_valid_measurements(municipal_df, FEEDS).withColumns(
        {
            "snapshot": when(is_snapshot, col("power_mw")),
            "power_mw": when(~is_snapshot, col("power_mw")),
            "feed": substring_index("feed", "_", -1),
            "day": utc_day("ts"),
        }
    )
    intraday_window = (
        Window.partitionBy(*series_keys, "day")
        .orderBy("ts", asc_nulls_last("snapshot"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_totals = (
        measurements.withColumn(
            "capacity", last("snapshot", ignorenulls=True).over(intraday_window)
        )
        .groupBy(*series_keys, "day", "capacity")
        .agg(
            count("power_mw").alias("readings"),
            F.sum("power_mw").alias("power_sum"),
            F.max("ts").alias("until"),
        )
    )
    history_window = (
        Window.partitionBy(*series_keys)
        .orderBy("until", "capacity")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reading_count = F.sum("readings")
    return (
        daily_totals.withColumn(
            "installed", last("capacity", ignorenulls=True).over(history_window)
        )
        .filter((col("installed") > 0) & (col("readings") > 0))
        .groupBy(
            "zone_id",
            "feed",
            "code",
            trunc("day", "month").alias("month_start"),
            "municipality",
        )
        .agg(
            reading_count.alias("readings"),
            (F.sum("power_sum") / reading_count).alias("avg_power_mw"),
            (F.sum(col("installed") * col("readings")) / reading_count).alias(
                "avg_capacity_mw"
            ),
        )
        .withColumn("capacity_factor", col("avg_power_mw") / col("avg_capacity_mw"))
    )


def build_daily_summary(municipal_df: DataFrame) -> DataFrame:
    """Compute the row count and the mean and maximum power per daily file and municipality."""
    return (
        municipal_df.filter(col("code").isNotNull())
        .groupBy("zone_id", "feed", "file_day", "code", "municipality")
        .agg(
            count("*").alias("row_count"),
            avg("power_mw").alias("avg_power_mw"),
            F.max("power_mw").alias("max_power_mw"),
        )
    )


def _filter_valid_measurements(
    municipal_df: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    return municipal_df.filter(
        col("feed").isin(*feeds) & col("code").isNotNull() & col("power_mw").isNotNull()
    )


def _value_for_feed(feed: str, column: str) -> Column:
    return when(col("feed") == feed, col(column))
