"""Reports on net demand and coverage over time.

All reports take the output of `compute_hourly_balance`. Windows are partitioned by zone, so a partition has
at most 8,784 hourly rows per year, regardless of the number of raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    grouping_id,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from gridlens.functions.bands import DEMAND_LIMITS_MW, demand_band
from gridlens.functions.times import add_hours, epoch_hour, month_start, utc_day
from gridlens.operators.layout import repartition_by_row_count
from gridlens.operators.ranking import top_n_per_group
from gridlens.operators.rolling import with_trailing_sums
from gridlens.operators.runs import consecutive_run_id

Limits = tuple[float, float]


def count_monthly_band_hours(
    hourly_df: DataFrame, limits: Limits = DEMAND_LIMITS_MW
) -> DataFrame:
    """Count the hours in each net-demand band per zone and month."""
    band = demand_band(col("net_demand_mw"), limits)
    return (
        hourly_df.groupBy(
            "zone_id", month_start("ts").alias("month_start"), band.alias("band")
        )
        .agg(count("*").alias("hours"), avg("net_demand_mw").alias("avg_net_demand_mw"))
        .withColumn(
            "share",
            col("hours")
            / F.sum("hours").over(Window.partitionBy("zone_id", "month_start")),
        )
    )


def find_band_changes(
    hourly_df: DataFrame, limits: Limits = DEMAND_LIMITS_MW
) -> DataFrame:
    """Return the hours whose band differs from that of the immediately preceding hour."""
    zone_window = Window.partitionBy("zone_id").orderBy("ts")
    is_consecutive = lag("ts").over(zone_window) == add_hours("ts", -1)
    return (
        hourly_df.withColumn("to_band", demand_band(col("net_demand_mw"), limits))
        .withColumn("from_band", when(is_consecutive, lag("to_band").over(zone_window)))
        .filter(col("from_band") != col("to_band"))
        .select("zone_id", "ts", "from_band", "to_band", "net_demand_mw")
    )


def find_lowest_demand_days(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each zone's days with the lowest mean net demand, excluding partial days to avoid night-only bias."""
    avg_exprs = {
        f"avg_{name}": avg(name)
        for name in ("load_mw", "production_mw", "net_demand_mw")
    }
    complete_days = (
        hourly_df.groupBy("zone_id", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("hours"),
            *[expr.alias(name) for name, expr in avg_exprs.items()],
        )
        .filter(col("hours") == 24)
    )
    ranked_df = top_n_per_group(
        complete_days, ["zone_id"], ["avg_net_demand_mw", "day"], top_n
    )
    return ranked_df.select("zone_id", "place", "day", *avg_exprs)


def find_lowest_demand_hours(hourly_df: DataFrame, top_n: int = 24) -> DataFrame:
    """Return each zone's hours with the lowest net demand, scored from 0 (zone peak) to 100 (zero net demand)."""
    with_peak = hourly_df.withColumn(
        "highest", F.max("net_demand_mw").over(Window.partitionBy("zone_id"))
    )
    score = when(col("highest") > 0, 100 - 100 * col("net_demand_mw") / col("highest"))
    ranked_df = top_n_per_group(with_peak, ["zone_id"], ["net_demand_mw", "ts"], top_n)
    return ranked_df.select(
        "zone_id", "place", "ts", "net_demand_mw", score.alias("score")
    )


def find_lowest_demand_windows(
    hourly_df: DataFrame, window_hours: int = 3
) -> DataFrame:
    """Return the `window_hours` consecutive hours with the lowest mean net demand per zone and start day."""
    forward_window = (
        Window.partitionBy("zone_id").orderBy("hour").rangeBetween(0, window_hours - 1)
    )
    window_mean = when(
        count("*").over(forward_window) == window_hours,
        avg("net_demand_mw").over(forward_window),
    )
    candidate = when(
        col("window_net_mw").isNotNull(),
        struct("window_net_mw", col("ts").alias("start_ts")),
    )
    return (
        hourly_df.withColumn("hour", epoch_hour("ts"))
        .withColumn("window_net_mw", window_mean)
        .groupBy("zone_id", utc_day("ts").alias("day"))
        .agg(F.min(candidate).alias("best"), avg("net_demand_mw").alias("day_net_mw"))
        .filter(col("best").isNotNull())
        .select("zone_id", "day", "best.start_ts", "best.window_net_mw", "day_net_mw")
    )


def green_spells(hourly_df: DataFrame, limits: Limits = DEMAND_LIMITS_MW) -> DataFrame:
    """Return streaks of consecutive green-band hours, with their duration and minimum and mean net demand."""
    return (
        hourly_df.filter(demand_band(col("net_demand_mw"), limits) == "green")
        .withColumn("spell", consecutive_run_id(epoch_hour("ts"), ["zone_id"]))
        .groupBy("zone_id", "spell")
        .agg(
            F.min("ts").alias("start_ts"),
            add_hours(F.max("ts"), 1).alias("end_ts"),
            count("*").alias("hours"),
            F.min("net_demand_mw").alias("min_net_demand_mw"),
            avg("net_demand_mw").alias("avg_net_demand_mw"),
        )
        .drop("spell")
    )


def rolling_coverage(
    hourly_df: DataFrame, expected_hours: int | None = None
) -> DataFrame:
    """Compute renewable coverage over trailing 24-hour and 7-day windows, based on time rather than row count.

    `expected_hours` is only used to size partitions; passing it avoids an extra pass to count the input.
    """
    projected_df = hourly_df.select("zone_id", "ts", "load_mw", "production_mw")
    # Double the row estimate because the 7-day trailing sums use two rows per hour.
    partitioned_df = repartition_by_row_count(
        projected_df,
        ["zone_id"],
        2 * (hourly_df.count() if expected_hours is None else expected_hours),
    )
    window_24h = Window.partitionBy("zone_id").orderBy("hour").rangeBetween(-23, 0)
    rolling_24h_df = partitioned_df.withColumn("hour", epoch_hour("ts")).withColumns(
        {
            "hours_24h": count("*").over(window_24h),
            "coverage_24h": try_divide(
                F.sum("production_mw").over(window_24h),
                F.sum("load_mw").over(window_24h),
            ),
        }
    )
    measures_7d = {
        "hours_7d": lit(1),
        "production_7d": col("production_mw"),
        "load_7d": col("load_mw"),
    }
    return (
        with_trailing_sums(rolling_24h_df, ["zone_id"], "hour", 7 * 24, measures_7d)
        .withColumn("coverage_7d", try_divide("production_7d", "load_7d"))
        .select("zone_id", "ts", "hours_24h", "coverage_24h", "hours_7d", "coverage_7d")
    )


def compute_energy_rollup(hourly_df: DataFrame) -> DataFrame:
    """Aggregate load, solar and wind energy by zone and month, with subtotals for each and a grand total."""
    energy_types = ("load", "solar", "wind")
    monthly_df = hourly_df.groupBy(
        "zone_id", month_start("ts").alias("month_start")
    ).agg(
        count("*").alias("hours"),
        *[F.sum(f"{name}_mw").alias(f"{name}_mwh") for name in energy_types],
    )
    measures = monthly_df.columns[2:]
    level = get(lit(["zone_month", "zone", "month", "all"]), grouping_id().cast("int"))
    coverage = try_divide(col("solar_mwh") + col("wind_mwh"), "load_mwh")
    return (
        monthly_df.cube("zone_id", "month_start")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in measures])
        .select(
            "level", "zone_id", "month_start", *measures, coverage.alias("coverage")
        )
    )
