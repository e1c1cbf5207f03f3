"""Buy scores by hour of day, computed over the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
)

from gridlens.analytics.balance import (
    compute_hourly_balance,
    union_load_and_production,
    sum_observations,
)
from gridlens.functions.bands import BUY_THRESHOLD, buy_flag, demand_band, score_band
from gridlens.functions.statistics import stddev_or_null, weighted_mean
from gridlens.functions.times import (
    add_hours,
    hour_of_day,
    is_weekend,
    month_start,
    utc_day,
)
from gridlens.functions.units import mw_to_w
from gridlens.periods import utc_midnight

# Placeholder date for plotting the daily curve, since time-series charts require one.
DISPLAY_DAY = date(2024, 1, 1)
MIN_PAST_HOURS = 7


def build_hour_of_day_profile(readings: DataFrame, production: DataFrame) -> DataFrame:
    """Compute means, correlation and buy score over all balance rows per zone and hour of day.

    Unlike the daily recommendation, the score is a mean of ratios. To avoid a row-level join, each hour is
    weighted by its row count. Hours of equal weight are grouped and summarised with Spark's unweighted
    aggregates, then these few groups are pooled: total variance is within-group plus between-group variance.
    """
    within_hour_variance = var_pop(col("solar_sum") + col("wind_sum")).alias(
        "within_hour"
    )
    hourly_df = compute_hourly_balance(
        sum_observations(
            union_load_and_production(readings, production),
            ["zone_id"],
            within_hour_variance,
        )
    )
    stats_by_weight = hourly_df.groupBy(
        "zone_id", hour_of_day("ts").alias("hour_utc"), "known_rows"
    ).agg(
        F.sum("known_rows").alias("rows"),
        (count("coverage") * col("known_rows")).alias("scored_rows"),
        *[avg(name).alias(name) for name in ("load_mw", "production_mw", "coverage")],
        var_pop("load_mw").alias("load_variance"),
        (var_pop("production_mw") + avg("within_hour")).alias("production_variance"),
        covar_pop("load_mw", "production_mw").alias("covariance"),
    )
    weight = col("rows")
    window = Window.partitionBy("zone_id", "hour_utc")

    def deviation_from_mean(metric: str) -> Column:
        return col(f"{metric}_mw") - F.sum(col(f"{metric}_mw") * weight).over(
            window
        ) / F.sum(weight).over(window)

    def total_stddev(metric: str) -> Column:
        variance = weighted_mean(
            col(f"{metric}_variance") + col(f"{metric}_offset") ** 2, weight
        )
        return stddev_or_null(variance, weighted_mean(col(f"{metric}_mw"), weight))

    covariance = weighted_mean(
        col("covariance") + col("load_offset") * col("production_offset"), weight
    )
    return (
        stats_by_weight.withColumns(
            {
                "load_offset": deviation_from_mean("load"),
                "production_offset": deviation_from_mean("production"),
            }
        )
        .groupBy("zone_id", "hour_utc")
        .agg(
            *[
                weighted_mean(col(name), weight).alias(name)
                for name in ("load_mw", "production_mw")
            ],
            try_divide(
                covariance, total_stddev("load") * total_stddev("production")
            ).alias("correlation"),
            weighted_mean(col("coverage"), col("scored_rows")).alias("buy_score"),
        )
        .withColumn("net_demand_mw", col("load_mw") - col("production_mw"))
    )


def build_buy_score_table(
    profile: DataFrame, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Convert the profile to whole watts, add the buy flag and bands, and sort by zone and descending score."""
    score = col("buy_score")
    watt_cols = [
        bround(mw_to_w(col(f"{name}_mw"))).alias(f"avg_{name}_w")
        for name in ("load", "production", "net_demand")
    ]
    scores_df = profile.select(
        "zone_id",
        "hour_utc",
        *watt_cols,
        F.round("correlation", 3).alias("correlation"),
        score,
        buy_flag(score, threshold).alias("buy"),
        score_band(score).alias("score_band"),
        demand_band(col("net_demand_mw")).alias("demand_band"),
    )
    return scores_df.orderBy("zone_id", score.desc_nulls_first(), "hour_utc")


def build_profile_curve(
    profile: DataFrame, display_day: date = DISPLAY_DAY
) -> DataFrame:
    """Return the buy score and correlation as an hourly time series on `display_day`."""
    ts = add_hours(lit(utc_midnight(display_day)), col("hour_utc"))
    return profile.select("zone_id", ts.alias("ts"), "correlation", "buy_score")


def compare_weekend_to_weekday(hourly_df: DataFrame) -> DataFrame:
    """Compare weekday and weekend net demand and score by hour of day."""
    weekend = is_weekend(utc_day("ts"))
    day_filters = {"weekday": ~weekend, "weekend": weekend}.items()
    return (
        hourly_df.groupBy("zone_id", hour_of_day("ts").alias("hour_utc"))
        .agg(
            *[
                count_if(cond).alias(f"{day_type}_hours")
                for day_type, cond in day_filters
            ],
            *[
                avg(when(cond, col("net_demand_mw"))).alias(f"{day_type}_net_mw")
                for day_type, cond in day_filters
            ],
            *[
                avg(when(cond, col("coverage"))).alias(f"{day_type}_score")
                for day_type, cond in day_filters
            ],
        )
        .withColumn("weekend_saving_mw", col("weekday_net_mw") - col("weekend_net_mw"))
    )


def backtest_buy_rule(
    hourly_df: DataFrame,
    threshold: float = BUY_THRESHOLD,
    min_past_hours: int = MIN_PAST_HOURS,
) -> DataFrame:
    """Compute the monthly hit rate: the share of hours recommended from prior days that reached the threshold."""
    history_window = (
        Window.partitionBy("zone_id", "hour_utc")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_recommended = col("past_score") >= threshold
    meets_threshold = col("coverage") >= threshold
    return (
        hourly_df.filter(col("coverage").isNotNull())
        .withColumn("hour_utc", hour_of_day("ts"))
        .withColumns(
            {
                "past_score": avg("coverage").over(history_window),
                "past_hours": count("*").over(history_window),
            }
        )
        .filter(col("past_hours") >= min_past_hours)
        .groupBy("zone_id", month_start("ts").alias("month_start"))
        .agg(
            count("*").alias("judged"),
            count_if(is_recommended).alias("advised"),
            count_if(meets_threshold).alias("good"),
            count_if(is_recommended & meets_threshold).alias("hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "advised"))
    )
