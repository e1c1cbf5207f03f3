"""Load and weather pattern analysis: load shape clustering, daily seasonality and similar-day search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    forall,
    lit,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_date,
)

from gridlens.functions.times import epoch_hour, utc_day
from gridlens.operators.clusters import k_means
from gridlens.operators.neighbours import find_nearest_earlier_neighbours

# Valid range of hourly load relative to the daily mean. Days that breach it are excluded as spikes or outages.
LOAD_SHAPE_BOUNDS = (0.5, 1.5)
# Feature scales: these radiation and wind differences contribute equally to the distance between days.
RADIATION_UNIT_WM2, WIND_UNIT_KMH = 100, 10


def build_daily_curves(hourly_df: DataFrame, **curves: Column) -> DataFrame:
    """Collect each of the `curves` into a time-ordered array, for the zone-days that have all 24 hours."""
    sorted_hours = sort_array(
        collect_list(
            struct("ts", *[column.alias(name) for name, column in curves.items()])
        )
    )
    return (
        hourly_df.groupBy("zone_id", utc_day("ts").alias("day"))
        .agg(sorted_hours.alias("hours"))
        .filter(size("hours") == 24)
        .select("zone_id", "day", *[col("hours")[name].alias(name) for name in curves])
    )


def build_load_shapes(hourly_load_df: DataFrame) -> DataFrame:
    """Build a mean-normalized `vector` of 24 loads for each valid day, so zones of any size are comparable."""
    daily_mean = col("avg_load_mw")
    return (
        build_daily_curves(hourly_load_df, loads=col("load_mw"))
        .withColumn(
            "avg_load_mw",
            aggregate("loads", lit(0.0), lambda acc, load: acc + load) / 24,
        )
        .withColumn(
            "vector", transform("loads", lambda load: try_divide(load, daily_mean))
        )
        .filter(
            (daily_mean > 0)
            & forall("vector", lambda ratio: ratio.between(*LOAD_SHAPE_BOUNDS))
        )
        .drop("loads")
    )


def cluster_load_shapes(hourly_load_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster load shapes with k-means and return each zone-day's cluster and distance to its centroid."""
    return k_means(build_load_shapes(hourly_load_df), num_clusters).drop("vector")


def build_weather_vectors(weather_df: DataFrame) -> DataFrame:
    curves_df = build_daily_curves(
        weather_df,
        sun=col("global_wm2") / RADIATION_UNIT_WM2,
        wind=col("wind_kmh") / WIND_UNIT_KMH,
    )
    return curves_df.select("zone_id", "day", concat("sun", "wind").alias("vector"))


def find_similar_days(
    weather_df: DataFrame, num_neighbours: int = 5, **search_options: int
) -> DataFrame:
    """For each zone-day, find the earlier days in any zone with the most similar hourly radiation and wind.

    `search_options` are passed to `find_nearest_earlier_neighbours`.
    """
    points_df = build_weather_vectors(weather_df).withColumns(
        {"owner": col("zone_id"), "epoch": unix_date("day")}
    )
    return find_nearest_earlier_neighbours(
        points_df, num_neighbours, **search_options
    ).select(
        col("owner").alias("zone_id"),
        date_from_unix_date("epoch").alias("day"),
        "place",
        col("match_owner").alias("match_zone_id"),
        date_from_unix_date("match_epoch").alias("match_day"),
        "distance",
    )


def decompose_load(hourly_load_df: DataFrame) -> DataFrame:
    """Fit each zone's load as a daily level plus an hour-of-day effect, and return fitted values and residuals.

    Both are fitted jointly: taking daily means first would overestimate the level of days with missing night
    hours. Each task holds one zone's data in memory, at most 8,784 rows per year.
    """

    def fit_zone(zone_table: pa.Table) -> pa.Table:
        fitted = _fit_day_and_hour_effects(
            zone_table["hour"].to_numpy(), zone_table["load_mw"].to_numpy()
        )
        return zone_table.append_column("fitted_mw", pa.array(fitted))

    return (
        hourly_load_df.select("zone_id", epoch_hour("ts").alias("hour"), "load_mw")
        .groupBy("zone_id")
        .applyInArrow(
            fit_zone, "zone_id bigint, hour bigint, load_mw double, fitted_mw double"
        )
        .select(
            "zone_id",
            timestamp_seconds(col("hour") * 3600).alias("ts"),
            "load_mw",
            "fitted_mw",
        )
        .withColumn("residual_mw", col("load_mw") - col("fitted_mw"))
    )


def _fit_day_and_hour_effects(epoch_hours: np.ndarray, load: np.ndarray) -> np.ndarray:
    """Fit day and hour fixed effects. Eliminating the daily levels leaves 24 equations, solved without iteration."""
    day = np.unique(epoch_hours // 24, return_inverse=True)[1]
    hour = epoch_hours % 24
    observed = np.zeros((day.max() + 1, 24))
    observed[day, hour] = 1
    weights = observed / observed.sum(axis=1, keepdims=True)
    day_means = np.bincount(day, load) / np.bincount(day)

    normal_matrix = np.diag(observed.sum(axis=0)) - observed.T @ weights
    hour_effects = np.linalg.lstsq(
        normal_matrix, np.bincount(hour, load - day_means[day], 24), rcond=1e-11
    )[0]
    return (day_means - weights @ hour_effects)[day] + hour_effects[hour]
