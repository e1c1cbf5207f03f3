"""Build hourly production and weather features, including lags and calendar fields."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, bit_or, col, lit, month, weekday

from gridlens.functions.times import epoch_hour, hour_of_day, hour_start, utc_day
from gridlens.ingest.radiation import RADIATION_FIELDS
from gridlens.operators.columns import union_by_name

FEATURE_TABLE = "feature_table"
LAG_HOURS = (1, 24)

# Map each feature name to its curated source column, which is averaged per hour.
OUTPUT_COLUMNS = {"solar_mw": "grid_solar_mw", "wind_mw": "grid_wind_mw"}
RADIATION_COLUMNS = {name: name for name in RADIATION_FIELDS}
WIND_SPEED_COLUMNS = {"wind_kmh": "wind_model_kmh"}


def compute_hourly_means(
    sources: Sequence[tuple[DataFrame, Mapping[str, str]]],
) -> DataFrame:
    """Resample several tables to one row per zone and hour; `in_all` flags hours present in every source.

    The tables are unioned and aggregated together, which aligns them in one shuffle without a join.
    """
    unioned_df = union_by_name(
        df.select(
            "zone_id",
            hour_start("ts").alias("ts"),
            lit(1 << index).alias("source"),
            *[col(column).alias(feature) for feature, column in column_map.items()],
        )
        for index, (df, column_map) in enumerate(sources)
    )
    feature_names = reduce(
        operator.add, (list(column_map) for _, column_map in sources)
    )
    return unioned_df.groupBy("zone_id", "ts").agg(
        *[avg(name).alias(name) for name in feature_names],
        (bit_count(bit_or("source")) == len(sources)).alias("in_all"),
    )


def build_hourly_weather(radiation_df: DataFrame, wind_df: DataFrame) -> DataFrame:
    """Return mean global radiation and modelled wind speed for the hours that have both."""
    means_df = compute_hourly_means(
        [(radiation_df, RADIATION_COLUMNS), (wind_df, WIND_SPEED_COLUMNS)]
    )
    return means_df.select("zone_id", "ts", "global_wm2", "wind_kmh").dropna()


def build_features(
    production_df: DataFrame, radiation_df: DataFrame, wind_df: DataFrame
) -> DataFrame:
    """Build one feature row per zone and hour present in all three tables, with no look-ahead or imputation.

    Lags use time offsets rather than row offsets and are computed before hours without weather are dropped.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    lags = [
        F.max(f"{source}_mw")
        .over(zone_window.rangeBetween(-hours, -hours))
        .alias(f"{source}_lag_{hours}h")
        for source in ("solar", "wind")
        for hours in LAG_HOURS
    ]
    day = utc_day("ts")
    return (
        compute_hourly_means(
            [
                (production_df, OUTPUT_COLUMNS),
                (radiation_df, RADIATION_COLUMNS),
                (wind_df, WIND_SPEED_COLUMNS),
            ]
        )
        .withColumn("hour", epoch_hour("ts"))
        .select("*", *lags)
        .filter("in_all")
        .withColumns(
            {
                "hour_utc": hour_of_day("ts"),
                "weekday": weekday(day) + 1,
                "month": month(day),
            }
        )
        .drop("hour", "in_all")
    )
