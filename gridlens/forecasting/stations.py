"""Impute missing wind station readings from the weather model, which rarely has gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    inline_outer,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from gridlens.forecasting.features import compute_hourly_means
from gridlens.functions.statistics import clip_at_zero
from gridlens.functions.times import utc_day

STATIONS = ("mast", "city", "archive")
MIN_TRAINING_HOURS = 48
# Days of the month divisible by this are held out of training, so imputation error can be measured from the output.
HOLDOUT_INTERVAL = 5


def impute_stations(wind: DataFrame, stations: Sequence[str] = STATIONS) -> DataFrame:
    """Return observed, estimated and gap-filled speeds per station and hour, using linear regression on model wind."""
    hourly_df = compute_hourly_means(
        [(wind, {source: f"wind_{source}_kmh" for source in ("model", *stations)})]
    )
    zone_window = Window.partitionBy("zone_id")
    model_speed = col("model")
    observed_speed = col("observed_kmh")
    is_training_day = dayofmonth(utc_day("ts")) % HOLDOUT_INTERVAL != 0

    def fit_station(station: str) -> Column:
        target = when(is_training_day, col(station))
        prediction = (
            regr_intercept(target, model_speed).over(zone_window)
            + regr_slope(target, model_speed).over(zone_window) * model_speed
        )
        return struct(
            lit(station).alias("station"),
            col(station).alias("observed_kmh"),
            coalesce(prediction, avg(target).over(zone_window)).alias("estimate"),
            count(target).over(zone_window).alias("train_hours"),
        )

    return (
        hourly_df.filter(model_speed.isNotNull())
        .withColumn("stations", array(*map(fit_station, stations)))
        .select("zone_id", "ts", inline_outer("stations"))
        .filter(col("train_hours") >= MIN_TRAINING_HOURS)
        .select(
            "zone_id",
            "station",
            "ts",
            observed_speed,
            clip_at_zero(col("estimate")).alias("estimate_kmh"),
        )
        .withColumns(
            {
                "filled_kmh": coalesce(observed_speed, "estimate_kmh"),
                "imputed": observed_speed.isNull(),
            }
        )
    )
