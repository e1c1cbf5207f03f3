"""Evaluate the models against naive baselines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    get,
    median,
    regr_intercept,
    regr_slope,
    unix_date,
    when,
)

from gridlens.forecasting.models import MIN_TRAINING_HOURS, SOLAR, ZoneModel
from gridlens.functions.statistics import mean_absolute_error, clip_at_zero
from gridlens.functions.times import hour_of_day, week_start

# A baseline aggregates a zone's training values into one prediction for each hour of the day.
Baseline = Callable[[Column], Column]


def overall_mean(value: Column) -> Column:
    return array_repeat(avg(value), 24)


def overall_median(value: Column) -> Column:
    return array_repeat(median(value), 24)


def mean_by_hour(value: Column) -> Column:
    hour_col = col("hour_utc")
    return array(
        *[
            coalesce(avg(when(hour_col == hour, value)), avg(value))
            for hour in range(24)
        ]
    )


def compare_to_baseline(
    model: ZoneModel,
    fitted_df: DataFrame,
    df: DataFrame,
    baseline: Baseline,
    since: datetime,
) -> DataFrame:
    """Return the actual value, baseline prediction and model prediction for each test hour."""
    baseline_df = (
        model.examples(df)
        .filter(col("ts") < since)
        .withColumn("hour_utc", hour_of_day("ts"))
        .groupBy("zone_id")
        .agg(baseline(col(model.target)).alias("guesses"))
    )
    return (
        model.test(df, fitted_df, since)
        .join(baseline_df, "zone_id")
        .select(
            "zone_id",
            "ts",
            col(model.target).alias("actual_mw"),
            get("guesses", hour_of_day("ts")).alias("baseline_mw"),
            "predicted_mw",
        )
    )


def backtest_solar(features_df: DataFrame) -> DataFrame:
    """Run a weekly walk-forward backtest of the linear solar model against a 24-hour persistence baseline.

    An expanding window accumulates the regression sums, so all of a zone's fits take one pass.
    """
    train_window = (
        Window.partitionBy("zone_id")
        .orderBy("week_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    actual = col(SOLAR.target)
    radiation = col(SOLAR.feature)
    predicted = clip_at_zero(col("intercept") + col("slope") * radiation)
    return (
        SOLAR.examples(features_df)
        .withColumn("week_start", week_start("ts"))
        .withColumn("week_no", unix_date("week_start"))
        .withColumns(
            {
                "train_hours": count("*").over(train_window),
                "slope": regr_slope(actual, radiation).over(train_window),
                "intercept": regr_intercept(actual, radiation).over(train_window),
            }
        )
        .filter(col("train_hours") >= MIN_TRAINING_HOURS)
        .dropna(subset=["slope", "solar_lag_24h"])
        .groupBy("zone_id", "week_start", "train_hours")
        .agg(
            count("*").alias("test_hours"),
            F.max("slope").alias("slope"),
            mean_absolute_error(predicted, actual).alias("model_mae_mw"),
            mean_absolute_error(col("solar_lag_24h"), actual).alias(
                "persistence_mae_mw"
            ),
        )
    )
