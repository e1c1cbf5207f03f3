"""Monitor forecast accuracy by comparing stored predictions with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, isnotnull, lit, unix_micros

from gridlens.forecasting.models import PRODUCTION_MODELS, ZoneModel
from gridlens.forecasting.outlook import PRODUCTION_OUTLOOK
from gridlens.functions.statistics import mean_absolute_error
from gridlens.functions.times import HOUR_SECONDS, MICROS_PER_SECOND, hour_start
from gridlens.operators.columns import union_by_name
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse

FORECAST_MONITORING = "forecast_monitoring"


def compute_errors_by_lead_time(
    model: ZoneModel,
    fitted_df: DataFrame,
    outlook_df: DataFrame,
    features_df: DataFrame,
) -> DataFrame:
    """Compute a model's errors per zone and lead time, broken down by error source.

    `forecast_mae_mw` is the error of the stored predictions. `hindsight_mae_mw` is the same model's error on
    observed weather, so the difference is attributable to the weather forecast, whose bias and MAE are also
    reported. `baseline_mae_mw` is the error of always predicting the training mean.
    """
    actuals_df = model.examples(features_df).select(
        "zone_id", "ts", model.feature, model.target
    )
    train_df = actuals_df.join(
        fitted_df.select("zone_id", "trained_until"), "zone_id"
    ).filter("ts < trained_until")
    baseline_df = train_df.groupBy("zone_id").agg(
        avg(model.target).alias("baseline_mw")
    )
    predictions_df = outlook_df.select(
        "zone_id",
        hour_start("valid_at").alias("ts"),
        ceil(
            (unix_micros("valid_at") - unix_micros("issued_at"))
            / (HOUR_SECONDS * MICROS_PER_SECOND)
        ).alias("lead"),
        col(model.feature).alias("forecast_weather"),
        col(f"predicted_{model.target}").alias("forecast_mw"),
    )
    matched_df = predictions_df.filter(isnotnull("forecast_mw")).join(
        actuals_df, ["zone_id", "ts"]
    )
    hindsight_df = model.predict(
        matched_df.join(fitted_df.select("zone_id", "parameters"), "zone_id")
    )
    actual = col(model.target)
    weather_error = col("forecast_weather") - col(model.feature)
    return (
        hindsight_df.join(baseline_df, "zone_id")
        .groupBy(
            "zone_id",
            lit(model.name).alias("model"),
            col("lead").cast("int").alias("lead_hours"),
        )
        .agg(
            count("*").alias("pairs"),
            avg(weather_error).alias("weather_bias"),
            avg(F.abs(weather_error)).alias("weather_mae"),
            mean_absolute_error(col("forecast_mw"), actual).alias("forecast_mae_mw"),
            mean_absolute_error(col("predicted_mw"), actual).alias("hindsight_mae_mw"),
            mean_absolute_error(col("baseline_mw"), actual).alias("baseline_mae_mw"),
        )
    )


def publish_monitoring(warehouse: Warehouse, features_df: DataFrame) -> Outcome:
    """Overwrite the monitoring table using the stored outlook and the saved models that produced it."""
    outlook_df = warehouse.read(PRODUCTION_OUTLOOK)
    metrics_dfs = (
        compute_errors_by_lead_time(
            model, warehouse.read(model.table), outlook_df, features_df
        )
        for model in PRODUCTION_MODELS
    )
    return warehouse.replace(FORECAST_MONITORING, union_by_name(metrics_dfs))
