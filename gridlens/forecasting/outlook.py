"""Predict solar and wind output for the next 24 hours from weather forecasts and saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from gridlens.forecasting.models import SOLAR, WIND
from gridlens.functions.numbers import finite
from gridlens.functions.times import add_hours
from gridlens.functions.units import ms_to_kmh
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse

PRODUCTION_OUTLOOK = "production_outlook"


def prepare_weather_forecasts(
    forecasts_df: DataFrame, since: datetime, horizon_hours: int = 24
) -> DataFrame:
    """Select forecasts issued from `since` on and within the horizon, average duplicates and convert to model units."""
    issued_at = col("issued_at")
    valid_at = col("valid_at")
    return (
        forecasts_df.filter(
            (issued_at >= since)
            & (valid_at > issued_at)
            & (valid_at <= add_hours(issued_at, horizon_hours))
        )
        .groupBy("zone_id", "issued_at", "valid_at")
        .agg(
            avg(finite("shortwave_radiation")).alias(SOLAR.feature),
            ms_to_kmh(avg(finite("wind_model"))).alias(WIND.feature),
        )
    )


def predict_production(
    weather_df: DataFrame, solar_fitted_df: DataFrame, wind_fitted_df: DataFrame
) -> DataFrame:
    """Add solar and wind predictions. Each is null if its weather feature is missing or the zone has no fitted model."""
    for model, fitted_df in ((SOLAR, solar_fitted_df), (WIND, wind_fitted_df)):
        predictions_df = model.predict(
            weather_df.join(
                fitted_df.select("zone_id", "parameters"), "zone_id", "left"
            )
        )
        weather_df = predictions_df.withColumnRenamed(
            "predicted_mw", f"predicted_{model.target}"
        ).drop("parameters")
    return weather_df


def publish_outlook(
    warehouse: Warehouse, forecasts_df: DataFrame, since: datetime
) -> Outcome:
    """Overwrite the outlook table using the solar and wind models saved in the warehouse."""
    solar_fitted_df = warehouse.read(SOLAR.table)
    wind_fitted_df = warehouse.read(WIND.table)
    return warehouse.replace(
        PRODUCTION_OUTLOOK,
        predict_production(
            prepare_weather_forecasts(forecasts_df, since),
            solar_fitted_df,
            wind_fitted_df,
        ),
    )
