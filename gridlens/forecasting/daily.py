"""Daily forecasting pipeline, run after a refresh."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gridlens.forecasting import day_ahead
from gridlens.forecasting.features import FEATURE_TABLE, build_features
from gridlens.forecasting.models import PRODUCTION_MODELS
from gridlens.forecasting.monitoring import publish_monitoring
from gridlens.forecasting.outlook import PRODUCTION_OUTLOOK, publish_outlook
from gridlens.forecasting.registry import retrain
from gridlens.ingest.load import HOURLY_LOAD
from gridlens.ingest.normalize import PRODUCTION, WIND
from gridlens.ingest.radiation import RADIATION
from gridlens.outcomes import Outcome
from gridlens.session import run_concurrently
from gridlens.sinks.warehouse import Warehouse


def run(warehouse: Warehouse, forecasts_df: DataFrame, now: datetime) -> list[Outcome]:
    """Rebuild features, evaluate the previous outlook, retrain as needed, and publish a new outlook and buy advice.

    Both cover forecasts issued from `now` on. The advice derives from the outlook, so it uses the promoted models.
    """
    load_df, production_df, radiation_df, wind_df = map(
        warehouse.read, (HOURLY_LOAD, PRODUCTION, RADIATION, WIND)
    )
    features_outcome = warehouse.replace(
        FEATURE_TABLE, build_features(production_df, radiation_df, wind_df)
    )
    features_df = warehouse.read(FEATURE_TABLE)
    monitoring_outcomes = (
        [publish_monitoring(warehouse, features_df)]
        if warehouse.exists(PRODUCTION_OUTLOOK)
        else []
    )
    retrain_tasks = [
        partial(retrain, warehouse, model, features_df, forecasts_df, now)
        for model in PRODUCTION_MODELS
    ]
    retrain_outcomes = run_concurrently(warehouse.spark, retrain_tasks)
    outlook_outcome = publish_outlook(warehouse, forecasts_df, now)
    advice_df = day_ahead.build_buy_advice(
        warehouse.read(PRODUCTION_OUTLOOK), load_df, production_df, now
    )
    return [
        features_outcome,
        *monitoring_outcomes,
        *retrain_outcomes,
        outlook_outcome,
        warehouse.replace(day_ahead.DAY_AHEAD_ADVICE, advice_df),
    ]
