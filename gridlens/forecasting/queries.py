"""Entry points that run each forecasting job on a landing folder, writing tables and models to a scratch warehouse."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from gridlens.analytics.balance import aggregate_hourly_totals
from gridlens.forecasting import (
    buy_days,
    day_ahead,
    drift,
    evaluation,
    features,
    models,
    outlook,
    patterns,
    registry,
)
from gridlens.forecasting.monitoring import FORECAST_MONITORING, publish_monitoring
from gridlens.forecasting.stations import impute_stations
from gridlens.forecasting.wind_curve import fit_wind_curves
from gridlens.ingest.curated import Curated
from gridlens.operators.columns import union_by_name
from gridlens.periods import TRAINING_END
from gridlens.session import materialize, run_concurrently
from gridlens.sinks.warehouse import Warehouse

_RETRAINING_INTERVAL = timedelta(weeks=2)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the feature table: hourly production and weather with lag and calendar features."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(features.FEATURE_TABLE, _read_features(spark, folder))
    return warehouse.read(features.FEATURE_TABLE)


def solar_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict solar output from radiation on the test set, with the hour-of-day mean as the baseline."""
    return _train_and_test(
        models.SOLAR,
        _build_training_set(spark, folder, models.SOLAR),
        evaluation.mean_by_hour,
    )


def wind_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict wind output from wind speed on the test set, with the zone mean as the baseline."""
    return _train_and_test(
        models.WIND,
        _build_training_set(spark, folder, models.WIND),
        evaluation.overall_mean,
    )


def load_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict day-ahead load on the test set, with the zone median as the baseline."""
    hourly_df = materialize(
        Curated.at(spark, folder).hourly_load().drop("readings"), "training-set"
    )
    return _train_and_test(models.LOAD, hourly_df, evaluation.overall_median)


def forecast_next_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save both production models, then write and return their outlook for every weather forecast."""
    warehouse, _ = _train_and_publish_outlook(spark, folder)
    return warehouse.read(outlook.PRODUCTION_OUTLOOK)


def forecast_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return outlook errors by lead time, separating weather forecast error from model error."""
    warehouse, hourly_df = _train_and_publish_outlook(spark, folder)
    publish_monitoring(warehouse, hourly_df)
    return warehouse.read(FORECAST_MONITORING)


def day_ahead_buy_advice(spark: SparkSession, folder: str) -> DataFrame:
    """For each weather forecast, recommend whether to buy in the next 24 hours and identify the best hour."""
    curated = Curated.at(spark, folder)
    load_df = materialize(curated.hourly_load(), "hourly-load")
    return day_ahead.build_buy_advice(
        forecast_next_24h(spark, folder), load_df, curated.production(), TRAINING_END
    )


def solar_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weekly error of a retrained solar model with a previous-day persistence baseline."""
    return evaluation.backtest_solar(_read_features(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure radiation and wind drift since training for each zone, using the population stability index (PSI)."""
    return drift.compute_psi(_read_features(spark, folder), col("ts") >= TRAINING_END)


def retrain_on_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model versions registered by initial training and by a retraining check two weeks later."""
    warehouse = Warehouse.scratch(spark)
    hourly_df = _build_training_set(spark, folder, *models.PRODUCTION_MODELS)
    forecasts_df = Curated.at(spark, folder).landing.read("weather_forecasts")

    def run_retraining_cycles(model: models.ZoneModel) -> DataFrame:
        for as_of in (TRAINING_END, TRAINING_END + _RETRAINING_INTERVAL):
            registry.retrain(warehouse, model, hourly_df, forecasts_df, as_of)
        return registry.read_version_history(warehouse, model)

    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(run_retraining_cycles, model)
                for model in models.PRODUCTION_MODELS
            ],
        )
    )


def wind_station_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly readings for each wind station, imputing missing hours from the weather model."""
    return impute_stations(Curated.at(spark, folder).wind())


def wind_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each zone's effective wind capacity and the wind speed at half capacity."""
    curated = Curated.at(spark, folder)
    return fit_wind_curves(curated.production(), curated.wind())


def load_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose hourly load into day and hour-of-day effects and a residual."""
    return patterns.decompose_load(Curated.at(spark, folder).hourly_load())


def load_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the daily load curves of all zones into four typical shapes."""
    return patterns.cluster_load_shapes(Curated.at(spark, folder).hourly_load())


def similar_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find five earlier days with similar weather for each zone and day."""
    return patterns.find_similar_days(_read_weather(Curated.at(spark, folder)))


def _read_features(spark: SparkSession, folder: str) -> DataFrame:
    curated = Curated.at(spark, folder)
    return features.build_features(
        curated.production(), curated.radiation(), curated.wind()
    )


def _read_weather(curated: Curated) -> DataFrame:
    return features.build_hourly_weather(curated.radiation(), curated.wind())


def _build_training_set(
    spark: SparkSession, folder: str, *to_train: models.ZoneModel
) -> DataFrame:
    columns = [column for model in to_train for column in (model.feature, model.target)]
    return materialize(
        _read_features(spark, folder).select("zone_id", "ts", *columns), "training-set"
    )


def _train_and_publish_outlook(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, DataFrame]:
    """Train both production models and publish their outlook, then return the warehouse and the hourly dataset."""
    warehouse = Warehouse.scratch(spark)
    hourly_df = _build_training_set(spark, folder, *models.PRODUCTION_MODELS)
    training_tasks = [
        partial(models.train, warehouse, model, hourly_df, TRAINING_END)
        for model in models.PRODUCTION_MODELS
    ]
    run_concurrently(spark, training_tasks)
    outlook.publish_outlook(
        warehouse,
        Curated.at(spark, folder).landing.read("weather_forecasts"),
        TRAINING_END,
    )
    return warehouse, hourly_df


def _train_and_test(
    model: models.ZoneModel, hours: DataFrame, baseline: evaluation.Baseline
) -> DataFrame:
    warehouse = Warehouse.scratch(hours.sparkSession)
    models.train(warehouse, model, hours, TRAINING_END)
    return evaluation.compare_to_baseline(
        model, warehouse.read(model.table), hours, baseline, TRAINING_END
    )
