"""Model registry: retrain the production models when needed and promote only versions with a lower error."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from gridlens.forecasting.drift import PSI_THRESHOLD, compute_psi
from gridlens.forecasting.models import ZoneModel
from gridlens.forecasting.outlook import prepare_weather_forecasts
from gridlens.functions.statistics import mean_absolute_error
from gridlens.functions.times import hour_start
from gridlens.operators.ranking import latest_per_group
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for retraining a zone and holdout requirements for evaluating a new version."""

    drift_limit: float = PSI_THRESHOLD
    error_growth: float = 1.25
    holdout: timedelta = timedelta(days=5)
    min_holdout_hours: int = 24


def get_versions_table_name(model: ZoneModel) -> str:
    return f"{model.table}_versions"


def retrain(
    warehouse: Warehouse,
    model: ZoneModel,
    features: DataFrame,
    forecasts: DataFrame,
    now: datetime,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> Outcome:
    """Register a new version for every zone with feature drift, increased error or no model yet.

    A candidate is trained on data before the holdout period (the last days before `now`), which the active
    version has not seen either. It is promoted only if its holdout error is lower. All versions are retained,
    and the model table used to score the outlook is overwritten with the active ones. Rerunning with the
    same `now` registers nothing.
    """
    trained_until = now - policy.holdout
    examples = model.examples(features).filter(col("ts") < now)
    holdout = warehouse.stage(
        f"{model.name}_holdout",
        _build_holdout_set(model, examples, forecasts, trained_until),
    )
    if warehouse.exists(get_versions_table_name(model)):
        active_versions = _get_active_versions(
            warehouse.read(get_versions_table_name(model))
        )
        health = warehouse.stage(
            f"{model.name}_health",
            _check_model_health(
                model, active_versions, examples, holdout, trained_until, policy
            ),
        )
    else:
        health = warehouse.spark.createDataFrame([], _HEALTH_SCHEMA).limit(0)

    retraining_examples = examples.join(
        health.filter(col("trigger").isNull()), "zone_id", "left_anti"
    )
    candidates = warehouse.stage(
        f"{model.name}_candidates", model.fit(retraining_examples, trained_until)
    )
    versions = (
        candidates.join(_compute_holdout_errors(model, candidates, holdout), "zone_id")
        .filter(col("holdout_hours") >= policy.min_holdout_hours)
        .join(health, "zone_id", "left")
        .select(
            "zone_id",
            (coalesce("last_version", lit(0)) + 1).alias("version"),
            lit(trained_until).alias("trained_until"),
            coalesce("trigger", lit("initial")).alias("trigger"),
            "psi",
            "train_hours",
            "holdout_hours",
            "mae_mw",
            "in_use_mae_mw",
            coalesce(col("mae_mw") < col("in_use_mae_mw"), lit(True)).alias("promoted"),
            "parameters",
        )
    )
    if warehouse.exists(get_versions_table_name(model)):
        versions = warehouse.read(get_versions_table_name(model)).unionByName(versions)
    outcome = warehouse.replace(get_versions_table_name(model), versions)
    warehouse.replace(
        model.table,
        _get_active_versions(warehouse.read(get_versions_table_name(model))).select(
            versions.columns
        ),
    )
    return outcome


def read_version_history(warehouse: Warehouse, model: ZoneModel) -> DataFrame:
    """Return every registered version of a model with its training trigger, metrics and active status."""
    latest_promoted = F.max(when(col("promoted"), col("version"))).over(
        Window.partitionBy("zone_id")
    )
    versions = warehouse.read(get_versions_table_name(model)).drop("parameters")
    return versions.select(
        lit(model.name).alias("model"),
        "*",
        (col("version") == latest_promoted).alias("in_use"),
    )


_HEALTH_SCHEMA = (
    "zone_id bigint, last_version int, psi double, in_use_mae_mw double, trigger string"
)


def _get_active_versions(versions: DataFrame) -> DataFrame:
    zone_window = Window.partitionBy("zone_id")
    annotated_versions = versions.withColumns(
        {
            "last_version": F.max("version").over(zone_window),
            "last_trained": F.max("trained_until").over(zone_window),
        }
    )
    return latest_per_group(
        annotated_versions.filter("promoted"), ["zone_id"], ["version"]
    )


def _build_holdout_set(
    model: ZoneModel, examples: DataFrame, forecasts: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Build the holdout set using forecast weather where available, to match the inputs at inference time."""
    hourly_forecasts = (
        prepare_weather_forecasts(forecasts, holdout_start - timedelta(days=1))
        .groupBy("zone_id", hour_start("valid_at").alias("ts"))
        .agg(avg(model.feature).alias("forecast"))
    )
    holdout = examples.filter(col("ts") >= holdout_start).join(
        hourly_forecasts, ["zone_id", "ts"], "left"
    )
    return holdout.select(
        "zone_id",
        "ts",
        coalesce("forecast", model.feature).alias(model.feature),
        model.target,
    )


def _compute_holdout_errors(
    model: ZoneModel, fitted_models: DataFrame, holdout: DataFrame
) -> DataFrame:
    return (
        model.predict(
            holdout.join(fitted_models.select("zone_id", "parameters"), "zone_id")
        )
        .groupBy("zone_id")
        .agg(
            count("*").alias("holdout_hours"),
            mean_absolute_error(col("predicted_mw"), col(model.target)).alias("mae_mw"),
        )
    )


def _check_model_health(
    model: ZoneModel,
    active_versions: DataFrame,
    examples: DataFrame,
    holdout: DataFrame,
    trained_until: datetime,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Return the drift, current error and retraining `trigger` (if any) for each zone with a model."""
    examples_with_cutoff = examples.join(
        active_versions.select("zone_id", "trained_until"), "zone_id"
    )
    drift = compute_psi(
        examples_with_cutoff,
        col("ts") >= col("trained_until"),
        [model.feature],
        policy.drift_limit,
    )
    errors = _compute_holdout_errors(model, active_versions, holdout).select(
        "zone_id", col("mae_mw").alias("in_use_mae_mw")
    )
    trigger = (
        when(col("last_trained") >= trained_until, None)
        .when(col("retrain"), "drift")
        .when(col("in_use_mae_mw") > policy.error_growth * col("mae_mw"), "error")
    )
    return (
        active_versions.select("zone_id", "last_version", "last_trained", "mae_mw")
        .join(drift, "zone_id", "left")
        .join(errors, "zone_id", "left")
        .select(
            "zone_id", "last_version", "psi", "in_use_mae_mw", trigger.alias("trigger")
        )
    )
