"""Test forecasting models on held-out data and check fits against brute-force references."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from gridlens.forecasting import (
    buy_days,
    day_ahead,
    models,
    monitoring,
    outlook,
    patterns,
    queries,
    registry,
)
from gridlens.forecasting.features import build_hourly_weather
from gridlens.forecasting.wind_curve import fit_logistic_curve
from gridlens.ingest.curated import Curated
from gridlens.periods import TRAINING_END
from gridlens.plain_sql import load_statement
from tests.builders import make_df, collect_rows, collect_sorted_rows
from tests.comparison import query_duckdb, to_pandas

CUTOFF = pd.Timestamp(TRAINING_END.replace(tzinfo=None))
KEY_COLUMNS = ["zone_id", "ts"]


def table(folder: str, name: str) -> pd.DataFrame:
    return to_pandas(query_duckdb(folder, load_statement(name)))


def read_hourly_means(folder: str, name: str) -> pd.DataFrame:
    df = table(folder, name)
    return df.assign(ts=df.ts.dt.floor("h")).groupby(KEY_COLUMNS).mean()


def absolute_error(
    predicted: pd.Series, actual: pd.Series, agg_func: str = "mean"
) -> float:
    return (predicted - actual).abs().agg(agg_func)


def hours_around_cutoff(
    spark,
    value_schema: str,
    make_values,
    days_before: int = 20,
    days_after: int = 5,
    zones=(1,),
):
    """Build hourly rows per zone, filling the value columns with `make_values(zone, hours since the cutoff)`."""
    offsets = range(-24 * days_before, 24 * days_after)
    rows = [
        (zone, TRAINING_END + timedelta(hours=hour), *make_values(zone, hour))
        for zone in zones
        for hour in offsets
    ]
    return make_df(spark, f"zone_id bigint, ts timestamp, {value_schema}", *rows)


@pytest.mark.parametrize(
    "model", [models.SOLAR, models.WIND, models.LOAD], ids=lambda model: model.name
)
def test_held_out_data_does_not_leak_into_model_or_first_day_predictions(
    spark, warehouse, model
):
    def train_and_evaluate(test_scale: float) -> tuple:
        def make_values(_: int, hour: int) -> tuple:
            return (
                hour % 24,
                hour % 24,
                *[(100 + hour % 24) * (test_scale if hour >= 0 else 1)] * 3,
            )

        schema = "global_wm2 double, wind_kmh double, solar_mw double, wind_mw double, load_mw double"
        features = hours_around_cutoff(spark, schema, make_values, days_after=1)
        models.train(warehouse, model, features, TRAINING_END)
        saved_model = warehouse.read(model.table)
        predictions = collect_sorted_rows(
            model.test(features, saved_model, TRAINING_END), "ts", "predicted_mw"
        )
        return (
            saved_model.first().parameters,
            predictions,
            saved_model.first().test_mae_mw,
        )

    *baseline, baseline_mae = train_and_evaluate(1.0)
    *scaled, scaled_mae = train_and_evaluate(1.3)
    assert baseline == scaled
    assert baseline_mae < 1 < scaled_mae


def test_outlook_beats_training_mean_baseline(spark, folder, learnable):
    features = table(folder, "feature_table").query("ts < @CUTOFF")
    result = to_pandas(queries.forecast_next_24h(spark, folder))
    assert not result.duplicated(["zone_id", "issued_at", "valid_at"]).any()
    result = result.assign(ts=result.valid_at.dt.floor("h")).join(
        read_hourly_means(folder, "normalize_production"), KEY_COLUMNS
    )
    for model in models.PRODUCTION_MODELS:
        training = features.dropna(subset=[model.feature, model.target]).groupby(
            "zone_id"
        )[model.target]
        predicted = result[f"predicted_{model.target}"]
        actual = result[f"grid_{model.target}"]
        can_predict = result[model.feature].notna() & (
            result.zone_id.map(training.count()) >= 168
        )
        assert (predicted.notna() == can_predict).all() and (
            predicted[can_predict] >= 0
        ).all()
        if learnable:
            assert absolute_error(predicted, actual) <= 0.4 * absolute_error(
                result.zone_id.map(training.mean())[can_predict], actual
            )


OUTLOOK_SCHEMA = "zone_id bigint, issued_at timestamp, valid_at timestamp, predicted_solar_mw double, predicted_wind_mw double"
SOURCES_SCHEMA = "grid_solar_mw double, regional_solar_mw double, grid_wind_mw double, regional_wind_mw double"


def test_day_ahead_advice_needs_no_future_rows_and_skips_missing_predictions(spark):
    load = hours_around_cutoff(
        spark, "load_mw double", lambda *_: (1000,), days_after=0, zones=(1, 2)
    )
    production = hours_around_cutoff(
        spark,
        SOURCES_SCHEMA,
        lambda *_: (10, 10, 5, None),
        days_after=0,
        zones=(1, 2, 3),
    )
    predictions = [
        (
            zone,
            TRAINING_END,
            TRAINING_END + timedelta(hours=lead_hours),
            None if zone == 2 else solar,
            100,
        )
        for zone in (1, 2, 3)
        for lead_hours, solar in {1: 50, 2: 200, 3: None}.items()
    ]
    advice = day_ahead.build_buy_advice(
        make_df(spark, OUTLOOK_SCHEMA, *predictions), load, production, TRAINING_END
    )
    assert collect_rows(advice, "zone_id", "hours", "ratio", "buy", "best_hour") == [
        (1, 2, pytest.approx(0.35), 1, TRAINING_END + timedelta(hours=2))
    ]


def test_advice_uses_only_hours_completed_by_issue_time(spark):
    issue_times = [TRAINING_END + timedelta(hours=hours) for hours in (30, 30.5, 31)]
    predictions = make_df(
        spark,
        OUTLOOK_SCHEMA,
        *[
            (1, issued_at, issued_at + timedelta(hours=24), 0, 0)
            for issued_at in issue_times
        ],
    )
    load = hours_around_cutoff(
        spark, "load_mw double", lambda _, hour: (1360 if hour >= 30 else 1000,)
    )
    advice = day_ahead.build_buy_advice(
        predictions,
        load,
        hours_around_cutoff(spark, SOURCES_SCHEMA, lambda *_: [1] * 4),
        TRAINING_END,
    )
    assert collect_sorted_rows(advice, "issued_at", "expected_load_mw") == list(
        zip(issue_times, [1000, 1000, pytest.approx(1005)])
    )


def test_monitoring_separates_weather_forecast_error_from_model_error(spark):
    schema = "global_wm2 double, solar_mw double"
    features = hours_around_cutoff(
        spark,
        schema,
        lambda _, hour: (hour % 2 * 100, hour % 2 * 200 + 5 * (hour >= 0)),
    )
    fitted = models.SOLAR.fit(features, TRAINING_END).withColumn(
        "trained_until", lit(TRAINING_END)
    )
    valid_at = TRAINING_END + timedelta(hours=3)
    stored_outlook = make_df(
        spark,
        "zone_id bigint, issued_at timestamp, valid_at timestamp, global_wm2 double, predicted_solar_mw double",
        (1, valid_at - timedelta(minutes=61), valid_at, 130, 260),
        (1, valid_at - timedelta(minutes=120), valid_at, 90, 180),
        (1, valid_at - timedelta(minutes=60), valid_at, None, None),
    )
    (row,) = collect_rows(
        monitoring.compute_errors_by_lead_time(
            models.SOLAR, fitted, stored_outlook, features
        )
    )
    assert row == pytest.approx((1, "solar", 2, 2, 10, 20, 40, 5, 105))


def test_stored_outlook_beats_training_mean_baseline(spark, sample_folder):
    for _, metrics in to_pandas(
        queries.forecast_monitoring(spark, sample_folder)
    ).groupby("model"):
        errors = metrics.filter(like="_mae_mw").mul(metrics.pairs, axis=0).sum()
        assert (
            max(errors.forecast_mae_mw, errors.hindsight_mae_mw)
            <= 0.4 * errors.baseline_mae_mw
        )


def test_forecasts_are_filtered_to_horizon_and_duplicates_are_averaged(spark):
    def make_forecast(
        issue_offset_hours: int, lead_hours: int, radiation: float, wind: float | None
    ) -> tuple:
        issued_at = TRAINING_END + timedelta(hours=issue_offset_hours)
        return 1, issued_at, issued_at + timedelta(hours=lead_hours), radiation, wind

    out_of_range = [
        make_forecast(-1, 5, 1, 1),
        make_forecast(0, 0, 1, 1),
        make_forecast(0, 25, 1, 1),
    ]
    forecasts = make_df(
        spark,
        "weather_forecasts",
        *out_of_range,
        make_forecast(0, 24, 100, 10),
        make_forecast(0, 24, 300, np.nan),
    )
    assert collect_rows(
        outlook.prepare_weather_forecasts(forecasts, TRAINING_END),
        "global_wm2",
        "wind_kmh",
    ) == [(200, 36)]


def test_zone_without_history_falls_back_to_pooled_buy_day_model(spark, warehouse):
    def make_day(zone_id: int, offset: int, wind: float) -> tuple:
        return (
            zone_id,
            CUTOFF.date() + timedelta(days=offset),
            0.2,
            wind,
            9000.0,
            wind / 2,
            int(wind >= 0.6),
        )

    schema = "zone_id bigint, day date, sun double, wind double, avg_load_mw double, ratio double, buy int"
    history = [make_day(1, -days_ago, days_ago % 10 / 10) for days_ago in range(1, 60)]
    daily_features = make_df(
        spark, schema, *history, make_day(2, 0, 0.1), make_day(2, 1, 1)
    )
    buy_days.train(warehouse, daily_features, CUTOFF.date())
    saved_model = warehouse.read(buy_days.BUY_DAY_MODEL)
    assert collect_sorted_rows(
        buy_days.predict(daily_features.where("zone_id = 2"), saved_model),
        "buy",
        "predicted_buy",
    ) == [(0, 0), (1, 1)]
    assert collect_rows(
        saved_model.where("zone_id IS NULL"), "test_days", "test_error_rate"
    ) == [(2, 0)]


def test_station_imputation_beats_mean_baseline_on_held_out_days(
    spark, folder, learnable
):
    speeds = (
        read_hourly_means(folder, "normalize_wind")
        .dropna(subset="wind_model_kmh")
        .reset_index()
    )
    training_counts = (
        speeds[speeds.ts.dt.day % 5 != 0]
        .groupby("zone_id")
        .count()
        .filter(regex="mast|city|archive")
    )

    result = to_pandas(queries.wind_station_imputation(spark, folder))
    assert len(result) == speeds.zone_id.map((training_counts >= 48).sum(axis=1)).sum()
    assert (result.estimate_kmh >= 0).all() and (
        result.imputed == result.observed_kmh.isna()
    ).all()
    assert result.filled_kmh.equals(result.observed_kmh.fillna(result.estimate_kmh))
    held_out = result.ts.dt.day % 5 == 0
    training_mean = (
        result.observed_kmh.mask(held_out)
        .groupby([result.zone_id, result.station])
        .transform("mean")
    )
    actual = result.observed_kmh[held_out]
    if learnable:
        assert absolute_error(result.estimate_kmh, actual) <= 0.4 * absolute_error(
            training_mean, actual
        )


def test_retrains_only_triggered_zones_and_promotes_only_better_versions(
    spark, warehouse
):
    stable_zone, added_capacity_zone, drift_zone, transient_fault_zone, new_zone = (
        zones
    ) = range(1, 6)

    def make_values(zone: int, hour: int) -> tuple:
        radiation = (
            hour
            % 24
            * 10
            * (3 if zone in (drift_zone, transient_fault_zone) and hour >= 0 else 1)
        )
        doubled = (zone == added_capacity_zone and hour >= 0) or (
            zone == transient_fault_zone and 0 <= hour < 200
        )
        output = (
            min(radiation, 400) * (1 + doubled) + hour % 7
            if zone != transient_fault_zone
            else radiation * (1 + doubled) + hour % 7
        )
        return radiation, None if zone == new_zone and hour < 0 else output

    features = hours_around_cutoff(
        spark,
        "global_wm2 double, solar_mw double",
        make_values,
        days_after=14,
        zones=zones,
    )
    for days in (0, 14, 14):
        now = TRAINING_END + timedelta(days=days)
        registry.retrain(
            warehouse, models.SOLAR, features, make_df(spark, "weather_forecasts"), now
        )

    history = registry.read_version_history(warehouse, models.SOLAR)
    assert collect_sorted_rows(history, "zone_id", "version", "trigger", "in_use") == [
        (stable_zone, 1, "initial", True),
        (added_capacity_zone, 1, "initial", False),
        (added_capacity_zone, 2, "error", True),
        (drift_zone, 1, "initial", False),
        (drift_zone, 2, "drift", True),
        (transient_fault_zone, 1, "initial", True),
        (transient_fault_zone, 2, "drift", False),
        (new_zone, 1, "initial", True),
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            warehouse.read(models.SOLAR.table), "zone_id", "version"
        )
    ] == [1, 2, 2, 1, 1]


def test_every_retrained_zone_has_exactly_one_version_in_use(spark, folder):
    history = to_pandas(queries.retrain_on_drift(spark, folder))
    assert (
        set(history.model) == {"solar", "wind"}
        and not history.duplicated(["model", "zone_id", "version"]).any()
    )
    assert (history.groupby(["model", "zone_id"]).in_use.sum() == 1).all()
    challengers = history[history.version > 1]
    assert (
        challengers.in_use == (challengers.mae_mw < challengers.in_use_mae_mw)
    ).all()


def test_wind_curve_fit_has_lowest_rmse_among_random_perturbations(
    spark, folder, learnable
):
    observations = read_hourly_means(folder, "normalize_production").join(
        read_hourly_means(folder, "normalize_wind")
    )
    observations = observations[["wind_model_kmh", "grid_wind_mw"]].dropna()
    result = to_pandas(queries.wind_curve_fit(spark, folder))
    assert dict(zip(result.zone_id, result.hours)) == dict(
        observations.groupby("zone_id").size().loc[lambda n: n >= 336]
    )
    if learnable:
        assert result.notna().all(axis=None)

    rng = np.random.default_rng(2)
    for zone_id, _, *fitted_params, rmse in result.dropna().itertuples(index=False):
        speed, output = observations.loc[zone_id].values.T
        noise_scales = np.repeat([0, 1e-5, 1e-2, 0.7], [1, 50, 50, 300])[:, None]
        capacity, midpoint, width = (
            fitted_params * np.exp(rng.normal(size=(401, 3)) * noise_scales)
        ).T[:, :, None]
        errors = np.sqrt(
            ((capacity / (1 + np.exp((midpoint - speed) / width)) - output) ** 2).mean(
                axis=1
            )
        )
        assert errors[0] == pytest.approx(rmse) and errors.argmin() == 0


@pytest.mark.parametrize(
    "curve", [(3000, 25, 5), (2, 55, 9), (500, 8, 0.7), (900, 30, 60)]
)
def test_wind_curve_fit_recovers_parameters_from_noise_free_data(curve):
    capacity, midpoint, width = curve
    speed = np.random.default_rng(4).uniform(0, 50, 400)
    fitted = fit_logistic_curve(
        speed, capacity / (1 + np.exp((midpoint - speed) / width))
    )
    assert fitted == pytest.approx((*curve, 0), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize(
    "output",
    [
        lambda v: 0 * v,
        lambda v: 0 * v + 7,
        lambda v: 60 - v,
        lambda v: -v,
        lambda v: (v > 20) * 9.0,
        lambda v: 1.1**v,
    ],
    ids=["zero", "constant", "falling", "negative", "step", "exponential"],
)
def test_wind_curve_fit_returns_none_for_degenerate_data(output):
    speed = np.random.default_rng(4).uniform(0, 50, 400)
    assert fit_logistic_curve(speed, output(speed)) is None
    assert fit_logistic_curve(0 * speed + 3.3, speed) is None


def day_vectors(folder: str) -> pd.DataFrame:
    weather = (
        read_hourly_means(folder, "hourly_radiation")
        .join(read_hourly_means(folder, "normalize_wind"))
        .reset_index()
    )
    scaled = weather.assign(
        sun=weather.global_wm2 / 100, wind=weather.wind_model_kmh / 10
    )
    scaled = scaled.assign(day=scaled.ts.dt.date, hour=scaled.ts.dt.hour)
    return scaled.pivot(
        index=["zone_id", "day"], columns="hour", values=["sun", "wind"]
    ).dropna()


@pytest.mark.parametrize("size", ["sample_folder", "large_sample_folder"])
def test_approximate_nearest_neighbours_are_within_tolerance_of_brute_force(
    spark, request, size
):
    vectors = day_vectors(request.getfixturevalue(size))
    values = vectors.to_numpy()
    days = vectors.index.get_level_values("day").to_numpy("datetime64[D]")
    result = to_pandas(
        queries.similar_weather_days(spark, request.getfixturevalue(size))
    )
    distances = result.groupby(["zone_id", "day"]).distance.agg(list).to_dict()
    within_tolerance = []
    for key, vector, day in zip(vectors.index, values, days):
        exact_distances = np.sort(np.linalg.norm(values[days < day] - vector, axis=1))[
            :5
        ]
        assert len(distances.get(key, [])) == len(exact_distances)
        within_tolerance += [
            distance <= 1.1 * exact_distances[-1] for distance in distances.get(key, [])
        ]
    assert np.mean(within_tolerance) >= 0.99


def test_exhaustive_search_returns_exact_nearest_earlier_days(spark, folder):
    vectors = day_vectors(folder)
    curated = Curated.at(spark, folder)
    expected = []
    for (zone_id, day), vector in vectors.iterrows():
        earlier = vectors[vectors.index.get_level_values("day") < day]
        nearest = np.sqrt(((earlier - vector) ** 2).sum(axis=1)).nsmallest(5)
        expected += [
            (zone_id, day, rank, *match, pytest.approx(distance))
            for rank, (match, distance) in enumerate(nearest.items(), 1)
        ]
    weather = build_hourly_weather(curated.radiation(), curated.wind())
    assert (
        collect_sorted_rows(patterns.find_similar_days(weather, beam=100)) == expected
    )


def test_load_shapes_exclude_days_with_missing_hours_or_spikes(spark):
    load = hours_around_cutoff(
        spark, "load_mw double", lambda _, hour: (900 if hour == 30 else 100,), 0, 3
    )
    shapes = patterns.build_load_shapes(
        load.where(col("ts") != TRAINING_END + timedelta(hours=50))
    )
    assert collect_rows(shapes) == [(1, CUTOFF.date(), 100, [1] * 24)]
