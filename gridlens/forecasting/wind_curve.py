"""Least-squares fitting of a logistic wind power curve for each zone."""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.forecasting.features import (
    OUTPUT_COLUMNS,
    WIND_SPEED_COLUMNS,
    compute_hourly_means,
)

MIN_HOURS = 336

_RESULT_COLUMNS = ("capacity_mw", "midpoint_kmh", "width_kmh", "rmse_mw")
_MAX_ITERATIONS = 300


def fit_wind_curves(
    production: DataFrame, wind: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Fit output = capacity / (1 + exp(-(speed - midpoint) / width)) for every zone with enough hours.

    Rows are first aggregated to hourly means, so a task holds at most 8,784 pairs per zone and year, and
    solver iterations need no extra Spark passes. The results are null if there is no unique finite optimum.
    """
    arrow_schema = pa.schema(
        [
            ("zone_id", pa.int64()),
            ("hours", pa.int64()),
            *[(name, pa.float64()) for name in _RESULT_COLUMNS],
        ]
    )

    def fit_zone(samples: pa.Table) -> pa.Table:
        if samples.num_rows < min_hours:
            return arrow_schema.empty_table()
        curve = (
            fit_logistic_curve(
                samples["wind_kmh"].to_numpy(), samples["wind_mw"].to_numpy()
            )
            or ()
        )
        row = {
            "zone_id": samples["zone_id"][0].as_py(),
            "hours": samples.num_rows,
            **dict(zip(_RESULT_COLUMNS, curve)),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    hourly_df = (
        compute_hourly_means([(production, OUTPUT_COLUMNS), (wind, WIND_SPEED_COLUMNS)])
        .select("zone_id", "wind_kmh", "wind_mw")
        .dropna()
    )
    spark_schema = "zone_id bigint, hours bigint, " + ", ".join(
        f"{name} double" for name in _RESULT_COLUMNS
    )
    return hourly_df.groupBy("zone_id").applyInArrow(fit_zone, spark_schema)


def fit_logistic_curve(
    speed: np.ndarray, output: np.ndarray
) -> tuple[float, float, float, float] | None:
    """Return the fitted capacity, midpoint, width and RMSE, or None if there is no unique finite optimum."""
    order = np.lexsort((output, speed))
    speed, output = speed[order], output[order]
    centre = speed.mean()
    scale = speed.std()
    peak = np.abs(output).max()
    if scale <= 1e-12 * abs(centre) or output.std() <= 1e-12 * peak:
        return None
    x, y = (speed - centre) / scale, output / peak

    midpoints = np.append(np.quantile(x, [0.05, 0.25, 0.5, 0.75, 0.95]), x[-1] + 1)
    initial_guesses = [
        _find_initial_parameters(x, y, midpoints, width) for width in (0.3, 1.5)
    ]
    sse, parameters, jacobian, converged = min(
        (_run_levenberg_marquardt(x, y, guess) for guess in initial_guesses),
        key=lambda fit: fit[0],
    )

    # The Jacobian loses rank as the curve degenerates into a constant, an exponential or a step function.
    singular_values = np.linalg.svd(jacobian, compute_uv=False)
    if singular_values[-1] <= 1e-6 * singular_values[
        0
    ] or sse >= _min_step_function_error(x, y) * (1 - 1e-9):
        return None
    if not converged:
        warnings.warn(
            f"a wind curve was still moving after {_MAX_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    log_capacity, midpoint, log_width = parameters
    return (
        peak * np.exp(log_capacity),
        centre + scale * midpoint,
        scale * np.exp(log_width),
        peak * np.sqrt(sse / len(x)),
    )


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -300, 300)))


def _find_initial_parameters(
    x: np.ndarray, y: np.ndarray, midpoints: np.ndarray, width: float
) -> np.ndarray:
    """Grid-search the midpoints at a fixed width, solving for the optimal capacity in closed form."""
    unit_curves = _logistic((x - midpoints[:, None]) / width)
    capacities = np.maximum(unit_curves @ y / (unit_curves**2).sum(axis=1), 1e-3)
    best_index = ((capacities[:, None] * unit_curves - y) ** 2).sum(axis=1).argmin()
    return np.array(
        [np.log(capacities[best_index]), midpoints[best_index], np.log(width)]
    )


def _run_levenberg_marquardt(
    x: np.ndarray, y: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, bool]:
    """Minimize squared error with Levenberg-Marquardt. Capacity and width are fitted in log space to stay positive."""

    def evaluate(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = np.exp(theta[2])
        z = (x - theta[1]) / width
        unit_curve = _logistic(z)
        predicted = np.exp(theta[0]) * unit_curve
        derivative = predicted * (1 - unit_curve)
        return y - predicted, np.stack(
            [predicted, -derivative / width, -derivative * z]
        )

    residuals, jacobian = evaluate(parameters)
    damping = 1e-3
    for _ in range(_MAX_ITERATIONS):
        approx_hessian = jacobian @ jacobian.T
        step = np.linalg.solve(
            approx_hessian + damping * np.diag(approx_hessian.diagonal() + 1e-30),
            jacobian @ residuals,
        )
        if (step_norm := np.abs(step).max()) < 1e-10:
            break
        trial = parameters + step / max(1.0, step_norm)
        trial_residuals, trial_jacobian = evaluate(trial)
        if trial_residuals @ trial_residuals <= residuals @ residuals * (1 + 1e-14):
            parameters = trial
            residuals = trial_residuals
            jacobian = trial_jacobian
            damping = max(damping / 10, 1e-14)
        else:
            damping *= 10
    return residuals @ residuals, parameters, jacobian, step_norm < 1e-6


def _min_step_function_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum sum of squared errors for a step from zero to a constant. `x` must be sorted."""
    split_indices = np.flatnonzero(np.diff(x, prepend=-np.inf))
    suffix_sums = np.maximum(np.cumsum(y[::-1])[::-1][split_indices], 0)
    return y @ y - (suffix_sums**2 / (len(x) - split_indices)).max()
