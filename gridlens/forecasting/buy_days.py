"""Predict the probability of a buy day from weather and calendar features only.

Daily coverage is modelled as a linear function of sun and wind, scaled up on weekends when load is lower.
Each zone's two coefficients are shrunk towards the pooled coefficients, which are also the fallback for
zones without history. The buy probability is P(predicted coverage + residual >= threshold).
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from gridlens.functions.bands import BUY_THRESHOLD
from gridlens.functions.statistics import logistic
from gridlens.functions.times import is_weekend, utc_day
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse

BUY_DAY_MODEL = "buy_day_model"
MIN_WEATHER_HOURS = 18

# Power curve of a typical turbine fleet: the wind speed at half output and the approximate ramp width.
_HALF_POWER_KMH, _RAMP_KMH = 25.0, 5.0
_BRIGHT_DAY_WM2 = 200.0
# Shrinkage towards the pooled model: in days of full sun or wind for the coefficients, in days for the spread.
_PULL, _SPREAD_PULL_DAYS = 0.2, 5
_PARAMETERS = ("per_sun", "per_wind", "weekend_factor", "spread")


def build_labelled_days(coverage_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return days with a non-null ratio and enough weather data, with `sun` and `wind` scaled to roughly [0, 1]."""
    daily_weather_df = (
        weather_df.groupBy("zone_id", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("hours"),
            (avg("global_wm2") / _BRIGHT_DAY_WM2).alias("sun"),
            avg(logistic((col("wind_kmh") - _HALF_POWER_KMH) / _RAMP_KMH)).alias(
                "wind"
            ),
        )
        .filter(col("hours") >= MIN_WEATHER_HOURS)
    )
    labelled_df = coverage_df.filter(col("ratio").isNotNull()).join(
        daily_weather_df, ["zone_id", "day"]
    )
    return labelled_df.select(
        "zone_id", "day", "sun", "wind", "avg_load_mw", "ratio", "buy"
    )


def fit(days_df: DataFrame) -> DataFrame:
    """Fit per-zone parameters, plus pooled parameters in a row with a null `zone_id`."""
    weekend = is_weekend("day")
    load = col("avg_load_mw")
    factor = (
        days_df.agg(
            try_divide(avg(when(~weekend, load)), avg(when(weekend, load)))
        ).first()[0]
        or 1.0
    )
    scaled_df = _scale_weekends(days_df.withColumn("weekend_factor", lit(factor)))
    # Clip the ratio: near-zero load gives values in the thousands, which would dominate a least-squares fit.
    sun = col("sun")
    wind = col("wind")
    ratio = least(greatest("ratio", lit(0.0)), lit(1.0))
    products = {
        "ss": sun * sun,
        "sw": sun * wind,
        "ww": wind * wind,
        "sr": sun * ratio,
        "wr": wind * ratio,
    }
    agg_exprs = [
        F.sum(product).alias(name)
        for name, product in (products | {"rr": ratio * ratio}).items()
    ]
    agg_exprs.append(count("*").alias("train_days"))

    pooled = _solve_ridge(scaled_df.agg(*agg_exprs).fillna(0), 0.0, 0.0, 0.1).first()
    per_zone_df = _solve_ridge(
        scaled_df.groupBy("zone_id").agg(*agg_exprs),
        pooled.per_sun,
        pooled.per_wind,
        pooled.spread,
    )
    columns = ["train_days", "per_sun", "per_wind", "spread"]
    pooled_df = days_df.sparkSession.range(1).select(
        lit(None), *[lit(pooled[name]) for name in columns]
    )
    return (
        per_zone_df.select("zone_id", *columns)
        .union(pooled_df)
        .withColumn("weekend_factor", lit(factor))
    )


def predict(
    days_df: DataFrame, fitted_df: DataFrame, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Add the buy-day `probability` and `predicted_buy` to rows with zone, day and weather columns."""
    pooled = fitted_df.filter(col("zone_id").isNull()).first()
    joined_df = days_df.join(
        fitted_df.select("zone_id", *_PARAMETERS), "zone_id", "left"
    )
    scaled_df = _scale_weekends(
        joined_df.fillna({name: pooled[name] for name in _PARAMETERS})
    )
    expected_ratio = col("per_sun") * col("sun") + col("per_wind") * col("wind")
    probability = logistic(
        (expected_ratio - threshold) / (col("spread") * math.sqrt(3) / math.pi)
    )
    return scaled_df.withColumn("probability", probability).withColumn(
        "predicted_buy", (col("probability") >= 0.5).cast("int")
    )


def train(warehouse: Warehouse, days_df: DataFrame, until: date) -> Outcome:
    """Fit on the days before `until` and save the model with its Brier score and error rate on the held-out days."""
    fitted_df = fit(days_df.filter(col("day") < until))
    metrics_df = (
        predict(days_df.filter(col("day") >= until), fitted_df)
        .rollup(col("zone_id").alias("tested_zone"))
        .agg(
            count("*").alias("test_days"),
            avg((col("probability") - col("buy")) ** 2).alias("test_brier_score"),
            avg(F.abs(col("predicted_buy") - col("buy"))).alias("test_error_rate"),
        )
    )
    evaluated_df = fitted_df.join(
        metrics_df, col("zone_id").eqNullSafe(col("tested_zone")), "left"
    ).drop("tested_zone")
    return warehouse.replace(
        BUY_DAY_MODEL, evaluated_df.withColumn("trained_until", lit(until))
    )


def _scale_weekends(days_df: DataFrame) -> DataFrame:
    factor = when(is_weekend("day"), col("weekend_factor")).otherwise(1.0)
    return days_df.withColumns(
        {"sun": col("sun") * factor, "wind": col("wind") * factor}
    )


def _solve_ridge(
    sums_df: DataFrame, prior_sun: float, prior_wind: float, prior_spread: float
) -> DataFrame:
    """Fit a ridge regression centred on a prior by solving each row's two normal equations with Cramer's rule."""
    ss, sw, ww, sr, wr, rr = map(col, ("ss", "sw", "ww", "sr", "wr", "rr"))
    sun_rhs = sr + _PULL * prior_sun
    wind_rhs = wr + _PULL * prior_wind
    determinant = (ss + _PULL) * (ww + _PULL) - sw * sw
    a, b = col("per_sun"), col("per_wind")
    squared_error = (
        rr - 2 * (a * sr + b * wr) + a * a * ss + 2 * a * b * sw + b * b * ww
    )
    variance = (F.abs(squared_error) + _SPREAD_PULL_DAYS * prior_spread**2) / (
        col("train_days") + _SPREAD_PULL_DAYS
    )
    return sums_df.withColumns(
        {
            "per_sun": (sun_rhs * (ww + _PULL) - wind_rhs * sw) / determinant,
            "per_wind": (wind_rhs * (ss + _PULL) - sun_rhs * sw) / determinant,
        }
    ).withColumn("spread", sqrt(variance))
