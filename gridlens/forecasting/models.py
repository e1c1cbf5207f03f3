"""Per-zone models of solar output, wind output and load.

Installed capacity differs by zone, so each zone has its own parameters. Fitting is an aggregation and
prediction is a join. A fitted model is a table with one row per zone, so it can be saved, reloaded and
inspected like any other table, and memory use does not grow with the number of zones.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    median,
    regr_slope,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gridlens.functions.statistics import mean_absolute_error, clip_at_zero
from gridlens.functions.times import epoch_hour, hour_of_day, is_weekend, utc_day
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse

MIN_TRAINING_HOURS = 168


@dataclass(frozen=True)
class ZoneModel(ABC):
    """Base class for per-zone models that predict an hourly `target` column from a `feature` column."""

    name: str
    feature: str
    target: str

    @property
    def table(self) -> str:
        return f"{self.name}_model"

    @property
    def history(self) -> timedelta:
        """Lookback period that `predict` requires before each predicted hour."""
        return timedelta(0)

    @abstractmethod
    def fit_all(self, train_df: DataFrame) -> DataFrame:
        """Fit every zone and return one row per zone with `train_hours` and a `parameters` struct."""

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted_mw` to rows that have been joined with `parameters`."""

    def examples(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col(self.feature).isNotNull() & col(self.target).isNotNull())

    def fit(self, rows: DataFrame, until: datetime) -> DataFrame:
        """Fit the zones that have at least a week of training examples before `until`."""
        fitted_df = self.fit_all(self.examples(rows).filter(col("ts") < until))
        return fitted_df.filter(col("train_hours") >= MIN_TRAINING_HOURS)

    def test(self, rows: DataFrame, fitted_df: DataFrame, since: datetime) -> DataFrame:
        """Return the examples from `since` on with their predictions, for fitted zones only."""
        recent_df = self.examples(rows).filter(col("ts") >= since - self.history)
        return self.predict(
            recent_df.join(fitted_df.select("zone_id", "parameters"), "zone_id")
        ).filter(col("ts") >= since)


@dataclass(frozen=True)
class LinearModel(ZoneModel):
    """Ordinary least squares. Solar output is nearly linear in radiation, so the fit extrapolates to brighter months."""

    def fit_all(self, train_df: DataFrame) -> DataFrame:
        slope = coalesce(regr_slope(self.target, self.feature), lit(0.0))
        intercept = avg(self.target) - slope * avg(self.feature)
        return train_df.groupBy("zone_id").agg(
            count("*").alias("train_hours"),
            struct(intercept.alias("intercept"), slope.alias("slope")).alias(
                "parameters"
            ),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        predicted = col("parameters.intercept") + col("parameters.slope") * col(
            self.feature
        )
        return rows.withColumn("predicted_mw", clip_at_zero(predicted))


@dataclass(frozen=True)
class PowerCurveModel(ZoneModel):
    """Power curve using the method of bins: linear interpolation between each speed bin's mean speed and output.

    The curve is non-parametric, so it also captures turbine cut-out in storms. It is constant outside the bins.
    """

    bin_width: float = 3.0

    def fit_all(self, train_df: DataFrame) -> DataFrame:
        return (
            train_df.groupBy("zone_id", floor(col(self.feature) / self.bin_width))
            .agg(
                count("*").alias("hours"),
                avg(self.feature).alias("x"),
                avg(self.target).alias("y"),
            )
            .groupBy("zone_id")
            .agg(
                F.sum("hours").alias("train_hours"),
                struct(sort_array(collect_list(struct("x", "y"))).alias("knots")).alias(
                    "parameters"
                ),
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        knots = col("parameters.knots")
        x = col(self.feature)
        right_index = col("knots_passed")
        left = get(knots, greatest(right_index - 1, lit(0)))
        right = coalesce(get(knots, right_index), left)
        slope = coalesce(
            try_divide(right["y"] - left["y"], right["x"] - left["x"]), lit(0.0)
        )
        return (
            rows.withColumn(
                "knots_passed", array_size(F.filter(knots, lambda knot: knot["x"] <= x))
            )
            .withColumn(
                "predicted_mw", clip_at_zero(left["y"] + slope * (x - left["x"]))
            )
            .drop("knots_passed")
        )


@dataclass(frozen=True)
class ScaledProfileModel(ZoneModel):
    """Hourly load profile for weekdays and weekends, scaled by the ratio of recent load to the profile.

    Medians make the profile robust to spikes and outages, and outlier hours are excluded from the level.
    Only load that is at least `lead_hours` old is used.
    """

    lead_hours: int = 24
    level_hours: int = 72
    plausible_levels: tuple[float, float] = (0.5, 1.5)

    @property
    def history(self) -> timedelta:
        return timedelta(hours=self.lead_hours + self.level_hours)

    def fit_all(self, train_df: DataFrame) -> DataFrame:
        profile = map_from_entries(collect_list(struct("slot", "usual")))
        parameters = struct(profile.alias("profile"), avg("usual").alias("fallback"))
        return (
            train_df.groupBy("zone_id", self._slot().alias("slot"))
            .agg(count("*").alias("hours"), median(self.target).alias("usual"))
            .groupBy("zone_id")
            .agg(F.sum("hours").alias("train_hours"), parameters.alias("parameters"))
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        lookback_window = (
            Window.partitionBy("zone_id")
            .orderBy(epoch_hour(self.feature))
            .rangeBetween(1 - self.lead_hours - self.level_hours, -self.lead_hours)
        )
        return rows.withColumn(
            "predicted_mw", self.usual() * self.level(lookback_window)
        )

    def usual(self) -> Column:
        return coalesce(
            try_element_at("parameters.profile", self._slot()), "parameters.fallback"
        )

    def level(self, lookback_window: WindowSpec) -> Column:
        """Return the mean load-to-profile ratio over `lookback_window`, excluding outliers, or 1 if no hours remain."""
        ratio = try_divide(self.target, self.usual())
        return coalesce(
            avg(when(ratio.between(*self.plausible_levels), ratio)).over(
                lookback_window
            ),
            lit(1.0),
        )

    def _slot(self) -> Column:
        return hour_of_day(self.feature) + 24 * is_weekend(utc_day(self.feature)).cast(
            "int"
        )


SOLAR = LinearModel("solar", "global_wm2", "solar_mw")
WIND = PowerCurveModel("wind", "wind_kmh", "wind_mw")
LOAD = ScaledProfileModel("load", "ts", "load_mw")
PRODUCTION_MODELS = (SOLAR, WIND)


def train(
    warehouse: Warehouse, model: ZoneModel, rows: DataFrame, until: datetime
) -> Outcome:
    """Fit on the hours before `until` and save the model with its settings and its MAE on the held-out hours.

    `rows` is read more than once, so it should be a materialized table.
    """
    fitted_df = model.fit(rows, until)
    metrics_df = (
        model.test(rows, fitted_df, until)
        .groupBy("zone_id")
        .agg(
            count("*").alias("test_hours"),
            mean_absolute_error(col("predicted_mw"), col(model.target)).alias(
                "test_mae_mw"
            ),
        )
    )
    metadata = {"trained_until": lit(until), "settings": lit(repr(model))}
    return warehouse.replace(
        model.table, fitted_df.join(metrics_df, "zone_id", "left").withColumns(metadata)
    )
