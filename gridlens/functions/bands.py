"""Thresholds that map renewable coverage and net demand to buy advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Minimum share of load covered by renewables to recommend buying on a given day or hour.
BUY_THRESHOLD = 0.30
# Inclusive lower bounds of the yellow and red net demand bands, in MW.
DEMAND_LIMITS_MW = (6000.0, 7000.0)
# Inclusive lower bounds of the yellow and green buy score bands.
SCORE_LIMITS = (0.2, 0.3)


def buy_flag(coverage: Column, threshold: float = BUY_THRESHOLD) -> Column:
    """Return 1 (buy) if coverage meets the threshold, or 0 (wait) if it is lower or null."""
    return when(coverage >= threshold, 1).otherwise(0)


def buy_label(flag: Column) -> Column:
    return when(flag == 1, "yes").when(flag == 0, "no")


def demand_band(
    net_demand_mw: Column, limits: tuple[float, float] = DEMAND_LIMITS_MW
) -> Column:
    return _assign_band(net_demand_mw, limits, "green", "red")


def score_band(score: Column, limits: tuple[float, float] = SCORE_LIMITS) -> Column:
    return _assign_band(score, limits, "red", "green")


def _assign_band(
    value: Column, limits: tuple[float, float], low_label: str, high_label: str
) -> Column:
    lower, upper = limits
    return (
        when(value < lower, low_label)
        .when(value < upper, "yellow")
        .when(value >= upper, high_label)
    )
