"""Day-ahead buy advice, using only data available at forecast issue time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
)

from gridlens.forecasting.models import LOAD
from gridlens.functions.bands import BUY_THRESHOLD, buy_flag
from gridlens.functions.times import epoch_hour, hour_start

DAY_AHEAD_ADVICE = "day_ahead_buy_advice"


def build_buy_advice(
    outlook_df: DataFrame,
    hourly_load_df: DataFrame,
    production_df: DataFrame,
    since: datetime,
    threshold: float = BUY_THRESHOLD,
) -> DataFrame:
    """Compute the expected coverage, buy flag and best hour for each outlook forecast issued from `since` on.

    The outlook predicts grid production only, so regional production is added using its share before `since`.
    The `hours` column counts hours with load, solar and wind predictions; other hours are excluded from
    the means. `hourly_load_df` is read twice, so it should be a materialized table.
    """
    total_production = sum(
        col(f"predicted_{source}_mw") * col(f"{source}_factor")
        for source in ("solar", "wind")
    )
    hourly_df = (
        outlook_df.withColumns(
            {"issue_hour": hour_start("issued_at"), "ts": hour_start("valid_at")}
        )
        .join(
            _get_load_model_at_issue_time(outlook_df, hourly_load_df, since),
            ["zone_id", "issue_hour"],
        )
        .join(_compute_regional_factors(production_df, since), "zone_id")
        .withColumns(
            {"load_mw": LOAD.usual() * col("level"), "production_mw": total_production}
        )
        .filter(col("production_mw").isNotNull())
    )
    net_demand = col("load_mw") - col("production_mw")
    return (
        hourly_df.groupBy("zone_id", "issued_at")
        .agg(
            count("*").alias("hours"),
            avg("load_mw").alias("expected_load_mw"),
            avg("production_mw").alias("expected_production_mw"),
            min_by("ts", struct(net_demand, "ts")).alias("best_hour"),
        )
        .withColumn("ratio", try_divide("expected_production_mw", "expected_load_mw"))
        .withColumn("buy", buy_flag(col("ratio"), threshold))
    )


def _get_load_model_at_issue_time(
    outlook_df: DataFrame, hourly_load_df: DataFrame, since: datetime
) -> DataFrame:
    """Return the load profile `parameters` and the `level` over the preceding hours, per zone and `issue_hour`."""
    cutoff = since.replace(minute=0, second=0, microsecond=0)
    issue_hours_df = outlook_df.select(
        "zone_id", hour_start("issued_at").alias("ts"), lit(True).alias("issued")
    ).distinct()
    recent_df = hourly_load_df.filter(
        col("ts") >= cutoff - timedelta(hours=LOAD.level_hours)
    )
    joined_df = recent_df.join(issue_hours_df, ["zone_id", "ts"], "full").join(
        LOAD.fit(hourly_load_df, cutoff), "zone_id"
    )
    lookback_window = (
        Window.partitionBy("zone_id")
        .orderBy(epoch_hour("ts"))
        .rangeBetween(-LOAD.level_hours, -1)
    )
    levels_df = joined_df.withColumn("level", LOAD.level(lookback_window)).filter(
        "issued"
    )
    return levels_df.select(
        "zone_id", col("ts").alias("issue_hour"), "parameters", "level"
    )


def _compute_regional_factors(production_df: DataFrame, until: datetime) -> DataFrame:
    """Compute the ratio of total production to grid production per zone and source."""

    def compute_factor(source: str) -> Column:
        grid = col(f"grid_{source}_mw")
        regional = coalesce(f"regional_{source}_mw", lit(0.0))
        return coalesce(
            try_divide(F.sum(grid + regional), F.sum(grid)), lit(1.0)
        ).alias(f"{source}_factor")

    return (
        production_df.filter(col("ts") < until)
        .groupBy("zone_id")
        .agg(compute_factor("solar"), compute_factor("wind"))
    )
