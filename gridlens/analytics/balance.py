"""Energy balance of load versus renewable production, aligned by zone and hour.

Hourly mean load has a one-to-many relationship with production rows. Only row-level outputs perform the
join. Everything else builds on `aggregate_hourly_totals`, which partially aggregates both sides before its
single shuffle, so hours with very many rows do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from gridlens.functions.times import hour_start
from gridlens.ingest.load import HOURLY_LOAD
from gridlens.ingest.normalize import PRODUCTION
from gridlens.operators.columns import union_by_name
from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.sinks.warehouse import Warehouse

ENERGY_BALANCE = "energy_balance"
MASTER_COLUMNS = ("zone_id", "ts", "load_mw", "production_mw", "net_demand_mw")
# Columns summed per hour. A production row is "known" if both grid values are non-null; only those are summed.
TOTAL_COLUMNS = (
    "load_sum",
    "readings",
    "production_rows",
    "known_rows",
    "solar_sum",
    "wind_sum",
)

# Hint a sort-merge join: both sides grow with the data, and duplicate rows compress so well that file sizes
# would mislead Spark into a broadcast join. Both join keys use a truncated timestamp, so each side gets its own
# shuffle directly below the join. Adaptive query execution needs this plan shape to split skewed hours.
_HOURLY_JOIN_SQL = """
    SELECT /*+ MERGE(p) */ l.zone_id, l.ts, l.load_mw, p.grid_solar_mw, p.grid_wind_mw,
           coalesce(p.regional_solar_mw, 0) AS regional_solar_mw,
           coalesce(p.regional_wind_mw, 0) AS regional_wind_mw,
           p.grid_solar_mw + p.grid_wind_mw
               + coalesce(p.regional_solar_mw, 0) + coalesce(p.regional_wind_mw, 0) AS production_mw
    FROM {hourly_load} AS l
    JOIN {production} AS p ON l.zone_id = p.zone_id AND date_trunc('hour', l.ts) = date_trunc('hour', p.ts)
"""
_BALANCE_SQL = f"""
    SELECT *, load_mw - production_mw AS net_demand_mw FROM ({_HOURLY_JOIN_SQL}) WHERE production_mw IS NOT NULL
"""


def join_on_hour(hourly_load: DataFrame, production: DataFrame) -> DataFrame:
    """Join each production row to the load for its zone and hour.

    Null regional values default to zero, but a null grid value makes `production_mw` null.
    """
    return hourly_load.sparkSession.sql(
        _HOURLY_JOIN_SQL, hourly_load=hourly_load, production=production
    )


def compute_energy_balance(hourly_load: DataFrame, production: DataFrame) -> DataFrame:
    """Return the joined rows with non-null production, adding net demand (load minus renewable production)."""
    return hourly_load.sparkSession.sql(
        _BALANCE_SQL, hourly_load=hourly_load, production=production
    )


def publish_balance_view(
    warehouse: Warehouse,
    load_table: str = HOURLY_LOAD,
    production_table: str = PRODUCTION,
) -> Outcome:
    """Publish the energy balance as a SQL view over the stored load and production tables."""
    if not warehouse.exists(load_table, production_table):
        return log_outcome(
            ENERGY_BALANCE, Action.ABSENT, detail="load or production is not stored"
        )
    action = Action.REBUILT if warehouse.exists(ENERGY_BALANCE) else Action.LOADED
    tables = {
        "hourly_load": warehouse.qualified(load_table),
        "production": warehouse.qualified(production_table),
    }
    warehouse.create_view(ENERGY_BALANCE, _BALANCE_SQL.format(**tables))
    return log_outcome(ENERGY_BALANCE, action)


def union_load_and_production(
    readings: DataFrame, production: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union load and production rows, mapping each to its contribution to the hourly `TOTAL_COLUMNS`.

    `readings` may be raw readings or hourly means. `extra_cols` are passed through and must exist in both inputs.
    """
    solar = col("grid_solar_mw") + coalesce("regional_solar_mw", lit(0.0))
    wind = col("grid_wind_mw") + coalesce("regional_wind_mw", lit(0.0))
    has_grid_values = (solar + wind).isNotNull()
    common_cols = ["zone_id", hour_start("ts").alias("ts"), *extra_cols]
    load_rows = readings.select(
        *common_cols,
        col("load_mw").alias("load_sum"),
        lit(False).alias("is_production"),
    )
    production_rows = production.select(
        *common_cols,
        lit(True).alias("is_production"),
        when(has_grid_values, solar).alias("solar_sum"),
        when(has_grid_values, wind).alias("wind_sum"),
    )
    count_exprs = {
        "readings": isnotnull("load_sum").cast("bigint"),
        "production_rows": col("is_production").cast("bigint"),
        "known_rows": isnotnull("solar_sum").cast("bigint"),
    }
    return (
        union_by_name([load_rows, production_rows])
        .withColumns(count_exprs)
        .select("zone_id", "ts", *extra_cols, *TOTAL_COLUMNS)
    )


def sum_observations(
    observed: DataFrame, keys: Sequence[str] = ("zone_id",), *extra: Column
) -> DataFrame:
    """Sum observations by key and hour. Column names are preserved to allow incremental aggregation."""
    return observed.groupBy(*keys, "ts").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS], *extra
    )


def aggregate_hourly_totals(readings: DataFrame, production: DataFrame) -> DataFrame:
    """Return one row of sums and counts for each zone and hour that has load or production."""
    return sum_observations(union_load_and_production(readings, production))


def compute_hourly_balance(totals: DataFrame) -> DataFrame:
    """Compute the energy balance at hourly grain, using each hour's mean load and mean production."""
    known_rows = col("known_rows")
    return (
        totals.filter((col("readings") > 0) & (known_rows > 0))
        .withColumns(
            {
                "load_mw": try_divide("load_sum", "readings"),
                "solar_mw": try_divide("solar_sum", known_rows),
                "wind_mw": try_divide("wind_sum", known_rows),
            }
        )
        .withColumn("production_mw", col("solar_mw") + col("wind_mw"))
        .withColumns(
            {
                "net_demand_mw": col("load_mw") - col("production_mw"),
                "coverage": try_divide("production_mw", "load_mw"),
            }
        )
    )
