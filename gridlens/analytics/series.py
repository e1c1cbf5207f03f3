"""Time series for dashboard panels. Power is reported in watts so that charts can choose their own SI prefix."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros

from gridlens.analytics.balance import compute_energy_balance, join_on_hour
from gridlens.functions.bands import demand_band
from gridlens.functions.times import HOUR_SECONDS, floor_to, hour_start
from gridlens.functions.units import mw_to_w
from gridlens.ingest.radiation import RADIATION_FIELDS
from gridlens.periods import TimeRange


def load(hourly_load: DataFrame, span: TimeRange) -> DataFrame:
    return _filter_time_range(hourly_load, span).select(
        "zone_id", "ts", _to_watts("load")
    )


def production(df: DataFrame, span: TimeRange) -> DataFrame:
    sources = ("grid_solar", "regional_solar", "grid_wind", "regional_wind")
    return _filter_time_range(df, span).select(
        "zone_id", "ts", *map(_to_watts, sources)
    )


def radiation(df: DataFrame, span: TimeRange) -> DataFrame:
    return _filter_time_range(df, span).select("zone_id", "ts", *RADIATION_FIELDS)


def wind(df: DataFrame, span: TimeRange) -> DataFrame:
    return _filter_time_range(df, span).select("zone_id", "ts", df.colRegex("`.*_kmh`"))


def production_against_load(
    hourly_load: DataFrame, production_rows: DataFrame, span: TimeRange
) -> DataFrame:
    """Return load and total production per joined row, keeping null production so the load series has no gaps."""
    joined_df = join_on_hour(
        _filter_time_range(hourly_load, span), _filter_hour_range(production_rows, span)
    )
    return joined_df.select("zone_id", "ts", _to_watts("load"), _to_watts("production"))


def net_demand(
    hourly_load: DataFrame, production_rows: DataFrame, span: TimeRange
) -> DataFrame:
    balance = compute_energy_balance(
        _filter_time_range(hourly_load, span), _filter_hour_range(production_rows, span)
    )
    return balance.select(
        "zone_id",
        "ts",
        _to_watts("net_demand"),
        demand_band(col("net_demand_mw")).alias("band"),
    )


def downsample_load(readings: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Downsample to the first, last, minimum and maximum reading per bucket (M4), preserving the plotted shape."""
    load_mw = col("load_mw")
    ts_micros = unix_micros("ts")
    return readings.groupBy(
        "zone_id", floor_to("ts", bucket_hours * HOUR_SECONDS).alias("bucket_start")
    ).agg(
        count("*").alias("readings"),
        F.max(struct(-ts_micros, load_mw))["load_mw"].alias("first_mw"),
        F.max(struct(ts_micros, load_mw))["load_mw"].alias("last_mw"),
        F.min(load_mw).alias("min_mw"),
        F.min(struct(load_mw, "ts"))["ts"].alias("min_ts"),
        F.max(load_mw).alias("max_mw"),
        F.min(struct(-load_mw, "ts"))["ts"].alias("max_ts"),
    )


def select_zone_series(series: DataFrame, zone_id: int) -> DataFrame:
    """Return one zone's series ordered by timestamp. The zone filter is pushed down to the scan."""
    return series.filter(col("zone_id") == zone_id).drop("zone_id").orderBy("ts")


def _filter_time_range(df: DataFrame, span: TimeRange) -> DataFrame:
    return df.filter(span.holds(col("ts")))


def _filter_hour_range(df: DataFrame, span: TimeRange) -> DataFrame:
    """Keep rows whose hour starts within the range. Only the bounds on raw `ts` support predicate pushdown."""
    ts = col("ts")
    return df.filter(
        (ts >= span.start)
        & (ts < span.end + timedelta(hours=1))
        & span.holds(hour_start(ts))
    )


def _to_watts(quantity: str) -> Column:
    return mw_to_w(col(f"{quantity}_mw")).alias(f"{quantity}_w")
