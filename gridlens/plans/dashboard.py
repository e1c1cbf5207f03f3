"""Dashboard datasets built from the tables written by the daily refresh."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    lit,
    map_from_arrays,
    rank,
)

from gridlens.analytics import scores, series
from gridlens.analytics.advice import DAILY_BUY_ADVICE
from gridlens.functions.bands import buy_label
from gridlens.ingest.load import HOURLY_LOAD
from gridlens.ingest.normalize import PRODUCTION, WIND
from gridlens.ingest.radiation import RADIATION
from gridlens.operators.columns import numeric_columns, union_by_name
from gridlens.periods import TimeRange
from gridlens.plans.profile import TABLE_PROFILE
from gridlens.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class SourceTables:
    """Names of the warehouse tables that the panels read."""

    load: str = HOURLY_LOAD
    production: str = PRODUCTION
    wind: str = WIND
    radiation: str = RADIATION


def build_panels(
    warehouse: Warehouse, period: TimeRange, sources: SourceTables = SourceTables()
) -> dict[str, DataFrame]:
    """Return the nine panels by name, sorted for display within each zone. `period` filters only the six series."""

    def sort_for_display(df: DataFrame) -> DataFrame:
        if not _zone_keys(df):
            return df.orderBy(*_display_order(df))
        return df.repartition("zone_id").sortWithinPartitions(
            "zone_id", *_display_order(df)
        )

    return {
        name: sort_for_display(df)
        for name, df in _build_unordered_panels(warehouse, period, sources).items()
    }


def build_zone_panels(
    warehouse: Warehouse, zone_id: int, period: TimeRange
) -> dict[str, DataFrame]:
    """Return the panels and daily buy advice for one zone. The zone filter is pushed down to the scans."""
    panels = build_panels(warehouse, period) | {
        DAILY_BUY_ADVICE: warehouse.read(DAILY_BUY_ADVICE).orderBy(desc("day"))
    }

    def prepare_zone_panel(df: DataFrame) -> DataFrame:
        df = (
            df.filter(col("zone_id") == zone_id).drop("zone_id")
            if _zone_keys(df)
            else df
        )
        return (
            df.withColumn("buy", buy_label(col("buy"))) if "buy" in df.columns else df
        )

    return {name: prepare_zone_panel(df) for name, df in panels.items()}


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot panels for charting, with one row per panel row and measure. `place` is the display rank in the zone."""

    def unpivot_panel(name: str, df: DataFrame) -> DataFrame:
        def coalesce_existing(data_type: str, *columns: str) -> Column:
            return coalesce(
                *(column for column in columns if column in df.columns), lit(None)
            ).cast(data_type)

        measures = [
            column
            for column in numeric_columns(df.schema)
            if column not in ("zone_id", "hour_utc")
        ]
        measure_map = map_from_arrays(
            lit(measures), array(*measures).cast("array<double>")
        )
        display_rank = rank().over(
            Window.partitionBy(*_zone_keys(df)).orderBy(*_display_order(df))
        )
        return df.withColumn("place", display_rank.cast("bigint")).select(
            lit(name).alias("panel"),
            coalesce_existing("bigint", "zone_id").alias("zone_id"),
            "place",
            coalesce_existing("timestamp", "ts").alias("ts"),
            coalesce_existing("string", "table_name", "hour_utc").alias("label"),
            explode(measure_map).alias("measure", "value"),
        )

    return union_by_name(unpivot_panel(name, df) for name, df in panels.items())


def _build_unordered_panels(
    warehouse: Warehouse, period: TimeRange, sources: SourceTables
) -> dict[str, DataFrame]:
    load_df = warehouse.read(sources.load)
    production_df = warehouse.read(sources.production)
    profile_df = scores.build_hour_of_day_profile(load_df, production_df)
    return {
        "series_load": series.load(load_df, period),
        "series_production": series.production(production_df, period),
        "series_radiation": series.radiation(warehouse.read(sources.radiation), period),
        "series_wind": series.wind(warehouse.read(sources.wind), period),
        "series_production_vs_load": series.production_against_load(
            load_df, production_df, period
        ),
        "series_net_demand": series.net_demand(load_df, production_df, period),
        "hourly_buy_score": scores.build_buy_score_table(profile_df),
        "hourly_profile_curve": scores.build_profile_curve(profile_df),
        "table_profile": warehouse.read(TABLE_PROFILE),
    }


def _zone_keys(df: DataFrame) -> list[str]:
    return ["zone_id"] if "zone_id" in df.columns else []


def _display_order(df: DataFrame) -> list[Column]:
    """Return the sort keys: timestamp for charts, descending score for the score table, name for the table profile."""
    if "hour_utc" in df.columns:
        return [desc_nulls_first("buy_score"), col("hour_utc")]
    return [col("ts" if "ts" in df.columns else "table_name")]
