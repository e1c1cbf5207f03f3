"""Queries that replay a landing directory through a streaming job and return its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlens.analytics.municipalities import build_daily_summary
from gridlens.incremental.load import RUNNING_HOURLY_LOAD
from gridlens.ingest.curated import Curated
from gridlens.ingest.municipal import MUNICIPAL_PRODUCTION
from gridlens.sinks.tiles import TILE_COLUMNS
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import Landing
from gridlens.streaming import balance, load, municipal
from gridlens.streaming.replay import replay
from gridlens.streaming.running import Streams

_LOAD = ("grid_load",)
_LOAD_AND_PRODUCTION = ("grid_load", "production_raw")


def stream_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly mean and peak load, updated as readings arrive."""
    hourly_df = _replay_and_read(
        spark, folder, _LOAD, load.keep_hourly_load, RUNNING_HOURLY_LOAD
    )
    return hourly_df.select("zone_id", "ts", "load_mw", "peak_mw", "readings")


def stream_dedup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated on-time readings."""
    return _replay_and_read(spark, folder, _LOAD, load.pass_on_once, load.TIMELY_LOAD)


def stream_delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's delivery sessions, separated by inactivity gaps in its feed."""
    return _replay_and_read(
        spark, folder, _LOAD, load.keep_delivery_sessions, load.DELIVERY_SESSIONS
    )


def stream_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the energy balance computed incrementally from the load and production streams."""
    return _replay_and_read(
        spark,
        folder,
        _LOAD_AND_PRODUCTION,
        balance.keep_energy_balance,
        balance.LIVE_BALANCE,
    )


def stream_daily_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily buy advice, updated as late data arrives."""
    return _replay_and_read(
        spark,
        folder,
        _LOAD_AND_PRODUCTION,
        balance.keep_daily_advice,
        balance.LIVE_ADVICE,
    )


def stream_band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net-demand band changes that remain valid after all data has arrived."""
    return _replay_and_read(
        spark,
        folder,
        _LOAD_AND_PRODUCTION,
        balance.keep_band_alerts,
        balance.BAND_ALERTS,
    )


def stream_municipal_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily summary per municipality, built from the files as they arrived."""
    curated = Curated.at(spark, folder)
    job = partial(
        municipal.keep_municipal_production,
        lookup=curated.municipality_lookup(),
        window=curated.window,
    )
    return build_daily_summary(
        _replay_and_read(spark, folder, ["municipal_files"], job, MUNICIPAL_PRODUCTION)
    )


def _replay_and_read(
    spark: SparkSession,
    folder: str,
    inputs: Sequence[str],
    job: Callable[[Streams], StreamingQuery],
    table: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay(Landing(spark, folder), inputs, warehouse, job)
    return warehouse.read(table).drop("week", *TILE_COLUMNS)
