"""Streaming jobs that align the load and production feeds by hour.

Each micro-batch is first merged into a state table exactly once. The output table is then recomputed for the
affected tiles, which is idempotent and retracts any results invalidated by late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridlens.analytics.advice import daily_coverage
from gridlens.analytics.balance import (
    MASTER_COLUMNS,
    compute_hourly_balance,
    union_load_and_production,
    sum_observations,
)
from gridlens.analytics.demand import Limits, find_band_changes
from gridlens.functions.bands import BUY_THRESHOLD, DEMAND_LIMITS_MW
from gridlens.ingest.load import valid_readings
from gridlens.ingest.normalize import normalize_production
from gridlens.session import run_concurrently
from gridlens.sinks.tiles import Batch, TiledTable, shift_tiles
from gridlens.streaming.running import Streams

LIVE_BALANCE = "live_energy_balance"
LIVE_ADVICE = "live_buy_advice"
BAND_ALERTS = "band_alerts"


def keep_energy_balance(streams: Streams) -> StreamingQuery:
    """Maintain one balance row per production row, regardless of which feed arrives first."""
    balance_table = TiledTable(streams.warehouse, LIVE_BALANCE)
    load_table = TiledTable(streams.warehouse, f"{LIVE_BALANCE}_load")
    production_table = TiledTable(streams.warehouse, f"{LIVE_BALANCE}_production")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        staged_df, tiles = balance_table.stage(batch_df)
        load_df = staged_df.select("zone_id", "ts", "load_sum", "readings").dropna()
        production_mw = (col("solar_sum") + col("wind_sum")).alias("production_mw")
        production_df = staged_df.select("zone_id", "ts", production_mw).dropna()
        run_concurrently(
            streams.warehouse.spark,
            [
                lambda: load_table.merge(load_df, _aggregate_load, batch, tiles),
                lambda: production_table.merge(
                    production_df, lambda df: df, batch, tiles
                ),
            ],
        )
        balance_df = (
            production_table.read(tiles)
            .join(load_table.read(tiles).hint("merge"), ["zone_id", "ts"])
            .withColumn("load_mw", col("load_sum") / col("readings"))
            .withColumn("net_demand_mw", col("load_mw") - col("production_mw"))
        )
        balance_table.rewrite(balance_df.select(*MASTER_COLUMNS), tiles)

    return streams.start(load_table.name, _read_observations(streams), process_batch)


def keep_daily_advice(
    streams: Streams, threshold: float = BUY_THRESHOLD
) -> StreamingQuery:
    """Maintain the unrounded daily buy advice."""
    advice_table = TiledTable(streams.warehouse, LIVE_ADVICE, "day")
    totals_table = TiledTable(streams.warehouse, f"{LIVE_ADVICE}_hours")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        tiles = totals_table.merge(batch_df, sum_observations, batch)
        advice_table.rewrite(daily_coverage(totals_table.read(tiles), threshold), tiles)

    return streams.start(totals_table.name, _read_observations(streams), process_batch)


def keep_band_alerts(
    streams: Streams, limits: Limits = DEMAND_LIMITS_MW
) -> StreamingQuery:
    """Maintain an alert for each hour whose net-demand band differs from the previous hour's."""
    alerts_table = TiledTable(streams.warehouse, BAND_ALERTS)
    totals_table = TiledTable(streams.warehouse, f"{BAND_ALERTS}_hours")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_tiles = totals_table.merge(batch_df, sum_observations, batch)
        # Alerts depend on the previous hour, so also recompute the next day and read the previous day.
        tiles = affected_tiles | shift_tiles(affected_tiles, 1)
        hourly_df = compute_hourly_balance(
            totals_table.read(tiles | shift_tiles(affected_tiles, -1))
        )
        alerts_table.rewrite(
            alerts_table.within(find_band_changes(hourly_df, limits), tiles), tiles
        )

    return streams.start(totals_table.name, _read_observations(streams), process_batch)


def _read_observations(streams: Streams) -> DataFrame:
    return union_load_and_production(
        valid_readings(streams.read("grid_load")),
        normalize_production(streams.read("production_raw")),
    )


def _aggregate_load(parts: DataFrame) -> DataFrame:
    return parts.groupBy("zone_id", "ts").agg(
        F.sum("load_sum").alias("load_sum"), F.sum("readings").alias("readings")
    )
