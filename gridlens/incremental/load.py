"""Incrementally update load tables with late-arriving readings and corrections. There is no lateness cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridlens.functions.times import hour_start
from gridlens.ingest.load import current_readings, valid_readings
from gridlens.sinks.tiles import Batch, TiledTable
from gridlens.sinks.warehouse import Warehouse

CURRENT_LOAD = "current_load"
RUNNING_HOURLY_LOAD = "running_hourly_load"


def upsert_readings(warehouse: Warehouse, raw_df: DataFrame) -> TiledTable:
    """Upsert raw readings into the current load table, keeping one row per zone and timestamp.

    Deduplication depends only on the row values, so the upsert is idempotent and batches may arrive in any
    order.
    """
    table = TiledTable(warehouse, CURRENT_LOAD)
    # Duplicate keys are rare within a batch, so deduplicating before the merge would save nothing.
    readings, tiles = table.stage(
        valid_readings(raw_df).select("zone_id", "ts", "load_mw", "received_at")
    )
    table.merge(readings, current_readings, tiles=tiles)
    return table


def apply_load_batch(
    warehouse: Warehouse, raw_df: DataFrame, batch_id: int, source: str = ""
) -> TiledTable:
    """Merge a batch of raw readings into the hourly load table. Each batch ID is applied only once.

    The table stores sums and counts alongside the means, so an hour can be updated without its earlier readings.
    All batches for a table must come from the same `source`. Batches already applied are skipped without being read.
    """
    changes = valid_readings(raw_df).select(
        "zone_id",
        hour_start("ts").alias("ts"),
        col("load_mw").alias("load_sum"),
        col("load_mw").alias("peak_mw"),
        lit(1).cast("bigint").alias("readings"),
        lit(batch_id).alias("first_batch"),
        lit(batch_id).alias("last_batch"),
    )
    table = TiledTable(warehouse, RUNNING_HOURLY_LOAD)
    batch = Batch(batch_id, source)
    if table.begin(batch):
        table.merge(changes, _merge_hourly_aggregates, batch)
    return table


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("zone_id", "ts").agg(
        (F.sum("load_sum") / F.sum("readings")).alias("load_mw"),
        F.max("peak_mw").alias("peak_mw"),
        F.sum("readings").alias("readings"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
        F.sum("load_sum").alias("load_sum"),
    )
