"""Streaming jobs for the load feed."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.times import floor_to
from gridlens.incremental.load import RUNNING_HOURLY_LOAD, apply_load_batch
from gridlens.ingest.load import (
    LATENESS_THRESHOLD,
    is_late,
    is_valid,
    parse_readings,
    valid_readings,
)
from gridlens.operators.runs import merge_spans
from gridlens.session import run_concurrently
from gridlens.sinks.tiles import Batch, TiledTable
from gridlens.streaming.running import Streams

TIMELY_LOAD = "timely_load"
LATE_LOAD = "late_load"
DELIVERY_SESSIONS = "delivery_sessions"

SESSION_GAP = timedelta(minutes=90)


def keep_hourly_load(streams: Streams) -> StreamingQuery:
    """Maintain hourly mean and peak load, updating past hours when late readings arrive."""
    return streams.start(
        RUNNING_HOURLY_LOAD,
        streams.read("grid_load"),
        lambda batch_df, batch: apply_load_batch(streams.warehouse, batch_df, *batch),
    )


def pass_on_once(
    streams: Streams, late_after: timedelta = LATENESS_THRESHOLD
) -> StreamingQuery:
    """Deduplicate and append on-time readings, routing late readings to a separate table."""
    timely_table, late_table = (
        TiledTable(streams.warehouse, name) for name in (TIMELY_LOAD, LATE_LOAD)
    )

    def append_readings(table: TiledTable, readings_df: DataFrame) -> None:
        # Compute tiles per table, so late readings do not force a scan of weeks of the much larger on-time table.
        table.append_new(readings_df, table.tiles_of(readings_df))

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        staged_df = streams.warehouse.stage(TIMELY_LOAD, batch_df)
        run_concurrently(
            streams.warehouse.spark,
            [
                lambda: append_readings(
                    timely_table,
                    staged_df.filter(~is_late(late_after)).drop("received_at"),
                ),
                lambda: append_readings(
                    late_table, staged_df.filter(is_late(late_after))
                ),
            ],
        )

    readings_df = valid_readings(streams.read("grid_load")).select(
        "zone_id", "ts", "load_mw", "received_at"
    )
    return streams.start(TIMELY_LOAD, readings_df, process_batch)


def delivery_spans(raw_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate arrivals per zone into tumbling windows of length `gap`, so that no window spans two sessions."""
    return (
        parse_readings(raw_df)
        .groupBy(
            "zone_id",
            floor_to("received_at", gap // timedelta(seconds=1)).alias("bucket"),
        )
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("row_count"),
            count_if(~is_valid()).alias("invalid_rows"),
            count_if(is_valid() & is_late()).alias("late_rows"),
        )
        .drop("bucket")
    )


def keep_delivery_sessions(
    streams: Streams, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain gap-based delivery sessions per zone. An out-of-order record can merge two sessions into one."""
    sessions_table = TiledTable(streams.warehouse, DELIVERY_SESSIONS, "last_received")
    sessions_by_start = TiledTable(
        streams.warehouse, DELIVERY_SESSIONS, "first_received"
    )

    def sessionize(spans_df: DataFrame) -> DataFrame:
        return merge_spans(
            spans_df, ["zone_id"], "first_received", "last_received", gap
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A continuous feed produces many spans but few sessions, so merge the spans before writing.
        spans_df, affected_tiles = sessions_by_start.stage(
            sessionize(delivery_spans(batch_df, gap))
        )
        # A session can change only if it ends no earlier than one gap before its bucket's first new row.
        min_days = {
            bucket: day - gap.days - 1
            for day, bucket in sorted(affected_tiles, reverse=True)
        }
        tiles = {
            tile
            for tile in sessions_table.stored_tiles()
            if tile.day >= min_days.get(tile.bucket, math.inf)
        }
        sessions_table.merge(spans_df, sessionize, batch, tiles)

    return streams.start(DELIVERY_SESSIONS, streams.read("grid_load"), process_batch)
