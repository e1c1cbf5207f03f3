"""Test that adding zones increases partition size, not partition count, in incrementally updated tables."""

from __future__ import annotations

import pytest

from gridlens.incremental.load import (
    RUNNING_HOURLY_LOAD,
    apply_load_batch,
    upsert_readings,
)
from gridlens.incremental.municipal import merge_daily_files
from gridlens.ingest.municipal import MUNICIPAL_PRODUCTION, load_municipal
from gridlens.sinks.tiles import ZONE_BUCKETS, TiledTable
from gridlens.sources.landing import Landing
from gridlens.streaming import balance, load, municipal
from gridlens.streaming.running import Streams
from tests.builders import at, make_df, make_reading, collect_sorted_rows

ZONES = range(0, 320, 32)
HOURS = {"2026-01-01 10:00": 5000.0, "2026-01-01 11:00": 8000.0}


def readings() -> list[tuple]:
    return [
        make_reading(zone, hour, value, "2026-01-01 11:30")
        for zone in ZONES
        for hour, value in HOURS.items()
    ]


def make_daily_files(fetch_number: int, zones=ZONES) -> list[tuple]:
    file_name = "realtime_wind_20260101.csv"
    text = f"t,1\n2026-01-01,{fetch_number}"
    return [
        (1000 * fetch_number + zone, at("2026-01-02"), zone, file_name, text)
        for zone in zones
    ]


def land_tables(warehouse, folder, **tables: list[tuple]) -> Streams:
    landing = Landing(warehouse.spark, str(folder))
    for table, rows in tables.items():
        make_df(warehouse.spark, table, *rows).coalesce(1).write.parquet(
            landing.path(table), mode="append"
        )
    return Streams(landing, warehouse)


def partition_counts(warehouse) -> set[int]:
    return {
        warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.qualified(name)}").count()
        for name in warehouse.tables()
    }


def per_zone(*values) -> list[tuple]:
    return [(zone, value) for zone in ZONES for value in values]


@pytest.mark.parametrize(
    ("job", "table", "column", "values"),
    [
        (
            balance.keep_energy_balance,
            balance.LIVE_BALANCE,
            "net_demand_mw",
            [4999, 7999],
        ),
        (load.keep_hourly_load, RUNNING_HOURLY_LOAD, "load_mw", [5000, 8000]),
        (balance.keep_band_alerts, balance.BAND_ALERTS, "to_band", ["red"]),
        (balance.keep_daily_advice, balance.LIVE_ADVICE, "avg_load_mw", [6500]),
        (load.pass_on_once, load.TIMELY_LOAD, "load_mw", [5000, 8000]),
        (load.keep_delivery_sessions, load.DELIVERY_SESSIONS, "row_count", [2]),
    ],
)
def test_stream_writes_one_day_of_many_zones_to_four_partitions(
    warehouse, tmp_path, job, table, column, values
):
    production = [
        (zone, hour, None, None, 1000.0, 0.0, at("2026-01-01"))
        for zone in ZONES
        for hour in HOURS
    ]
    job(
        land_tables(
            warehouse, tmp_path, grid_load=readings(), production_raw=production
        )
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(table), "zone_id", column) == per_zone(
        *values
    )
    assert max(partition_counts(warehouse)) == 4


def test_table_with_unbounded_zone_buckets_requires_matching_config(spark, warehouse):
    table = TiledTable(warehouse, "seen")
    df = make_df(spark, "zone_id bigint, ts timestamp", (200, at("2026-01-01")))
    spark.conf.set(ZONE_BUCKETS, 0)
    try:
        table.append_new(df)
        spark.sql(
            f"ALTER TABLE {warehouse.qualified('seen')} UNSET TBLPROPERTIES ('gridlens.zone_buckets')"
        )
        assert table.append_new(df).rows == 0
    finally:
        spark.conf.unset(ZONE_BUCKETS)
    assert all("zone_bucket=6/" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="zoneBuckets set to 0"):
        table.append_new(df)


def test_batches_for_many_zones_accumulate_in_four_partitions(spark, warehouse):
    for batch_id in (1, 2, 2):
        table = apply_load_batch(
            warehouse, make_df(spark, "grid_load", *readings()), batch_id
        )
    assert collect_sorted_rows(table.read(), "zone_id", "readings") == per_zone(2, 2)
    assert partition_counts(warehouse) == {4}


def test_upsert_preserves_other_zones_in_same_partition(spark, warehouse):
    upsert_readings(warehouse, make_df(spark, "grid_load", *readings()))
    table = upsert_readings(
        warehouse,
        make_df(
            spark, "grid_load", make_reading(0, "2026-01-01 10:00", 1.0, "2026-01-05")
        ),
    )
    assert collect_sorted_rows(table.read(), "zone_id", "load_mw") == [
        (0, 1),
        *per_zone(5000, 8000)[1:],
    ]
    assert partition_counts(warehouse) == {4}


def test_municipal_stream_writes_many_zones_to_four_partitions(
    spark, warehouse, tmp_path
):
    context = land_tables(warehouse, tmp_path, municipal_files=make_daily_files(1))
    municipal.keep_municipal_production(
        context, make_df(spark, "code bigint, municipality string")
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(MUNICIPAL_PRODUCTION), "zone_id", "power_mw"
    ) == per_zone(1)
    assert partition_counts(warehouse) == {4}


def test_refetched_file_preserves_other_zones_in_same_partition(spark, warehouse):
    lookup = make_df(spark, "code bigint, municipality string")
    load_municipal(
        warehouse, make_df(spark, "municipal_files", *make_daily_files(1)), lookup
    )
    merge_daily_files(
        warehouse, make_df(spark, "municipal_files", *make_daily_files(2, [0])), lookup
    )
    assert collect_sorted_rows(
        warehouse.read(MUNICIPAL_PRODUCTION), "zone_id", "power_mw"
    ) == [(0, 2), *per_zone(1)[1:]]
    assert partition_counts(warehouse) == {4}
