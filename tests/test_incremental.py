"""Test how batch merges and streaming jobs handle late, corrected and duplicate data."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from gridlens.incremental.load import (
    RUNNING_HOURLY_LOAD,
    apply_load_batch,
    upsert_readings,
)
from gridlens.incremental.municipal import merge_daily_files
from gridlens.ingest.municipal import MUNICIPAL_PRODUCTION, load_municipal
from gridlens.outcomes import Action
from gridlens.sinks.tiles import TiledTable
from gridlens.sources.landing import Landing
from gridlens.streaming import balance, load, municipal
from gridlens.streaming.replay import replay
from gridlens.streaming.running import Streams
from tests.builders import at, make_df, make_reading, collect_rows, collect_sorted_rows


@pytest.fixture
def streams(spark, warehouse, tmp_path) -> Streams:
    return Streams(Landing(spark, str(tmp_path)), warehouse)


def land_rows(context: Streams, table: str, *rows: tuple) -> None:
    make_df(context.landing.spark, table, *rows).coalesce(1).write.parquet(
        context.landing.path(table), mode="append"
    )


class CrashingStreamContext(Streams):
    """Stream context that fails after writing a batch but before Spark commits it to the checkpoint."""

    def start(self, table, stream_df, apply_batch):
        def apply_and_crash(batch_df, batch):
            apply_batch(batch_df, batch)
            raise RuntimeError("crash staged by the test")

        return super().start(table, stream_df, apply_and_crash)


def crash_and_restart(job, context: Streams) -> None:
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        job(
            CrashingStreamContext(context.landing, context.warehouse)
        ).awaitTermination()
    job(context).awaitTermination()


def production_row(time_text: str, megawatts: float) -> tuple:
    return 1, time_text, None, None, megawatts * 1000, 0.0, at("2026-01-01")


def test_upsert_keeps_latest_correction_regardless_of_delivery_order(spark, warehouse):
    readings = [
        make_reading(1, "2026-01-01T11:00+01", 20.0, received="2026-01-03"),
        make_reading(1, "2026-01-01T10:00", 99.0, received="2026-01-02"),
        make_reading(1, "2026-01-01T10:00", None, received="2026-01-09"),
    ]
    for reading in readings:
        table = upsert_readings(warehouse, make_df(spark, "grid_load", reading))
    assert collect_rows(table.read()) == [
        (1, at("2026-01-01 10:00"), 20, at("2026-01-03"))
    ]


def test_refetched_file_overwrites_its_day_and_stale_files_are_skipped(
    spark, warehouse
):
    lookup = make_df(spark, "code bigint, municipality string")

    def make_file_df(fetch_id: int, zone_id: int, text: str | None):
        return make_df(
            spark,
            "municipal_files",
            (fetch_id, at("2026-01-02"), zone_id, "realtime_wind_20260101.csv", text),
        )

    def merge(files) -> tuple:
        action = merge_daily_files(warehouse, files, lookup).action
        return action, collect_sorted_rows(
            warehouse.read(MUNICIPAL_PRODUCTION), "zone_id", "power_mw"
        )

    initial_files = (
        make_file_df(5, 1, "t,1\n2026-01-01,10")
        .union(make_file_df(6, 2, "t,1\n2026-01-01,20"))
        .union(make_file_df(7, 3, "t,1"))
    )
    load_municipal(warehouse, initial_files, lookup)
    assert merge(
        make_file_df(8, 1, None).union(make_file_df(1, 3, "t,1\n2026-01-01,30"))
    ) == (Action.SKIPPED, [(1, 10), (2, 20)])
    assert merge(make_file_df(9, 1, "t,1")) == (Action.REBUILT, [(2, 20)])
    assert merge(initial_files) == (Action.SKIPPED, [(2, 20)])


@pytest.mark.parametrize(
    ("job", "table", "column", "expected"),
    [
        (load.keep_hourly_load, RUNNING_HOURLY_LOAD, "readings", [2]),
        (load.pass_on_once, load.TIMELY_LOAD, "load_mw", [10]),
        (load.pass_on_once, load.LATE_LOAD, "load_mw", [30]),
        (load.keep_delivery_sessions, load.DELIVERY_SESSIONS, "row_count", [2]),
        (balance.keep_energy_balance, balance.LIVE_BALANCE, "net_demand_mw", [14, 16]),
        (balance.keep_daily_advice, balance.LIVE_ADVICE, "ratio", [0.25]),
    ],
)
def test_batch_retry_after_crash_is_idempotent(streams, job, table, column, expected):
    land_rows(
        streams,
        "grid_load",
        make_reading(1, "2026-01-01 10:00", 10.0, received="2026-01-01 12:00"),
    )
    land_rows(streams, "production_raw", production_row("2026-01-01 10:00", 4))
    job(streams).awaitTermination()
    land_rows(
        streams,
        "grid_load",
        make_reading(1, "2026-01-01 10:00", 30.0, received="2026-01-01 12:00:01"),
    )
    land_rows(streams, "production_raw", production_row("2026-01-01 10:30", 6))
    crash_and_restart(job, streams)
    assert [
        value for (value,) in collect_sorted_rows(streams.warehouse.read(table), column)
    ] == expected


def test_band_alerts_do_not_double_count_load_after_crash(streams):
    land_rows(
        streams,
        "grid_load",
        make_reading(1, "2026-01-01 10:00", 5000.0),
        make_reading(1, "2026-01-01 11:00", 5000.0),
    )
    land_rows(
        streams,
        "production_raw",
        production_row("2026-01-01 10:00", 0),
        production_row("2026-01-01 11:00", 0),
    )
    balance.keep_band_alerts(streams).awaitTermination()
    land_rows(streams, "grid_load", make_reading(1, "2026-01-01 11:30", 8500.0))
    crash_and_restart(balance.keep_band_alerts, streams)
    alerts = collect_rows(TiledTable(streams.warehouse, balance.BAND_ALERTS).read())
    assert alerts == [(1, at("2026-01-01 11:00"), "green", "yellow", 6750)]


def test_refetched_file_is_applied_once_after_crash_without_rewriting_other_buckets(
    spark, streams
):
    def start_job(context: Streams):
        return municipal.keep_municipal_production(
            context, make_df(spark, "code bigint, municipality string")
        )

    def make_file_row(fetch_id: int, zone_id: int) -> tuple:
        return (
            fetch_id,
            at("2026-01-02"),
            zone_id,
            "realtime_wind_20260101.csv",
            f"t,1\n2026-01-01,{fetch_id}",
        )

    land_rows(streams, "municipal_files", make_file_row(1, 1), make_file_row(2, 40))
    start_job(streams).awaitTermination()
    other_bucket_files = [
        path
        for path in streams.warehouse.read(MUNICIPAL_PRODUCTION).inputFiles()
        if "zone_bucket=1" in path
    ]
    land_rows(streams, "municipal_files", make_file_row(3, 1))
    crash_and_restart(start_job, streams)
    stored = streams.warehouse.read(MUNICIPAL_PRODUCTION)
    assert collect_sorted_rows(stored, "zone_id", "power_mw") == [(1, 3), (40, 2)]
    assert other_bucket_files and set(other_bucket_files) < set(stored.inputFiles())


def test_late_data_retracts_alert_on_following_day(streams):
    sunday = "2026-03-01 23:00"
    monday = "2026-03-02 00:00"
    land_rows(
        streams,
        "grid_load",
        make_reading(1, sunday, 5000.0),
        make_reading(1, monday, 6500.0),
    )
    land_rows(
        streams, "production_raw", production_row(sunday, 0), production_row(monday, 0)
    )
    balance.keep_band_alerts(streams).awaitTermination()
    alerts = collect_rows(TiledTable(streams.warehouse, balance.BAND_ALERTS).read())
    assert alerts == [(1, at(monday), "green", "yellow", 6500)]

    land_rows(streams, "grid_load", make_reading(1, sunday, 8000.0))
    balance.keep_band_alerts(streams).awaitTermination()
    assert collect_rows(streams.warehouse.read(balance.BAND_ALERTS)) == []


def test_late_record_merges_sessions_across_days(streams):
    for received in (
        "2026-03-01 23:00",
        "2026-03-02 02:00",
        "2026-03-02 03:30:01",
        "2026-03-02 00:30",
    ):
        land_rows(streams, "grid_load", make_reading(1, None, None, received))
    query = load.keep_delivery_sessions(
        Streams(streams.landing, streams.warehouse, files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3
    assert collect_sorted_rows(
        streams.warehouse.read(load.DELIVERY_SESSIONS), "first_received", "row_count"
    ) == [
        (at("2026-03-01 23:00"), 3),
        (at("2026-03-02 03:30:01"), 1),
    ]


def test_multi_file_history_is_replayed_in_arrival_order(streams):
    for megawatts in range(5):
        land_rows(
            streams,
            "grid_load",
            make_reading(
                1, "2026-01-01", float(megawatts), f"2026-01-0{5 - megawatts}"
            ),
        )
    replay(
        streams.landing,
        ["grid_load"],
        streams.warehouse,
        load.keep_hourly_load,
        batches=3,
    )
    hourly_load = streams.warehouse.read(RUNNING_HOURLY_LOAD)
    assert collect_rows(
        hourly_load, "load_mw", "readings", "first_batch", "last_batch"
    ) == [(2, 5, 0, 2)]


def test_stream_fails_to_resume_after_target_table_is_dropped(spark, streams):
    land_rows(streams, "grid_load", make_reading(1, "2026-01-01", 1.0))
    load.keep_hourly_load(streams).awaitTermination()
    spark.sql(f"DROP TABLE {streams.warehouse.qualified(RUNNING_HOURLY_LOAD)}")
    land_rows(streams, "grid_load", make_reading(1, "2026-01-02", 1.0))
    with pytest.raises(StreamingQueryException, match="has consumed input"):
        load.keep_hourly_load(streams).awaitTermination()


@pytest.mark.parametrize(
    ("batch", "source"), [(1, ""), (0, ""), (0, "an earlier stream")]
)
def test_stream_rejects_table_with_batch_ids_from_another_writer(
    spark, streams, batch, source
):
    apply_load_batch(
        streams.warehouse,
        make_df(spark, "grid_load", make_reading(1, "2026-01-01", 1.0)),
        batch,
        source,
    )
    land_rows(streams, "grid_load", make_reading(1, "2026-01-02", 1.0))
    with pytest.raises(StreamingQueryException, match="did not come from"):
        load.keep_hourly_load(streams).awaitTermination()
