"""Test that batches are parallelized across all cores and avoid redundant work."""

from __future__ import annotations

import threading
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, spark_partition_id, unix_seconds

from gridlens.incremental.load import (
    RUNNING_HOURLY_LOAD,
    apply_load_batch,
    upsert_readings,
)
from gridlens.ingest.load import current_readings
from gridlens.operators.layout import MIN_SPLITS, fine_splits
from gridlens.sinks.tiles import TiledTable
from gridlens.sources.landing import Landing
from gridlens.streaming import balance, load
from gridlens.streaming.replay import replay
from gridlens.streaming.running import Streams
from tests.builders import (
    at,
    make_df,
    local_path,
    make_reading,
    collect_rows,
    collect_sorted_rows,
)


def history(spark, landing_dir, n_files: int) -> Landing:
    """Write one reading per file, all with the same event time and with arrival times one hour apart."""
    landing = Landing(spark, str(landing_dir))
    spark.range(n_files, numPartitions=n_files).selectExpr(
        "1L AS zone_id",
        "'1970-01-01' AS datetime",
        "7D AS totalload",
        "timestamp_seconds(id * 3600) AS received_at",
    ).write.parquet(landing.path("grid_load"))
    return landing


def land_rows(warehouse, landing_dir, table: str, *rows: tuple) -> Streams:
    landing = Landing(warehouse.spark, str(landing_dir))
    make_df(warehouse.spark, table, *rows).coalesce(1).write.parquet(
        landing.path(table), mode="append"
    )
    return Streams(landing, warehouse)


def test_replay_writes_enough_files_per_batch_for_all_cores(spark, warehouse, tmp_path):
    files_per_batch = 2 * spark.sparkContext.defaultParallelism
    file_counts = []

    def start_query(context):
        file_counts.append(
            context.landing.read("grid_load")
            .select("_metadata.file_name")
            .distinct()
            .count()
        )
        return load.keep_hourly_load(context)

    replay(
        history(spark, tmp_path, 2 * files_per_batch),
        ["grid_load"],
        warehouse,
        start_query,
        batches=2,
    )
    assert file_counts == [files_per_batch, 2 * files_per_batch]
    assert collect_rows(warehouse.read(RUNNING_HOURLY_LOAD), "load_mw", "readings") == [
        (7, 2 * files_per_batch)
    ]


def test_fine_splits_preserves_session_config(spark):
    with pytest.raises(RuntimeError), fine_splits(spark):
        raise RuntimeError
    assert spark.conf.get(MIN_SPLITS, None) is None
    spark.conf.set(MIN_SPLITS, 3)
    try:
        with fine_splits(spark):
            assert spark.conf.get(MIN_SPLITS) == "3"
        assert spark.conf.get(MIN_SPLITS) == "3"
    finally:
        spark.conf.unset(MIN_SPLITS)


def test_already_applied_batch_is_not_reread(spark, warehouse):
    raw_df = make_df(spark, "grid_load", make_reading(1, "2026-01-01", 7.0))
    apply_load_batch(warehouse, raw_df, 1)
    unreadable_df = raw_df.withColumn(
        "totalload", raise_error("read again").cast("double")
    )
    assert collect_rows(
        apply_load_batch(warehouse, unreadable_df, 1).read(), "load_mw", "readings"
    ) == [(7, 1)]


def test_batch_filtered_from_history_is_read_in_enough_tasks_for_all_cores(
    spark, warehouse, tmp_path
):
    n_hours = 2 * spark.sparkContext.defaultParallelism
    batch_df = (
        history(spark, tmp_path, 2 * n_hours)
        .read("grid_load")
        .filter(unix_seconds("received_at") < n_hours * 3600)
    )
    staged_df, _ = TiledTable(warehouse, "seen", "received_at").stage(
        batch_df.withColumn("task", spark_partition_id())
    )
    assert staged_df.select("task").distinct().count() == n_hours


def test_merge_reaggregates_only_rows_overlapping_existing_data(spark, warehouse):
    def sum_amounts(df):
        aggregations = F.sum("amount").alias("amount"), (F.max("folds") + 1).alias(
            "folds"
        )
        return df.groupBy("zone_id", "ts").agg(*aggregations)

    table = TiledTable(warehouse, "totals")
    days = [at("2026-03-01"), at("2026-03-02"), at("2026-03-03")]
    schema = "zone_id bigint, ts timestamp, amount bigint, folds int"
    for batch_days in (days[:2], days[1:]):
        table.merge(
            make_df(spark, schema, *[(1, day, 1, 0) for day in batch_days * 2]),
            sum_amounts,
        )
    assert collect_sorted_rows(table.read(), "ts", "amount", "folds") == [
        (days[0], 2, 1),
        (days[1], 4, 2),
        (days[2], 2, 1),
    ]


def test_updated_daily_advice_partitions_are_swapped_concurrently(
    spark, warehouse, tmp_path, monkeypatch
):
    days = ("2026-03-01", "2026-03-02")
    barrier = threading.Barrier(2, timeout=20)
    original_sql = spark.sql

    def ingest_batch(load_mw: float) -> None:
        context = land_rows(
            warehouse,
            tmp_path,
            "grid_load",
            *[make_reading(1, day, load_mw) for day in days],
        )
        balance.keep_daily_advice(context).awaitTermination()

    def run_sql_with_barrier(statement: str):
        if "SET LOCATION" in statement:
            barrier.wait()
        return original_sql(statement)

    land_rows(
        warehouse,
        tmp_path,
        "production_raw",
        *[(1, day, None, None, 4000.0, 0.0, at(day)) for day in days],
    )
    ingest_batch(10.0)
    monkeypatch.setattr(spark, "sql", run_sql_with_barrier)
    ingest_batch(30.0)
    assert (
        collect_rows(warehouse.read(balance.LIVE_ADVICE), "avg_load_mw", "buy")
        == [(20, 0)] * 2
    )


def test_upsert_ranks_existing_and_new_readings_in_one_pass(spark, warehouse):
    def make_batch(received_at: str, *loads: float):
        return make_df(
            spark,
            "grid_load",
            *[make_reading(1, "2026-01-01", load_mw, received_at) for load_mw in loads],
        )

    upsert_readings(warehouse, make_batch("2026-01-02", 9.0))
    with patch(
        "gridlens.incremental.load.current_readings", wraps=current_readings
    ) as ranking_spy:
        table = upsert_readings(warehouse, make_batch("2026-01-03", 1.0, 2.0, 2.0))
    assert ranking_spy.call_count == 1
    assert collect_rows(table.read(), "load_mw", "received_at") == [
        (2, at("2026-01-03"))
    ]


def test_late_reading_does_not_rescan_on_time_partition(warehouse, tmp_path):
    def ingest_batch(*readings: tuple) -> None:
        load.pass_on_once(
            land_rows(warehouse, tmp_path, "grid_load", *readings)
        ).awaitTermination()

    ingest_batch(make_reading(1, "1970-01-01", 1.0, received="1970-01-01"))
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    for file in warehouse.read(load.TIMELY_LOAD).inputFiles():
        local_path(file).write_text("not Parquet")
    ingest_batch(
        *[
            make_reading(1, day, 2.0, received="1970-01-09")
            for day in ("1970-01-01", "1970-01-09") * 2
        ]
    )
    assert collect_rows(warehouse.read(load.LATE_LOAD), "ts") == [(at("1970-01-01"),)]
    assert collect_rows(
        warehouse.read(load.TIMELY_LOAD).filter("tile_day > 0"), "ts"
    ) == [(at("1970-01-09"),)]


def test_multi_day_session_is_staged_as_one_row_and_extends_existing_session(
    spark, warehouse, tmp_path
):
    hours = [
        f"2026-03-0{day} {hour:02}:00" for day in range(1, 6) for hour in range(24)
    ]
    for batch in (hours[:24], hours[24:]):
        context = land_rows(
            warehouse,
            tmp_path,
            "grid_load",
            *[make_reading(1, None, None, received_at) for received_at in batch],
        )
        load.keep_delivery_sessions(context).awaitTermination()
    assert (
        spark.read.parquet(warehouse.folder("staging", load.DELIVERY_SESSIONS)).count()
        == 1
    )
    sessions = collect_rows(
        warehouse.read(load.DELIVERY_SESSIONS),
        "first_received",
        "last_received",
        "row_count",
    )
    assert sessions == [(at(hours[0]), at(hours[-1]), 120)]
