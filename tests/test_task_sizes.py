"""Test that stages which buffer rows in memory scale their task count, not task size, with the input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gridlens.analytics import demand, sites
from gridlens.ingest import meters, municipal
from gridlens.operators.layout import ROWS_PER_TASK
from tests.builders import at, make_df, collect_rows, collect_sorted_rows

OWNERS = range(240)


@pytest.fixture
def rows_per_task(spark):
    yield lambda row_count: spark.conf.set(ROWS_PER_TASK, row_count)
    spark.conf.unset(ROWS_PER_TASK)


def task_count_and_values(df, column: str) -> tuple[int, list]:
    partition_ids, values = zip(*collect_rows(df.select(spark_partition_id(), column)))
    return len(set(partition_ids)), list(values)


def test_rolling_coverage_task_count_scales_with_row_count(spark, rows_per_task):
    rows_per_task(20)
    schema = "zone_id bigint, ts timestamp, load_mw double, production_mw double"
    hourly_df = make_df(
        spark, schema, *[(zone, at("2026-01-01"), 4.0, 1.0) for zone in OWNERS]
    )
    assert task_count_and_values(demand.rolling_coverage(hourly_df), "coverage_7d") == (
        24,
        [0.25] * len(OWNERS),
    )


def meter_files(spark):
    district_header = f"Time;{';'.join(meters.COMPONENTS)}"
    csv_by_name = {
        "2021_district": f"{district_header}\n2021-01-01;1;1;1;1;1;1",
        "2022_district": district_header,
        "2021_apartments": "Time,1\n2021-01-01,500",
        "2022_apartments": "Time,1.2",
    }
    files = [
        (at("2026-01-01"), site, f"{name}_15min.csv", text)
        for site in OWNERS
        for name, text in csv_by_name.items()
    ]
    return make_df(
        spark, "meter_files", *[(file_id, *file) for file_id, file in enumerate(files)]
    )


def test_site_peaks_task_count_scales_with_cell_count(spark, rows_per_task):
    rows_per_task(250)
    files_df = meter_files(spark)
    district_df = meters.district_rows(files_df)
    apartments_df = meters.apartment_rows(files_df)
    task_count, values = task_count_and_values(
        sites.deduplicate_meter_readings(apartments_df), "power_kw"
    )
    assert task_count > 20 and values == [0.5] * len(OWNERS)
    assert collect_rows(
        sites.compute_daily_peaks(district_df, apartments_df), "peak_kw"
    ) == [(6.5,)] * len(OWNERS)


def make_daily_files(spark):
    file_name = "realtime_wind_20260101.csv"
    csv_text = "t,1\n2026-01-01,7"
    return make_df(
        spark,
        "municipal_files",
        *[(zone, at("2026-01-02"), zone, file_name, csv_text) for zone in range(32)],
    )


def test_feed_overwrite_splits_large_partition_across_tasks(
    spark, warehouse, rows_per_task
):
    rows_per_task(8)
    files_df = municipal.repartition_daily_files(make_daily_files(spark))
    lookup_df = make_df(spark, "code bigint, municipality string")
    outcome = municipal.overwrite_feeds(
        warehouse, municipal.build_municipal_rows(files_df, lookup_df)
    )
    assert (outcome.rows, len(outcome.partitions)) == (32, 1)
    assert len(warehouse.read(municipal.MUNICIPAL_PRODUCTION).inputFiles()) >= 4


def test_tariff_energy_task_count_scales_with_cell_count(spark, rows_per_task):
    rows_per_task(250)
    task_count, values = task_count_and_values(
        sites.compute_tariff_energy(meters.apartment_rows(meter_files(spark))),
        "energy_kwh",
    )
    assert task_count > 20 and values == [0.125] * len(OWNERS)


def test_refetches_are_deduplicated_when_partition_is_split_across_tasks(
    spark, warehouse, rows_per_task
):
    rows_per_task(16)
    original_df = make_daily_files(spark)
    refetched_df = original_df.withColumns(
        {"file_id": col("file_id") + 100, "csv_text": lit("t,1\n2026-01-01,9")}
    )
    municipal.load_municipal(
        warehouse,
        original_df.union(refetched_df),
        make_df(spark, "code bigint, municipality string"),
    )
    stored_df = warehouse.read(municipal.MUNICIPAL_PRODUCTION)
    assert collect_sorted_rows(stored_df, "zone_id", "power_mw") == [
        (zone, 9) for zone in range(32)
    ]
    assert len(stored_df.inputFiles()) >= 4
