"""Test quarantine routing and compare approximate aggregates with exact results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, greatest, lit, randn

from gridlens.ingest.curated import Curated
from gridlens.plain_sql import load_statement
from gridlens.quality import queries, readings
from tests.builders import make_df, make_reading, collect_rows, collect_sorted_rows
from tests.comparison import query_duckdb, to_pandas


def assert_ranks_are_close(
    quantiles_pdf: pd.DataFrame, valid_pdf: pd.DataFrame
) -> None:
    assert len(quantiles_pdf) == 7 * (valid_pdf.zone_id.nunique() + 1)
    for zone_id, points in quantiles_pdf.sort_values("percentile").groupby(
        "zone_id", dropna=False
    ):
        values = np.sort(
            valid_pdf.load_mw
            if pd.isna(zone_id)
            else valid_pdf.load_mw[valid_pdf.zone_id == zone_id]
        )
        min_rank = np.searchsorted(values, points.load_mw) + 1
        max_rank = np.searchsorted(values, points.load_mw, "right")
        target_rank = len(values) * points.percentile / 100
        assert (
            points.readings == len(values)
        ).all() and points.load_mw.is_monotonic_increasing
        assert (min_rank <= max_rank).all()
        assert (
            abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
            <= 0.002 * len(values) + 1
        ).all()


def test_routes_every_row_unchanged_to_accepted_or_quarantine_table(spark, warehouse):
    valid_row = make_reading(1, "2026-01-01 10:00", 5.0)
    redelivered_row = make_reading(1, "2026-01-01 10:00", 5.0, received="2026-01-02")
    invalid_rows = {
        "unreadable_time": make_reading(1, "n/a", None),
        "missing_load": make_reading(1, "2026-01-01", float("inf")),
        "negative_load": make_reading(1, " 2026-01-01", -1.0),
    }
    readings.quarantine_readings(
        warehouse,
        make_df(
            spark,
            "grid_load",
            valid_row,
            valid_row,
            valid_row,
            redelivered_row,
            *[*invalid_rows.values()] * 2,
        ),
    )
    assert Counter(collect_rows(warehouse.read(readings.ACCEPTED_LOAD))) == Counter(
        [valid_row, redelivered_row]
    )
    quarantined = Counter(collect_rows(warehouse.read(readings.QUARANTINED_LOAD)))
    assert quarantined == {
        (*row, reason): 2
        for reason, row in (invalid_rows | {"repeat": valid_row}).items()
    }

    readings.quarantine_readings(warehouse, make_df(spark, "grid_load", valid_row))
    assert collect_rows(warehouse.read(readings.QUARANTINED_LOAD)) == []


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    valid_pdf = to_pandas(query_duckdb(folder, load_statement("valid_readings")))
    assert_ranks_are_close(
        to_pandas(queries.approx_load_quantiles(spark, folder)), valid_pdf
    )


def test_approx_percentiles_stay_accurate_when_skewed_zone_exceeds_sketch_capacity(
    spark,
):
    valid_df = spark.range(600_000).select(
        greatest(col("id") % 9, lit(2)).alias("zone_id"),
        exp(randn(1) * 3).alias("load_mw"),
    )
    assert_ranks_are_close(
        to_pandas(readings.duration_curve(valid_df)), to_pandas(valid_df)
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    valid_pdf = to_pandas(query_duckdb(folder, load_statement("valid_readings")))
    estimates_pdf = to_pandas(
        queries.approx_distinct_readings(spark, folder)
    ).sort_values("received_day")
    seen_keys = set()
    for estimate, (day, day_pdf) in zip(
        estimates_pdf.itertuples(),
        valid_pdf.groupby(valid_pdf.received_at.dt.date),
        strict=True,
    ):
        day_keys = set(zip(day_pdf.zone_id, day_pdf.ts))
        seen_keys |= day_keys
        assert (estimate.received_day, estimate.row_count) == (day, len(day_pdf))
        assert estimate.distinct_readings == pytest.approx(
            len(day_keys), rel=0.05, abs=2
        )
        assert estimate.distinct_to_date == pytest.approx(
            len(seen_keys), rel=0.05, abs=2
        )


def test_approx_distinct_counts_are_unaffected_by_duplicate_rows(
    spark, large_sample_folder
):
    valid_df = (
        Curated.at(spark, large_sample_folder)
        .readings()
        .select("zone_id", "ts", "received_at")
    )
    columns = "received_day", "distinct_readings", "distinct_to_date"
    estimates = collect_sorted_rows(
        readings.estimate_distinct_arrivals(valid_df), *columns
    )
    assert (
        collect_sorted_rows(
            readings.estimate_distinct_arrivals(
                valid_df.union(valid_df).repartition(4)
            ),
            *columns,
        )
        == estimates
    )
    assert estimates[-1][-1] == pytest.approx(
        valid_df.select("zone_id", "ts").distinct().count(), rel=0.05
    )
