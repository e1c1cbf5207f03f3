"""Test the energy balance, advice and scoring rules against worked examples, including row order."""

from __future__ import annotations

from datetime import date

import pytest

from gridlens.analytics import balance, municipalities, scores, series
from gridlens.periods import TimeRange
from tests.builders import at, make_df, collect_rows, collect_sorted_rows

LOAD_SCHEMA = "zone_id bigint, ts timestamp, load_mw double"
PRODUCTION_SCHEMA = (
    "zone_id bigint, ts timestamp, grid_solar_mw double, grid_wind_mw double, "
    "regional_solar_mw double, regional_wind_mw double"
)
# Hour -> (load, grid solar, grid wind, regional solar, regional wind), in MW.
HOURS = {
    "2025-03-01 10:00": (100, 30, 20, None, None),
    "2025-03-01 11:00": (300, None, 20, 5, 5),
    "2025-03-02 10:00": (200, 20, 20, 10, 10),
    "2025-03-03 10:00": (10_000, 2000, 996, 0, 0),
    "2025-03-04 10:00": (0, 10, 10, 0, 0),
    "2025-03-05 12:00": (100, 5, 5, 0, 0),
    "2025-03-06 12:00": (100, 20, 20, 0, 0),
    "2025-03-07 13:00": (0, 1, 1.5, 0, 0),
}


@pytest.fixture(scope="module")
def example(spark):
    load_df = make_df(
        spark,
        LOAD_SCHEMA,
        *[(1, at(hour), values[0]) for hour, values in HOURS.items()],
    )
    return load_df, make_df(
        spark,
        PRODUCTION_SCHEMA,
        *[(1, at(hour), *values[1:]) for hour, values in HOURS.items()],
    )


def test_null_production_is_dropped_from_balance_but_kept_in_chart(example):
    net_demand = [
        row[1]
        for row in collect_sorted_rows(
            balance.compute_energy_balance(*example), "ts", "net_demand_mw"
        )
    ]
    assert net_demand == [50, 140, 7004, -20, 90, 60, -2.5]
    chart_df = series.production_against_load(
        *example, TimeRange(at("2025-03-01 10:00"), at("2025-03-02 10:00"))
    )
    assert collect_rows(series.select_zone_series(chart_df, 1), "production_w") == [
        (50e6,),
        (None,),
        (60e6,),
    ]


def test_join_on_hour_matches_all_production_rows_in_same_zone_and_hour(spark):
    load_df = make_df(
        spark,
        LOAD_SCHEMA,
        (1, at("2025-03-01 10:00"), 5),
        (1, at("2025-03-01 11:00"), 6),
    )
    rows = [
        (zone, at(f"2025-03-01 {time}"), 1, 1, 1, 1)
        for zone in (1, 2)
        for time in ("10:00", "10:30", "12:00")
    ]
    joined_df = balance.join_on_hour(load_df, make_df(spark, PRODUCTION_SCHEMA, *rows))
    assert collect_rows(joined_df, "zone_id", "ts") == [(1, at("2025-03-01 10:00"))] * 2


def test_buy_score_is_mean_of_ratios_and_sorts_nulls_first(example):
    scores_df = scores.build_buy_score_table(scores.build_hour_of_day_profile(*example))
    assert collect_rows(scores_df.drop("zone_id")) == [
        (13, 0, 2.5e6, -2.5e6, None, None, 0, None, "green"),
        (
            10,
            2575e6,
            781.5e6,
            1793.5e6,
            1.0,
            pytest.approx(0.366533, abs=1e-6),
            1,
            "green",
            "green",
        ),
        (12, 100e6, 25e6, 75e6, None, 0.25, 0, "yellow", "green"),
    ]


def test_capacity_factor_uses_as_of_capacity_with_unbounded_lookback(spark):
    readings = [
        ("solar", "2026-01-01 00:00", 999),
        ("capacity_solar", "2026-01-02 00:00", 10),
        ("solar", "2026-03-05 08:00", 5),
        ("capacity_solar", "2026-03-05 12:00", 30),
        ("capacity_solar", "2026-03-05 12:00", 20),
        ("solar", "2026-03-05 12:00", 15),
        ("capacity_wind", "2026-03-05 13:00", 999),
        ("solar", "2026-03-06 09:00", 15),
        ("capacity_solar", "2026-03-07 00:00", 0),
        ("solar", "2026-03-08 00:00", 999),
    ]
    schema = "zone_id bigint, code bigint, municipality string, feed string, ts timestamp, power_mw double"
    readings_df = make_df(
        spark,
        schema,
        *[(1, 1, "Alpha", feed, at(time), mw) for feed, time, mw in readings],
    )
    factors_df = municipalities.compute_capacity_factors(readings_df)
    assert collect_rows(factors_df, "month_start", "readings", "capacity_factor") == [
        (date(2026, 3, 1), 3, 0.5)
    ]
