"""Test reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from gridlens.cli import discover_reports
from gridlens.ingest.meters import COMPONENTS
from gridlens.ingest.radiation import RADIATION_FIELDS
from tests.builders import make_arrow_table, at, collect_sorted_rows

MONDAY = date(2026, 3, 2)


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after the start of `MONDAY`."""
    return at("2026-03-02") + timedelta(hours=offset)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def load_row(
    hour_offset: float,
    load_mw: float | None,
    received_offset: float = 0,
    zone_id: int = 1,
) -> tuple:
    return (
        zone_id,
        hour(hour_offset).isoformat(),
        "PT15M",
        load_mw,
        None,
        None,
        hour(received_offset),
    )


def production_row(
    hour_offset: float,
    solar_mw: float | None,
    received_offset: float = 0,
    zone_id: int = 1,
) -> tuple:
    return (
        zone_id,
        hour(hour_offset).isoformat(),
        None,
        None,
        None if solar_mw is None else solar_mw * 1000,
        0.0,
        hour(received_offset),
    )


def make_balance_deliveries(
    hourly_values: dict[int, tuple[float, float | None]], zone_id: int = 1
) -> dict[str, list]:
    """Build raw input tables from a mapping of hour offset to (load, production) in MW."""
    return {
        "grid_load": [
            load_row(offset, load, zone_id=zone_id)
            for offset, (load, _) in hourly_values.items()
        ],
        "production_raw": [
            production_row(offset, production, zone_id=zone_id)
            for offset, (_, production) in hourly_values.items()
        ],
    }


def make_weather_deliveries(
    hourly_values: dict[int, tuple[float, float]],
) -> dict[str, list]:
    """Build raw input tables from a mapping of hour offset to (radiation in W/m^2, wind speed in m/s)."""
    radiation_series = {
        name: [radiation for radiation, _ in hourly_values.values()]
        for name in RADIATION_FIELDS.values()
    }
    timestamps = [hour(offset).isoformat() for offset in hourly_values]
    return {
        "radiation_responses": [
            (1, hour(0), 1, 0.0, 0.0, {"time": timestamps, **radiation_series})
        ],
        "wind_raw": [
            (1, ts, speed, None, None, None)
            for ts, (_, speed) in zip(timestamps, hourly_values.values())
        ],
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, *columns: str, **tables: list) -> list[tuple]:
        for table, rows in tables.items():
            pq.write_table(make_arrow_table(table, rows), tmp_path / f"{table}.parquet")
        return collect_sorted_rows(
            discover_reports()[name](spark, str(tmp_path)), *columns
        )

    return run_report


def test_best_buy_days_ranks_only_complete_days_and_breaks_ties_by_earliest_date(
    report,
):
    production_by_day = {0: 10, 1: 40, 2: 40, 3: 90}
    hourly_values = {
        offset: (100, production_by_day[offset // 24]) for offset in range(96)
    } | {95: (100, None)}
    assert report("best_buy_days", **make_balance_deliveries(hourly_values)) == [
        (1, 1, day(1), 100, 40, 60),
        (1, 2, day(2), 100, 40, 60),
        (1, 3, day(0), 100, 10, 90),
    ]


def test_best_buy_hours_score_is_relative_to_peak_net_demand_or_null_if_peak_not_positive(
    report,
):
    tables = make_balance_deliveries({0: (200, 0), 1: (50, 0), 2: (60, 10), 3: (0, 20)})
    zero_net_tables = make_balance_deliveries({0: (5, 5)}, zone_id=2)
    assert report(
        "best_buy_hours",
        **{name: rows + zero_net_tables[name] for name, rows in tables.items()},
    ) == [
        (1, 1, hour(3), -20, 110),
        (1, 2, hour(1), 50, 75),
        (1, 3, hour(2), 50, 75),
        (1, 4, hour(0), 200, 0),
        (2, 1, hour(0), 0, None),
    ]


def test_best_buy_window_can_span_midnight_but_not_gaps(report):
    net_demand = {
        17: 0,
        18: 0,
        20: 90,
        21: 90,
        22: 90,
        23: 30,
        24: 30,
        25: 30,
        26: 30,
        27: 30,
    }
    assert report(
        "best_buy_window",
        **make_balance_deliveries(
            {offset: (load, 0) for offset, load in net_demand.items()}
        ),
    ) == [
        (1, day(0), hour(23), 30, 50),
        (1, day(1), hour(24), 30, 30),
    ]


def test_green_streak_ends_at_threshold_or_gap_but_not_at_midnight(report):
    net_demand = {22: 5000, 23: 5999, 24: 4001, 25: 6000, 26: 100, 28: 200}
    assert report(
        "green_spells",
        **make_balance_deliveries(
            {offset: (load, 0) for offset, load in net_demand.items()}
        ),
    ) == [
        (1, hour(22), hour(25), 3, 4001, 5000),
        (1, hour(26), hour(27), 1, 100, 100),
        (1, hour(28), hour(29), 1, 200, 200),
    ]


def test_buy_rule_backtest_requires_seven_prior_observations_per_hour(report):
    # Historical scores for the evaluated days: 0.32, 0.3425, 0.3044 and 0.274. The zero-load day is dropped.
    daily_values = [(100, 32)] * 7 + [(0, 99), (100, 50), (100, 0), (100, 0), (100, 90)]
    hourly_values = {
        24 * day_offset + 12: values for day_offset, values in enumerate(daily_values)
    }
    assert report("buy_rule_backtest", **make_balance_deliveries(hourly_values)) == [
        (1, date(2026, 3, 1), 4, 3, 2, 1, approx(1 / 3))
    ]


def test_detects_gaps_between_valid_readings_and_interpolates_up_to_six_hours(report):
    load_rows = [
        load_row(20.75, 0),
        load_row(22, None),
        load_row(23, math.inf),
        load_row(27, 70),
        load_row(35, 5),
    ]
    assert report("load_gaps", grid_load=load_rows) == [
        (1, hour(21), hour(27), 6),
        (1, hour(28), hour(35), 7),
    ]
    assert report("load_gap_fill", grid_load=load_rows) == [
        *((1, hour(20 + step), approx(10 * step), 0 < step < 7) for step in range(8)),
        (1, hour(35), 5, False),
    ]


def test_municipality_lookup_keeps_first_name_per_code_even_if_empty(report):
    header = "Code NIS|Administratieve eenheden\n"
    files = [
        ("a.csv", f"{header}1000|Later\n2|Named\n2.5|Half\nx|None".encode()),
        ("B.csv", f"{header}01000|\xa0Liège \n2.0|\n1000|Second".encode("cp1252")),
    ]
    assert report("municipality_lookup", register_files=files) == [
        (2, None, 2),
        (1000, "Liège", 3),
    ]


def test_site_peak_is_earliest_maximum_with_both_district_and_apartment_readings(
    report,
):
    district_header = "Time," + ",".join(COMPONENTS)
    csv_by_name = {
        "2021_district": f"{district_header}\n2021-01-01 01:00,2\n2021-01-01 01:00,4\n2021-01-01 02:00,5\n"
        "2021-01-01 03:00,2\n2021-01-01 04:00,99",
        "2021_apartments": "Time,1,2\n2021-01-01 01:00,1000,2000\n2021-01-01 02:00,1000,\n2021-01-01 03:00,1000,\n"
        "2021-01-01 04:00,,",
        "2022_district": district_header,
        "2022_apartments": "Time,1.1",
    }
    files = [
        (0, hour(0), 1, f"{name}_15min.csv", text) for name, text in csv_by_name.items()
    ]
    assert report("site_peak_demand", meter_files=files) == [
        (1, date(2021, 1, 1), at("2021-01-01 01:00"), 6, 3, 3, 5, approx(5 / 6))
    ]


def test_lag_features_are_time_based_and_do_not_require_weather_data(report):
    production_rows = [
        production_row(offset, solar_mw)
        for offset, solar_mw in [(-1, 1), (0, 2), (0.5, 4), (22, 5), (24, 6)]
    ]
    columns = (
        "ts",
        "solar_mw",
        "wind_kmh",
        "solar_lag_1h",
        "solar_lag_24h",
        "hour_utc",
        "weekday",
        "month",
    )
    tables = make_weather_deliveries({0: (100, 10), 23: (100, 10), 24: (100, 5)})
    assert report(
        "feature_table", *columns, production_raw=production_rows, **tables
    ) == [
        (hour(0), 3, 36, 1, None, 0, 1, 3),
        (hour(24), 6, 18, None, 3, 0, 2, 3),
    ]


def test_feature_drift_uses_smoothed_bin_counts_with_inclusive_lower_bounds(report):
    cutoff = 16 * 24
    hourly_values = {
        cutoff + step: (99.9, 20) if step < 0 else (100, 30) for step in range(-3, 3)
    }
    drift = report(
        "feature_drift",
        production_raw=[production_row(offset, 1) for offset in hourly_values],
        **make_weather_deliveries(hourly_values),
    )
    assert drift == [
        (1, "global_wm2", 3, 3, approx(6 / 13 * math.log(4)), True),
        (1, "wind_kmh", 3, 3, 0, False),
    ]


def test_solar_forecast_trains_only_on_prior_weeks_and_clips_predictions_at_zero(
    report,
):
    radiation_by_hour = {offset: 10 + offset % 24 for offset in range(168)} | {
        168: 0,
        169: 50,
    }
    solar_by_hour = {
        offset: 2 * radiation - 10 for offset, radiation in radiation_by_hour.items()
    } | {168: 4, 169: 100}
    tables = make_weather_deliveries(
        {offset: (radiation, 1) for offset, radiation in radiation_by_hour.items()}
    )
    production_rows = [production_row(*item) for item in solar_by_hour.items()]
    assert report(
        "solar_forecast_backtest", production_raw=production_rows, **tables
    ) == [(1, day(7), 168, 2, approx(2), approx(7), approx(47))]
