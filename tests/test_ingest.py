"""Test the output tables and reported outcomes of ingest jobs. All inputs are synthetic, some deliberately corrupt."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from gridlens.ingest import load, meters, municipal, normalize, queries, radiation
from gridlens.outcomes import Action
from gridlens.quality.deliveries import audit_responses
from gridlens.sources.landing import Landing
from tests.builders import at, make_df, make_reading, collect_rows, collect_sorted_rows

NOW = at("2026-01-01")


def responses(spark, *rows: tuple):
    return make_df(
        spark,
        "grid_responses",
        *[(fetch_id, NOW, 1, *fields) for fetch_id, fields in enumerate(rows)],
    )


def get_actions(outcomes) -> list[Action]:
    return [outcome.action for outcome in outcomes]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ("datetime string, load double, totalload double", "totalload"),
        (
            "zone_id bigint, datetime string, dayaheadforecast double, note string, measured double",
            "measured",
        ),
        ("zone_id bigint, datetime string, dayaheadforecast double", None),
    ],
)
def test_load_column_is_inferred_from_schema(spark, columns, expected):
    assert load.pick_load_column(StructType.fromDDL(columns)) == expected


def test_hourly_load_is_written_and_not_overwritten_by_invalid_source(spark, warehouse):
    load_by_time = {
        "10:00": 100,
        "10:15": 200,
        "10:30": None,
        "10:45": 300,
        "11:00": None,
    }
    raw = make_df(
        spark,
        "grid_load",
        *[
            make_reading(1, f"2025-03-01 {time_of_day}", mw)
            for time_of_day, mw in load_by_time.items()
        ],
    )
    assert (
        load.build_hourly_load(
            warehouse, raw.withColumnRenamed("totalload", "measured")
        ).rows
        == 1
    )
    for invalid_source in (None, raw.drop("totalload")):
        assert load.build_hourly_load(warehouse, invalid_source).action is Action.ABSENT
    assert collect_rows(warehouse.read(load.HOURLY_LOAD)) == [
        (1, at("2025-03-01 10:00"), 200, 3)
    ]


def test_normalize_wind_is_idempotent_and_converts_only_speed_columns(spark):
    schema = "zone_id int, time_text string, a int, b_kmh double, c double, note string"
    raw = make_df(spark, schema, (1, "2026-01-01", 10, 10, None, "x"))
    wind = normalize.normalize_wind(normalize.normalize_wind(raw))
    assert wind.columns == ["zone_id", "ts", "a_kmh", "b_kmh", "c_kmh", "note"]
    assert collect_rows(wind) == [(1, NOW, 36, 10, None, "x")]


def test_normalize_tables_is_idempotent(spark, warehouse):
    partial_production = make_df(
        spark,
        "time_text string, grid_solar_kwh double",
        ("2025-06-01T02:00:00+02:00", 1500),
    )
    warehouse.replace(normalize.PRODUCTION, partial_production)
    warehouse.replace(
        radiation.RADIATION,
        make_df(spark, "radiation_legacy", (1, 7, "2026-01-01", 2.5)),
    )
    assert get_actions(normalize.normalize_tables(warehouse)) == [
        Action.REBUILT,
        Action.ABSENT,
        Action.REBUILT,
    ]
    assert get_actions(normalize.normalize_tables(warehouse)) == [
        Action.SKIPPED,
        Action.ABSENT,
        Action.SKIPPED,
    ]
    assert collect_rows(
        warehouse.read(normalize.PRODUCTION), "ts", "grid_solar_mw"
    ) == [(at("2025-06-01"), 1.5)]
    assert collect_rows(warehouse.read(radiation.RADIATION)) == [(1, NOW, 2.5)]


def test_radiation_is_rebuilt_when_stale_but_never_from_invalid_responses(
    spark, warehouse
):
    payload = {
        "time": ["2026-01-01T00:00"],
        **{name: [5.0] for name in radiation.RADIATION_FIELDS.values()},
    }
    valid_response = make_df(spark, "radiation_responses", (1, NOW, 1, 0, 0, payload))
    invalid_response = make_df(
        spark,
        "radiation_responses",
        (2, NOW, 1, 0, 0, payload | {"time": payload["time"] * 2}),
    )
    warehouse.replace(
        radiation.RADIATION,
        make_df(spark, "radiation_legacy", (9, 0, "2020-01-01", 1.0)),
    )

    assert radiation.load_radiation(warehouse, invalid_response).action is Action.KEPT
    outcome = radiation.load_radiation(
        warehouse, valid_response.union(invalid_response)
    )
    assert (outcome.action, outcome.detail) == (Action.REBUILT, "1 responses rejected")
    assert radiation.load_radiation(warehouse, valid_response).action is Action.SKIPPED
    assert (
        radiation.load_radiation(warehouse, invalid_response, force=True).action
        is Action.KEPT
    )
    assert collect_rows(warehouse.read(radiation.RADIATION)) == [(1, NOW, 5, 5, 5)]


def test_hourly_load_is_empty_when_source_is_missing(spark, tmp_path):
    result = queries.hourly_load(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["zone_id", "ts", "load_mw", "readings"],
        0,
    )


def test_municipal_feeds_are_replaced_only_when_they_have_rows(spark, warehouse):
    lookup = make_df(
        spark, "code bigint, municipality string", (1, "Alpha"), (2, "ANTWERPEN")
    )

    def load_files(file_contents: dict[str, str], **options):
        files = make_df(
            spark,
            "municipal_files",
            *[
                (fetch_id, NOW, 1, *file)
                for fetch_id, file in enumerate(file_contents.items())
            ],
        )
        return municipal.load_municipal(warehouse, files, lookup, **options)

    file_names = [
        f"{kind}_{feed}_20260101.csv"
        for kind in ("realtime", "installed_capacity")
        for feed in ("solar", "wind")
    ]
    assert (
        load_files(dict.fromkeys(file_names[:3], "t,1\n2026-01-01,0")).action
        is Action.LOADED
    )
    outcome = load_files(dict.fromkeys(file_names, "t,1,2\n2026-01-01,10,20"))
    assert (outcome.action, outcome.rows, outcome.detail) == (
        Action.REBUILT,
        4,
        "4 rows excluded by name",
    )

    newer_files = {
        "realtime_solar_20260301.csv": "t,9,1\n2026-03-01,91,11",
        "realtime_wind_20260301.csv": "t,1",
    }
    assert load_files(newer_files).action is Action.SKIPPED
    load_files(newer_files, force=True)
    assert collect_sorted_rows(
        warehouse.read(municipal.MUNICIPAL_PRODUCTION),
        "feed",
        "municipality",
        "power_mw",
    ) == [
        ("capacity_solar", "Alpha", 10),
        ("capacity_wind", "Alpha", 10),
        ("solar", "9", 91),
        ("solar", "Alpha", 11),
        ("wind", "Alpha", 10),
    ]


def test_meter_parsing_rescales_at_unit_change_and_keeps_first_duplicate_column(spark):
    district_header = "\ufeffTime;" + ";".join(meters.COMPONENTS) + ";Total\n"
    file_contents = {
        "2021_district": district_header
        + "2021-06-05 23:45;1;2;;3;NA;4;99\n2021-06-06 00:00;2000;;;;;;99",
        "2022_district": district_header + "2022-01-01",
        "2021_apartments": "7\tTime\n250\t2021-01-01",
        "2022_apartments": "Time,1.1,1.1,2.2,Total\n2022-01-01,500,900,,1400",
    }
    files = make_df(
        spark,
        "meter_files",
        *[
            (0, NOW, 1, f"{name}_15min.csv", text)
            for name, text in file_contents.items()
        ],
    )
    assert collect_sorted_rows(meters.district_rows(files), "year", "total_kw") == [
        (2021, 2),
        (2021, 10),
        (2022, 0),
    ]
    apartments = collect_sorted_rows(
        meters.apartment_rows(files), "apartment", "tariff", "power_kw"
    )
    assert apartments == [(1, 1, 0.5), (2, 2, None), (7, 0, 0.25)]


def test_load_meters_writes_time_ordered_tables_and_records_rejected_sites(
    spark, warehouse, awkward_folder
):
    files = Landing(spark, awkward_folder).read("meter_files")
    assert get_actions(meters.load_meters(warehouse, files)) == [Action.LOADED] * 3
    assert get_actions(meters.load_meters(warehouse, files)) == [Action.SKIPPED] * 2
    site_rows = collect_rows(
        warehouse.read(meters.APARTMENT_METERS).filter("site_id = 1"), "ts", "apartment"
    )
    assert site_rows and site_rows == sorted(site_rows)
    rejected = collect_rows(warehouse.read(meters.METER_REJECTIONS))
    assert (
        3,
        "2022_district_15min.csv",
        "missing_headers",
        "Warmtenet,Warmtepomp",
    ) in rejected
    assert (6, "2021_district_15min.csv", "absent_file", None) in rejected

    original_paths = [
        warehouse.read(table).inputFiles() for table in meters.METER_TABLES
    ]
    incomplete_files = files.filter("file_name <> '2022_apartments_15min.csv'")
    assert (
        get_actions(meters.load_meters(warehouse, incomplete_files, force=True))[:2]
        == [Action.KEPT] * 2
    )
    assert [
        warehouse.read(table).inputFiles() for table in meters.METER_TABLES
    ] == original_paths
