"""Ingest two years of 15-minute meter extracts for the shared facilities and apartments of housing estates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    make_date,
    regexp_count,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from gridlens.functions import units
from gridlens.functions.numbers import parse_number, sum_skipping_nulls
from gridlens.functions.text import BOM
from gridlens.functions.times import parse_instant
from gridlens.operators.columns import evaluate_once
from gridlens.operators.layout import repartition_by_row_count
from gridlens.outcomes import Action, Outcome, isolate_failures, log_outcome
from gridlens.session import run_concurrently
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.delimited import (
    FILE_VERSION_COLUMNS,
    cell_at,
    explode_data_lines,
    estimate_cell_count,
    position_of,
    split_files,
)

DISTRICT_METERS = "district_meters"
APARTMENT_METERS = "apartment_meters"
METER_REJECTIONS = "meter_rejections"
METER_TABLES = (DISTRICT_METERS, APARTMENT_METERS)

TIME_HEADER = "Time"
# Maps the source header of each shared facility to its component name.
COMPONENTS = {
    "Warmtenet": "heat_network",
    "Warmtepomp": "heat_pump",
    "Waterzuivering": "water_treatment",
    "Vacuum": "vacuum",
    "Laadpalen": "chargers",
    "Overig": "other",
}
# Month and day from which each year's district file is in W instead of kW.
UNIT_CHANGE_MONTH_DAY = (6, 6)

_FILE_NAME_PATTERN = r"\A(2021|2022)_(district|apartments)_15min\.csv\z"
_EXPECTED_FILE_NAMES = [
    f"{year}_{kind}_15min.csv"
    for year in (2021, 2022)
    for kind in ("district", "apartments")
]
_FIRST_TARIFF_YEAR = 2022
_APARTMENT_HEADER_PATTERN = r"\A\d{1,9}\z"
_TARIFF_HEADER_PATTERN = r"\A\d{1,9}\.\d{1,9}\z"


def inspect_files(files: DataFrame) -> DataFrame:
    """Split each site's latest meter files into lines and validate their headers.

    `meter_headers` holds the distinct headers that identify a meter; `missing_headers` and `invalid_headers`
    hold validation errors. `absent_files` lists which of the four expected files the site has not delivered.
    `usable` is true if the site has all four files and both files of this kind pass validation.
    """
    file_name = col("file_name")
    latest_files = _get_latest_files_by_site(files).withColumns(
        {
            "year": regexp_extract(file_name, _FILE_NAME_PATTERN, 1).try_cast("int"),
            "kind": regexp_extract(file_name, _FILE_NAME_PATTERN, 2),
            "has_bom": col("csv_text").startswith(BOM),
        }
    )
    is_district = col("kind") == "district"
    required_headers = when(is_district, lit([TIME_HEADER, *COMPONENTS])).otherwise(
        lit([TIME_HEADER])
    )
    error_count = size("missing_headers") + size("invalid_headers")
    site_window = Window.partitionBy("site_id")
    return (
        split_files(latest_files)
        .withColumns(
            {
                "meter_headers": F.filter(array_distinct("header"), _is_meter_header),
                "missing_headers": array_except(required_headers, "header"),
                "line_count": size("lines"),
            }
        )
        .withColumn(
            "invalid_headers",
            F.filter("meter_headers", lambda header: ~_is_valid_header(header)),
        )
        .withColumns(
            {
                "absent_files": array_except(
                    lit(_EXPECTED_FILE_NAMES), collect_list(file_name).over(site_window)
                ),
                "faulty_kinds": collect_set(when(error_count > 0, col("kind"))).over(
                    site_window
                ),
            }
        )
        .withColumn(
            "usable",
            (size("absent_files") == 0) & ~array_contains("faulty_kinds", col("kind")),
        )
        .drop("faulty_kinds")
    )


def district_rows(
    files: DataFrame,
    watts_from: tuple[int, int] = UNIT_CHANGE_MONTH_DAY,
    seen: Observation | None = None,
) -> DataFrame:
    """Return one row per district line, with the six components and their total in kW. `seen` counts usable `files`."""
    positions = array(*map(position_of, COMPONENTS))
    unit_change = make_date("year", *map(lit, watts_from)).cast("timestamp")
    usable_files = _filter_usable_files(files, "district", seen).withColumns(
        {"positions": positions, "unit_change": unit_change}
    )
    columns = [f"{component}_kw" for component in COMPONENTS.values()]
    lines = _parse_timestamped_lines(usable_files)
    power_kw = units.normalize_to_kw(
        parse_number(col("cell")), col("ts"), col("unit_change")
    )
    # Add one column at a time: in a single projection, the six parsers generate a method too large for the JVM to compile.
    for index, column in enumerate(columns):
        lines = lines.withColumn("cell", cell_at(col("positions")[index])).withColumn(
            column, evaluate_once(power_kw)
        )
    return lines.select(
        "site_id", "ts", "year", *columns, sum_skipping_nulls(columns).alias("total_kw")
    )


def apartment_rows(files: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Return one row per apartment line and meter, in kW. Files without tariffs default to tariff 0."""

    def parse_meter_header(header: Column) -> Column:
        parts = split(header, r"\.").try_cast("array<int>")
        return struct(
            position_of(header).alias("position"),
            get(parts, 0).alias("apartment"),
            coalesce(get(parts, 1), lit(0)).alias("tariff"),
        )

    usable_files = _filter_usable_files(files, "apartments", seen).withColumn(
        "meters", evaluate_once(transform("meter_headers", parse_meter_header))
    )
    return (
        _parse_timestamped_lines(usable_files)
        .select("*", inline("meters"))
        .withColumn("cell", cell_at(col("position")))
        .withColumn("power_kw", evaluate_once(units.w_to_kw(parse_number(col("cell")))))
        .select("site_id", "ts", "apartment", "tariff", "year", "power_kw")
    )


def find_rejections(files: DataFrame) -> DataFrame:
    """Return each site's rejection reasons: one row per missing file and per file with missing or invalid headers."""

    def build_rejection(file_name: Column, reason: str, headers: Column) -> Column:
        return struct(
            file_name.alias("file_name"),
            lit(reason).alias("fault"),
            headers.alias("headers"),
        )

    missing_file_errors = transform(
        "absent_files",
        lambda name: build_rejection(name, "absent_file", lit(None).cast("string")),
    )
    header_errors = [
        when(
            size(reason) > 0,
            build_rejection(col("file_name"), reason, array_join(reason, ",")),
        )
        for reason in ("missing_headers", "invalid_headers")
    ]
    rejections = concat(missing_file_errors, array_compact(array(*header_errors)))
    return inspect_files(files).select("site_id", inline(rejections)).distinct()


def load_meters(
    warehouse: Warehouse,
    files: DataFrame,
    force: bool = False,
    tables: Sequence[str] = METER_TABLES,
) -> list[Outcome]:
    """Overwrite the meter `tables`, sorted by time within each site, and the rejections table.

    A table is left unchanged if no site has usable files for it, since that indicates an upstream failure.
    """
    if not force and warehouse.exists(*METER_TABLES):
        return [
            log_outcome(table, Action.SKIPPED, detail="both meter tables are stored")
            for table in tables
        ]

    def load_table(table: str) -> Outcome:
        if table == METER_REJECTIONS:
            return warehouse.replace(table, find_rejections(files))
        observation = Observation()
        if table == DISTRICT_METERS:
            df = district_rows(files, seen=observation).sortWithinPartitions(
                "site_id", "ts"
            )
        else:
            df = apartment_rows(files, observation).sortWithinPartitions(
                "site_id", "ts", "apartment"
            )
        return warehouse.replace(
            table,
            df,
            veto=lambda: "" if observation.get["files"] else "no site has usable files",
        )

    return run_concurrently(
        warehouse.spark,
        [
            isolate_failures(table, load_table, table)
            for table in (*tables, METER_REJECTIONS)
        ],
    )


def _is_meter_header(header: Column) -> Column:
    return (
        when(col("kind") == "district", header.isin(*COMPONENTS))
        .when(col("year") < _FIRST_TARIFF_YEAR, header != TIME_HEADER)
        .otherwise(regexp_count(header, lit(r"\.")) == 1)
    )


def _is_valid_header(header: Column) -> Column:
    return (
        when(col("kind") == "district", True)
        .when(col("year") < _FIRST_TARIFF_YEAR, header.rlike(_APARTMENT_HEADER_PATTERN))
        .otherwise(header.rlike(_TARIFF_HEADER_PATTERN))
    )


def _get_latest_files_by_site(files: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each meter file, with a site's four files in the same partition.

    Deduplication, site-level validation and any downstream grouping or sorting by site share one shuffle,
    so partitions are sized by the estimated cell count.
    """
    file_name = col("file_name")
    fetch = struct(*FILE_VERSION_COLUMNS, file_name, "csv_text")
    latest_fetches = array(
        *(
            F.max(when(file_name == expected_name, fetch))
            for expected_name in _EXPECTED_FILE_NAMES
        )
    ).alias("latest")
    fetches = files.filter(file_name.isin(_EXPECTED_FILE_NAMES) & isnotnull("csv_text"))
    cell_count = fetches.agg(F.sum(estimate_cell_count())).first()[0] or 0
    sites = (
        repartition_by_row_count(fetches, ["site_id"], cell_count)
        .groupBy("site_id")
        .agg(latest_fetches)
    )
    return sites.select("site_id", inline(array_compact("latest")))


def _filter_usable_files(
    files: DataFrame, kind: str, seen: Observation | None
) -> DataFrame:
    usable_files = inspect_files(files).filter(col("usable") & (col("kind") == kind))
    return (
        usable_files.observe(seen, count("*").alias("files")) if seen else usable_files
    )


def _parse_timestamped_lines(usable_files: DataFrame) -> DataFrame:
    return (
        explode_data_lines(
            usable_files.withColumn("time_position", position_of(TIME_HEADER))
        )
        .withColumn("time_text", cell_at(col("time_position")))
        .withColumn("ts", evaluate_once(parse_instant(col("time_text"))))
        .filter(col("ts").isNotNull())
    )
