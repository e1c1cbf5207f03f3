"""Ingest solar and wind output and capacity per municipality, unpivoting daily files from wide to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lower,
    posexplode,
    regexp_replace,
    size,
    transform,
)

from gridlens.functions.numbers import parse_number, parse_whole_number
from gridlens.functions.times import monday_of, parse_instant
from gridlens.operators.columns import evaluate_once
from gridlens.operators.layout import SALT_COLUMN, repartition_with_salt
from gridlens.outcomes import Action, Outcome, log_outcome, with_detail
from gridlens.periods import ALL_DAYS, DateWindow
from gridlens.sinks.tiles import bucket_layout, zone_bucket
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.delimited import (
    FILE_VERSION_COLUMNS,
    cell_at,
    get_latest_files,
    explode_data_lines,
    estimate_cell_count,
    split_files,
)

MUNICIPAL_PRODUCTION = "municipal_production"
# Tracks which fetch of each daily file was loaded, including files that produced no rows.
LOADED_FILES = "municipal_loaded_files"

OUTPUT_FEEDS = ("solar", "wind")
CAPACITY_FEEDS = ("capacity_solar", "capacity_wind")
FEEDS = OUTPUT_FEEDS + CAPACITY_FEEDS
# Lowercase names of the municipalities to exclude.
EXCLUDED_NAMES = ("antwerpen",)

DAILY_FILE_KEY = ("zone_id", "feed", "file_day")
PARTITION_BY = ("feed", "week", "zone_bucket")
# The loaded-files table has one small row per file, so it does not need partitioning by week.
PARTITIONS = {MUNICIPAL_PRODUCTION: PARTITION_BY, LOADED_FILES: ("feed", "zone_bucket")}
COLUMNS = (*DAILY_FILE_KEY, "ts", "code", "municipality", "power_mw")

_FILE_NAME_PATTERN = (
    r"\A(?:realtime_|installed_(capacity_))(solar|wind)_(\d{4})(\d\d)(\d\d)\.csv\z"
)


def get_daily_fetches(files: DataFrame, window: DateWindow = ALL_DAYS) -> DataFrame:
    """Return all fetches of the daily files in the window, with `feed` and `file_day` parsed from the file name."""
    file_name = col("file_name")
    return (
        files.filter(file_name.rlike(_FILE_NAME_PATTERN))
        .withColumns(
            {
                "feed": regexp_replace(file_name, _FILE_NAME_PATTERN, "$1$2"),
                "file_day": regexp_replace(
                    file_name, _FILE_NAME_PATTERN, "$3-$4-$5"
                ).try_cast("date"),
            }
        )
        .filter(window.holds_day(col("file_day")))
    )


def get_latest_daily_files(
    files: DataFrame, window: DateWindow = ALL_DAYS
) -> DataFrame:
    return get_latest_files(get_daily_fetches(files, window), DAILY_FILE_KEY)


def unpivot_files(daily_files: DataFrame) -> DataFrame:
    """Return one row per parseable line and municipality column. The first column is the timestamp, regardless of its header."""
    codes = transform(F.slice("header", 2, size("header")), parse_whole_number)
    return (
        explode_data_lines(
            split_files(daily_files, ",").withColumn("codes", evaluate_once(codes))
        )
        .withColumn("time_text", cell_at(0))
        .withColumn("ts", evaluate_once(parse_instant(col("time_text"))))
        .filter(col("ts").isNotNull())
        .select("*", posexplode("codes").alias("column_no", "code"))
        .withColumn("cell", cell_at(col("column_no") + 1))
        .select(
            *DAILY_FILE_KEY,
            "file_id",
            "ts",
            "code",
            evaluate_once(parse_number(col("cell"))).alias("power_mw"),
        )
    )


def join_register(
    df: DataFrame, lookup: DataFrame, excluded_names: Sequence[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Add `municipality`, falling back to the code as a string, and the `is_named` and `is_excluded` flags."""
    is_excluded = lower("municipality").isin([name.lower() for name in excluded_names])
    register = lookup.select("code", "municipality", is_excluded.alias("is_excluded"))
    return df.join(register, "code", "left").withColumns(
        {
            "municipality": coalesce("municipality", col("code").cast("string")),
            "is_named": isnotnull("municipality"),
            "is_excluded": col("is_excluded").eqNullSafe(True),
        }
    )


def drop_excluded(joined_df: DataFrame) -> DataFrame:
    return joined_df.filter(~col("is_excluded")).select(*COLUMNS, "file_id")


def build_municipal_rows(
    daily_files: DataFrame,
    lookup: DataFrame,
    excluded_names: Sequence[str] = EXCLUDED_NAMES,
) -> DataFrame:
    """Return the daily files in long format, with municipality names and each row's source `file_id`."""
    return drop_excluded(
        join_register(unpivot_files(daily_files), lookup, excluded_names)
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"week": monday_of("file_day"), "zone_bucket": zone_bucket(df.sparkSession)}
    )


def repartition_daily_files(
    files: DataFrame, window: DateWindow = ALL_DAYS
) -> DataFrame:
    """Return the latest daily files, repartitioned to match the output partitions.

    Deduplication and the write share one shuffle of the fetches, so the much larger unpivoted data is never
    shuffled. Output is partitioned by feed, week and zone bucket. Each task sorts the rows it writes, so
    large partitions are salted by zone to spread them across several tasks.
    """
    salted_df = repartition_with_salt(
        with_partition_columns(get_daily_fetches(files, window)),
        PARTITION_BY,
        "zone_id",
        estimate_cell_count(),
    )
    return get_latest_files(
        salted_df, (*PARTITION_BY, SALT_COLUMN, "zone_id", "file_day")
    ).drop(SALT_COLUMN)


def get_file_versions(daily_files: DataFrame) -> DataFrame:
    """Return the `LOADED_FILES` rows for the given daily files."""
    return with_partition_columns(
        daily_files.select(*DAILY_FILE_KEY, *FILE_VERSION_COLUMNS)
    ).hint("rebalance", *PARTITIONS[LOADED_FILES])


def overwrite_feeds(
    warehouse: Warehouse, df: DataFrame, table: str = MUNICIPAL_PRODUCTION
) -> Outcome:
    """Fully overwrite each feed present in `df`, leaving other feeds unchanged."""
    return warehouse.replace_partitions(
        table,
        with_partition_columns(df),
        PARTITIONS[table],
        whole_branches=True,
        properties=bucket_layout(warehouse, table),
    )


def get_stored_feeds(
    warehouse: Warehouse, table: str = MUNICIPAL_PRODUCTION
) -> set[str]:
    return {feed for feed, *_ in warehouse.partitions(table)}


def load_municipal(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    window: DateWindow = ALL_DAYS,
    force: bool = False,
    excluded_names: Sequence[str] = EXCLUDED_NAMES,
) -> Outcome:
    """Reload the four municipal feeds if any is missing or `force` is set."""
    if not force and get_stored_feeds(warehouse) & get_stored_feeds(
        warehouse, LOADED_FILES
    ) == set(FEEDS):
        return log_outcome(
            MUNICIPAL_PRODUCTION, Action.SKIPPED, detail="all four feeds are stored"
        )
    observation = Observation()
    joined_df = join_register(
        unpivot_files(repartition_daily_files(files, window)), lookup, excluded_names
    )
    observed_df = joined_df.observe(
        observation, count_if("is_excluded").alias("excluded")
    )
    outcome = overwrite_feeds(warehouse, drop_excluded(observed_df))
    loaded_files = get_latest_daily_files(files, window).filter(
        col("feed").isin({feed for feed, *_ in outcome.partitions})
    )
    overwrite_feeds(warehouse, get_file_versions(loaded_files), LOADED_FILES)
    return with_detail(outcome, f"{observation.get['excluded']} rows excluded by name")
