"""Quality checks across the curated tables: row counts, value ranges, time overlap and source agreement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gridlens.functions.statistics import correlation, mean_absolute_error
from gridlens.functions.times import epoch_hour, hour_start, utc_day
from gridlens.ingest.normalize import WIND_SOURCES
from gridlens.operators.columns import union_by_name
from gridlens.operators.runs import consecutive_run_id

# Measurement columns are identified by their unit suffix.
UNIT_SUFFIXES = ("_mw", "_kmh", "_wm2")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each named table, combined so that one action computes them all."""
    return union_by_name(
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    )


def column_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the min, max, mean, null count and time range of each measurement column, in one pass per table."""

    def build_column_stats(table: str, column: str) -> Column:
        measured_at = when(col(column).isNotNull(), col("ts"))
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            count_if(isnull(column)).alias("null_count"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            avg(column).alias("mean_value"),
            F.min(measured_at).alias("first_ts"),
            F.max(measured_at).alias("last_ts"),
        )

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        summaries = [
            build_column_stats(table, column)
            for column in df.columns
            if column.endswith(UNIT_SUFFIXES)
        ]
        return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))

    return union_by_name(summarize_table(table, df) for table, df in tables.items())


def join_coverage(totals_df: DataFrame) -> DataFrame:
    """Count matched, unmatched and fan-out hours per zone and day for the hourly join of load and production."""
    has_load = col("readings") > 0
    production_rows = col("production_rows")
    return totals_df.groupBy("zone_id", utc_day("ts").alias("day")).agg(
        count_if(has_load & (production_rows > 0)).alias("matched_hours"),
        count_if(production_rows == 0).alias("load_only_hours"),
        count_if(~has_load).alias("production_only_hours"),
        count_if(has_load & (production_rows > 1)).alias("fanned_hours"),
        F.sum(when(has_load, production_rows).otherwise(0)).alias("joined_rows"),
        F.sum(when(has_load, col("known_rows")).otherwise(0)).alias("balance_rows"),
    )


def source_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the hours covered by each table and the hours common to all tables, per zone."""
    bitmasks = {name: 1 << index for index, name in enumerate(tables)}
    in_all_sources = col("sources") == sum(bitmasks.values())
    runs_df = (
        union_by_name(
            df.select(
                "zone_id",
                hour_start("ts").alias("ts"),
                lit(bitmasks[name]).alias("source"),
            )
            for name, df in tables.items()
        )
        .groupBy("zone_id", "ts")
        .agg(bit_or("source").alias("sources"))
        .withColumn(
            "stretch", consecutive_run_id(epoch_hour("ts"), ["zone_id", "sources"])
        )
        .groupBy("zone_id", "sources", "stretch")
        .agg(
            count("*").alias("hours"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )

    def hours_if(condition: Column) -> Column:
        return when(condition, col("hours")).otherwise(0)

    return runs_df.groupBy("zone_id").agg(
        *[
            F.sum(hours_if(col("sources").bitwiseAND(bit) > 0)).alias(f"{name}_hours")
            for name, bit in bitmasks.items()
        ],
        F.sum(hours_if(in_all_sources)).alias("shared_hours"),
        F.min(when(in_all_sources, col("first_ts"))).alias("first_shared"),
        F.max(when(in_all_sources, col("last_ts"))).alias("last_shared"),
        F.max(hours_if(in_all_sources)).alias("longest_shared_run"),
    )


def wind_agreement(
    wind_df: DataFrame, sources: Sequence[str] = WIND_SOURCES
) -> DataFrame:
    """Compute means, MAE and correlation for each pair of wind sources over the hours where both have data."""

    def build_pair(source_a: str, source_b: str) -> Column:
        labels = lit(source_a).alias("source_a"), lit(source_b).alias("source_b")
        return struct(*labels, col(source_a).alias("a"), col(source_b).alias("b"))

    a, b = col("a"), col("b")
    return (
        wind_df.groupBy("zone_id", hour_start("ts").alias("ts"))
        .agg(*[avg(f"wind_{source}_kmh").alias(source) for source in sources])
        .select(
            "zone_id",
            inline(array(*[build_pair(*pair) for pair in combinations(sources, 2)])),
        )
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy("zone_id", "source_a", "source_b")
        .agg(
            count("*").alias("hours"),
            avg(a).alias("mean_a_kmh"),
            avg(b).alias("mean_b_kmh"),
            mean_absolute_error(a, b).alias("mae_kmh"),
            correlation(a, b).alias("correlation"),
        )
    )
