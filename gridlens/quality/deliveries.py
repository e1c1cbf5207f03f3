"""Quality checks on raw source data: JSON responses, daily municipal files and meter extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from gridlens.functions.text import lines_of
from gridlens.functions.times import parse_instant
from gridlens.ingest import meters, municipal
from gridlens.ingest.grid_feeds import answered
from gridlens.operators.layout import spread
from gridlens.periods import ALL_DAYS, DateWindow
from gridlens.sources import json_payloads
from gridlens.sources.delimited import FILE_VERSION_COLUMNS, delimiter_name


def audit_responses(
    responses_df: DataFrame, window: DateWindow = ALL_DAYS
) -> DataFrame:
    """Report each response's payload shape, record count and number of records within the date window."""
    payloads_df = spread(responses_df, "response_id").withColumn(
        "answered", col("http_status").eqNullSafe(200)
    )
    payloads_df = payloads_df.select(
        "response_id",
        "zone_id",
        "feed",
        "answered",
        when(col("answered"), col("payload")).alias("payload"),
    )
    return (
        json_payloads.payload_shapes(payloads_df)
        .withColumn("instants", transform("times", parse_instant))
        .select(
            "response_id",
            "zone_id",
            "feed",
            when(col("answered"), col("shape")).otherwise("http_error").alias("shape"),
            size("instants").cast("bigint").alias("record_count"),
            size(F.filter("instants", window.holds)).cast("bigint").alias("in_window"),
            array_min("instants").alias("first_ts"),
            array_max("instants").alias("last_ts"),
        )
    )


def profile_feed_columns(responses_df: DataFrame) -> DataFrame:
    """Profile each feed's flattened fields by JSON type, with value and zone counts and first and last seen times."""
    return (
        json_payloads.field_counts(
            answered(responses_df).select("feed", "zone_id", "fetched_at", "payload")
        )
        .groupBy("feed", "column_name", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            count_distinct("zone_id").alias("zones"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def build_file_calendar(
    files_df: DataFrame, window: DateWindow = ALL_DAYS
) -> DataFrame:
    """Report the status (ok, empty, failed or absent) of each feed and day between a zone's first and last file."""
    fetches_df = municipal.get_daily_fetches(files_df, window)
    line_count = (
        greatest(size(lines_of(col("csv_text"))) - 1, lit(0))
        .cast("bigint")
        .alias("data_lines")
    )
    fetch_summary_df = fetches_df.groupBy(*municipal.DAILY_FILE_KEY).agg(
        count("*").alias("fetches"),
        F.max(
            when(col("csv_text").isNotNull(), struct(*FILE_VERSION_COLUMNS, line_count))
        ).alias("current"),
    )
    expected_df = (
        fetches_df.groupBy("zone_id")
        .agg(sequence(F.min("file_day"), F.max("file_day")).alias("days"))
        .select("zone_id", explode("days").alias("file_day"))
        .withColumn("feed", explode(lit(list(municipal.FEEDS))))
    )
    status = (
        when(col("fetches").isNull(), "absent")
        .when(col("current").isNull(), "failed")
        .when(col("current.data_lines") == 0, "empty")
        .otherwise("ok")
    )
    return expected_df.join(
        fetch_summary_df.hint("merge"), list(municipal.DAILY_FILE_KEY), "left"
    ).select(
        *municipal.DAILY_FILE_KEY,
        status.alias("status"),
        coalesce("fetches", lit(0)).alias("fetches"),
        "current.file_id",
        "current.data_lines",
    )


def build_match_report(
    municipal_df: DataFrame,
    lookup: DataFrame,
    excluded: Sequence[str] = municipal.EXCLUDED_NAMES,
) -> DataFrame:
    """Count municipal rows by register lookup outcome: matched name, fallback to code, missing code or excluded."""
    code_counts_df = municipal_df.groupBy("zone_id", "feed", "code").agg(
        count("*").alias("row_count"), count_if(isnull("power_mw")).alias("null_values")
    )
    outcome = (
        when(col("code").isNull(), "no_code")
        .when(~col("is_named"), "fallback")
        .when(col("is_excluded"), "excluded")
        .otherwise("named")
    )
    return (
        municipal.join_register(code_counts_df, lookup, excluded)
        .groupBy("zone_id", "feed", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("code").alias("codes"),
            F.sum("null_values").alias("null_values"),
        )
    )


def audit_meter_files(files_df: DataFrame) -> DataFrame:
    """Report each current meter file's delimiter, duplicate headers, meter and missing columns, and line count."""
    return meters.inspect_files(files_df).select(
        "site_id",
        "file_name",
        delimiter_name(col("delimiter")).alias("delimiter"),
        "has_bom",
        size("header").alias("header_count"),
        (size("header") - size(array_distinct("header"))).alias("repeated_headers"),
        size("meter_headers").alias("meter_columns"),
        array_join("missing_headers", ",").alias("missing_columns"),
        col("line_count").cast("bigint").alias("data_lines"),
        (size("absent_files") == 0).alias("site_complete"),
    )
