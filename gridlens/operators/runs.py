"""Gaps-and-islands operators: consecutive numbers, runs of equal values and overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    unix_micros,
    when,
)

from gridlens.functions.times import utc_day


def consecutive_run_id(index: Column, keys: Sequence[str]) -> Column:
    """Return an id for each run of consecutive hour or day indices. `index` must be unique within a group."""
    return index - row_number().over(Window.partitionBy(*keys).orderBy(index))


def find_equal_value_runs(
    df: DataFrame, keys: Sequence[str], value_col: str, min_length: int = 1
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same value. Expects one row per key and `ts`.

    Returns the keys, `start_ts`, `end_ts`, `next_ts` (the start of the next run), `length` and the
    value. No task sorts a whole series: runs are found within each day, and only each day's first and
    last run are considered for merging across days.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("ts")
    neighbours = {
        "before": lag(value_col),
        "after": lead(value_col),
        "next_ts": lead("ts"),
    }
    # Most rows differ from both neighbours, so filtering them out early saves downstream work.
    is_singleton = (
        (col("before") != col(value_col)) & (col("after") != col(value_col))
    ).eqNullSafe(True)
    daily_runs = (
        df.withColumn("day", utc_day("ts"))
        .withColumns(
            {name: neighbour.over(day_window) for name, neighbour in neighbours.items()}
        )
        .filter(~is_singleton | lit(min_length <= 1))
        .withColumn("piece", _run_number(col("before") == col(value_col), day_window))
        .groupBy(*keys, "day", "piece", value_col)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            max_by("next_ts", "ts").alias("next_ts"),
            count("*").alias("length"),
        )
    )
    is_first_of_day = col("piece") == 1
    at_day_boundary = is_first_of_day | col("next_ts").isNull()
    # Boundary runs share a null `inner_day`; interior runs stay partitioned by day and pass through unmerged.
    merge_window = Window.partitionBy(*keys, "inner_day").orderBy("start_ts")
    continues_run = is_first_of_day & (
        lag(value_col).over(merge_window) == col(value_col)
    )
    return (
        daily_runs.filter(at_day_boundary | (col("length") >= min_length))
        .withColumn("inner_day", when(~at_day_boundary, col("day")))
        .withColumns(
            {
                "continues": continues_run,
                "next_ts": coalesce("next_ts", lead("start_ts").over(merge_window)),
            }
        )
        .withColumn("run", _run_number(col("continues"), merge_window))
        .groupBy(*keys, "inner_day", "run", value_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            max_by("next_ts", "end_ts").alias("next_ts"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .select(*keys, "start_ts", "end_ts", "next_ts", "length", value_col)
    )


def merge_spans(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing all other columns."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = unix_micros(start_col) - unix_micros(
        prev_max_end
    ) <= max_gap // timedelta(microseconds=1)
    sum_cols = [name for name in df.columns if name not in (*keys, start_col, end_col)]
    return (
        df.withColumn("continues", continues_run)
        .withColumn("span", _run_number(col("continues"), window))
        .groupBy(*keys, "span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("span")
    )


def _run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number runs from 1. Rows tied in the window ordering get the same number regardless of read order."""
    return F.sum(when(continues_run, 0).otherwise(1)).over(window)
