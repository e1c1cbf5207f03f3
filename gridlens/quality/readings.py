"""Quality checks on the raw load feed: quarantine, gaps, outliers, stuck values, forecast error and volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from gridlens.functions.numbers import finite
from gridlens.functions.times import (
    add_hours,
    epoch_hour,
    hour_of_day,
    is_weekend,
    month_start,
    utc_day,
)
from gridlens.ingest.load import current_readings, parse_readings
from gridlens.operators.medians import MAX_IN_TASK_ROWS, with_median_and_mad
from gridlens.operators.repeats import flag_duplicates
from gridlens.operators.runs import find_equal_value_runs
from gridlens.outcomes import Outcome
from gridlens.sinks.warehouse import Warehouse

LOAD_VERDICTS = "load_verdicts"
ACCEPTED_LOAD = "accepted_load"
QUARANTINED_LOAD = "quarantined_load"

FORECAST_COLUMNS = ("dayaheadforecast", "mostrecentforecast")
DURATION_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def validate_readings(raw_df: DataFrame) -> DataFrame:
    """Add a `verdict` column to the raw rows, naming the first failed check or "accepted" if all pass."""
    validation_status = (
        when(col("ts").isNull(), "unreadable_time")
        .when(col("load_mw").isNull(), "missing_load")
        .when(col("load_mw") < 0, "negative_load")
        .when(col("repeat"), "repeat")
        .otherwise("accepted")
    )
    flagged_df = flag_duplicates(
        parse_readings(raw_df), ["zone_id", "ts", "load_mw", "received_at"]
    )
    return flagged_df.select(*raw_df.columns, validation_status.alias("verdict"))


def quarantine_readings(warehouse: Warehouse, raw_df: DataFrame) -> Outcome:
    """Write all rows in one pass, partitioned by `verdict`, and create views for accepted and quarantined rows."""
    outcome = warehouse.replace_partitions(
        LOAD_VERDICTS,
        validate_readings(raw_df),
        ["verdict"],
        also_clear=warehouse.partitions(LOAD_VERDICTS),
    )
    table_name = warehouse.qualified(LOAD_VERDICTS)
    warehouse.create_view(
        ACCEPTED_LOAD,
        f"SELECT * EXCEPT (verdict) FROM {table_name} WHERE verdict = 'accepted'",
    )
    warehouse.create_view(
        QUARANTINED_LOAD, f"SELECT * FROM {table_name} WHERE verdict <> 'accepted'"
    )
    return outcome


def count_verdicts(validated_df: DataFrame) -> DataFrame:
    grouped = validated_df.groupBy(
        "zone_id", utc_day("received_at").alias("received_day"), "verdict"
    )
    return grouped.agg(count("*").alias("row_count"))


def find_gaps(hourly_load_df: DataFrame) -> DataFrame:
    """Find ranges of missing hours between consecutive hourly load records in each zone."""
    return (
        _with_next_hour(hourly_load_df)
        .filter(col("missing_hours") > 0)
        .select(
            "zone_id",
            add_hours("ts", 1).alias("gap_start"),
            col("next_ts").alias("gap_end"),
            "missing_hours",
        )
    )


def fill_gaps(hourly_load_df: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate hourly load gaps of up to `max_hours`. Longer gaps cannot be interpolated reliably."""
    missing_hours = col("missing_hours")
    step = col("step")
    load = col("load_mw")
    steps = sequence(
        lit(0), when(missing_hours <= max_hours, missing_hours.cast("int")).otherwise(0)
    )
    interpolated_load = load + (col("next_load_mw") - load) * step / (missing_hours + 1)
    return (
        _with_next_hour(hourly_load_df)
        .withColumn("step", explode(steps))
        .select(
            "zone_id",
            add_hours("ts", step).alias("ts"),
            when(step > 0, interpolated_load).otherwise(load).alias("load_mw"),
            (step > 0).alias("filled"),
        )
    )


def detect_anomalies(
    readings_df: DataFrame, threshold: float = 6.0, in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Find readings more than `threshold` MADs from the median for their zone, hour and weekend flag."""
    keyed_df = readings_df.select(
        "zone_id",
        "ts",
        "load_mw",
        hour_of_day("ts").alias("hour_utc"),
        is_weekend(utc_day("ts")).alias("weekend"),
    )
    residual = col("load_mw") - col("median")
    mad = col("mad")
    return (
        with_median_and_mad(
            keyed_df, ["zone_id", "hour_utc", "weekend"], "load_mw", in_task_rows
        )
        .filter((mad > 0) & (F.abs(residual) > threshold * mad))
        .select(
            "zone_id",
            "ts",
            "load_mw",
            col("median").alias("median_mw"),
            mad.alias("mad_mw"),
            try_divide(residual, mad).alias("deviation"),
        )
    )


def find_stuck_runs(readings_df: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of consecutive identical load values in each zone, after applying corrections."""
    runs_df = find_equal_value_runs(
        current_readings(readings_df), ["zone_id"], "load_mw", min_readings
    )
    return runs_df.select(
        "zone_id", "start_ts", "end_ts", col("length").alias("readings"), "load_mw"
    )


def forecast_accuracy(
    readings_df: DataFrame, forecast_columns: Sequence[str] = FORECAST_COLUMNS
) -> DataFrame:
    """Compute bias, MAE, RMSE and MAPE for the grid operator's load forecasts, per zone and month."""
    metrics = []
    for name in forecast_columns:
        error = finite(name) - col("load_mw")
        metrics.append(
            struct(
                lit(name).alias("forecast"),
                count(error).alias("pairs"),
                avg(error).alias("bias_mw"),
                avg(F.abs(error)).alias("mae_mw"),
                sqrt(avg(error * error)).alias("rmse_mw"),
                avg(F.abs(try_divide(error, "load_mw"))).alias("mape"),
            )
        )
    return (
        readings_df.groupBy("zone_id", month_start("ts").alias("month_start"))
        .agg(array(*metrics).alias("scores"))
        .select("zone_id", "month_start", inline("scores"))
        .filter(col("pairs") > 0)
    )


def duration_curve(
    readings_df: DataFrame,
    percentiles: Sequence[int] = DURATION_PERCENTILES,
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate load percentiles per zone and overall (null `zone_id`). Each result is an observed value.

    Builds one KLL sketch per zone and merges them for the overall curve. At the default sketch size,
    the normalized rank error is below 0.04% with 99% confidence.
    """
    sketches_df = readings_df.groupBy("zone_id").agg(
        count("*").alias("readings"),
        kll_sketch_agg_double("load_mw", sketch_size).alias("sketch"),
    )
    ranks = lit([percent / 100 for percent in percentiles])
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", sketch_size), ranks
    )
    return (
        sketches_df.rollup("zone_id")
        .agg(F.sum("readings").alias("readings"), quantiles.alias("load_mw"))
        .withColumn("percentile", lit(list(percentiles)))
        .select("zone_id", "readings", inline(arrays_zip("percentile", "load_mw")))
        .select("zone_id", "percentile", "readings", "load_mw")
    )


def estimate_distinct_arrivals(
    readings_df: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct reading counts by arrival day (0.8% standard error at 14 bits).

    A theta sketch trimmed to its nominal size retains only the smallest hashes, so estimates are unaffected
    by duplicates or row order. Each task emits one sketch per day, and the cumulative count merges the
    daily sketches over just one row per calendar day.
    """
    daily_df = readings_df.groupBy(utc_day("received_at").alias("received_day")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("zone_id", "ts"), precision_bits).alias("sketch"),
    )
    cumulative_sketch = theta_union_agg("sketch", precision_bits).over(
        Window.orderBy("received_day")
    )
    return daily_df.select(
        "received_day",
        "row_count",
        theta_sketch_estimate(theta_union("sketch", "sketch", precision_bits)).alias(
            "distinct_readings"
        ),
        theta_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def _with_next_hour(hourly_load_df: DataFrame) -> DataFrame:
    zone_window = Window.partitionBy("zone_id").orderBy("ts")
    return hourly_load_df.withColumns(
        {
            "next_ts": lead("ts").over(zone_window),
            "next_load_mw": lead("load_mw").over(zone_window),
        }
    ).withColumn("missing_hours", epoch_hour("next_ts") - epoch_hour("ts") - 1)
