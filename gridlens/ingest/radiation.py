"""Ingest hourly solar radiation from API responses containing parallel arrays."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_size, arrays_zip, col, count, posexplode, when

from gridlens.functions.numbers import finite
from gridlens.functions.times import parse_instant
from gridlens.operators.columns import evaluate_once
from gridlens.operators.ranking import latest_per_group
from gridlens.outcomes import Action, Outcome, log_outcome, with_detail
from gridlens.periods import ALL_DAYS, DateWindow
from gridlens.sinks.warehouse import Warehouse

RADIATION = "radiation"

# Maps each output column to its source array in the response.
RADIATION_FIELDS = {
    "global_wm2": "shortwave_radiation",
    "direct_wm2": "direct_radiation",
    "diffuse_wm2": "diffuse_radiation",
}


def rejection_reason() -> Column:
    """Return a response's rejection reason, or null if valid. Arrays of unequal length cannot be aligned by hour."""
    timestamp_count = array_size("hourly.time")
    sizes = [array_size(f"hourly.{name}") for name in RADIATION_FIELDS.values()]
    return when(
        reduce(operator.add, sizes, timestamp_count).isNull(), "missing_list"
    ).when(
        reduce(operator.or_, [size != timestamp_count for size in sizes]),
        "unequal_lists",
    )


def find_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that need refetching, with the rejection reason in `fault`."""
    reasons_df = responses.select(
        "response_id", "zone_id", "fetched_at", rejection_reason().alias("fault")
    )
    return reasons_df.filter(col("fault").isNotNull())


def explode_responses(responses: DataFrame, window: DateWindow = ALL_DAYS) -> DataFrame:
    """Explode valid responses into one row per array position, without deduplicating overlapping fetches."""
    array_columns = [
        col(f"hourly.{name}").alias(name)
        for name in ("time", *RADIATION_FIELDS.values())
    ]
    value_columns = [
        finite(f"entry.{name}").alias(output_name)
        for output_name, name in RADIATION_FIELDS.items()
    ]
    return (
        responses.filter(rejection_reason().isNull())
        .select("*", posexplode(arrays_zip(*array_columns)).alias("position", "entry"))
        .withColumn("time_text", col("entry.time"))
        .withColumn("ts", evaluate_once(parse_instant(col("time_text"))))
        .filter(window.holds(col("ts")))
        .select(
            "zone_id", "ts", *value_columns, "fetched_at", "response_id", "position"
        )
    )


def hourly_radiation(responses: DataFrame, window: DateWindow = ALL_DAYS) -> DataFrame:
    """Return the most recently fetched record for each zone and timestamp."""
    version_columns = ["fetched_at", "response_id", "position"]
    return latest_per_group(
        explode_responses(responses, window), ["zone_id", "ts"], version_columns
    ).drop(*version_columns)


def has_hourly_schema(warehouse: Warehouse) -> bool:
    return warehouse.has_columns(RADIATION, ["ts", "global_wm2"])


def load_radiation(
    warehouse: Warehouse,
    responses: DataFrame,
    window: DateWindow = ALL_DAYS,
    force: bool = False,
) -> Outcome:
    """Build the radiation table if it is missing, empty or in the legacy daily schema, or if `force` is set."""
    if not force and has_hourly_schema(warehouse) and warehouse.read(RADIATION).take(1):
        return log_outcome(RADIATION, Action.SKIPPED, detail="already hourly")
    if warehouse.exists(RADIATION) and not responses.filter(
        rejection_reason().isNull()
    ).select("response_id").take(1):
        return log_outcome(RADIATION, Action.KEPT, detail="no response is usable")
    observation = Observation()
    responses = responses.observe(
        observation, count(rejection_reason()).alias("rejected")
    )
    outcome = warehouse.replace(RADIATION, hourly_radiation(responses, window))
    return with_detail(outcome, f"{observation.get['rejected']} responses rejected")
