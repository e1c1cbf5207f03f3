"""Exact medians for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    least,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from gridlens.operators.columns import evaluate_once
from gridlens.operators.layout import broadcast_if_small
from gridlens.session import materialize

# The largest group that one task may hold in memory.
MAX_IN_TASK_ROWS = 250_000


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_in_task_rows: int = MAX_IN_TASK_ROWS,
) -> DataFrame:
    """Add each group's exact `median` and `mad` (median absolute deviation).

    Keys and values must not be null. Groups are counted first: small ones are sorted in memory, while those
    above `max_in_task_rows` use `large_group_medians`, which never shuffles a whole group to one task.
    """
    keys = list(keys)
    large_groups = df.groupBy(*keys).count().filter(col("count") > max_in_task_rows)
    num_large, max_group_rows = large_groups.agg(count("*"), F.max("count")).first()
    if not num_large:
        return _small_group_median_and_mad(df, keys, value_col)

    counted_df = materialize(
        df.join(broadcast_if_small(large_groups, num_large), keys, "left"),
        "sized-groups",
    )
    small_df = counted_df.filter(col("count").isNull()).drop("count")
    large_df = counted_df.filter(col("count").isNotNull()).drop("count")
    for name, expr in (
        ("median", col(value_col)),
        ("mad", F.abs(col(value_col) - col("median"))),
    ):
        medians = large_group_medians(
            large_df.select(*keys, expr.alias("value")), keys, num_large, max_group_rows
        )
        medians = materialize(medians.withColumnRenamed("value", name), name)
        large_df = large_df.join(broadcast_if_small(medians, num_large), keys)
    return _small_group_median_and_mad(small_df, keys, value_col).unionByName(large_df)


def large_group_medians(
    df: DataFrame, keys: list[str], num_groups: int, max_group_rows: int
) -> DataFrame:
    """Compute the exact median `value` per group in two passes, both with map-side aggregation.

    The first pass bounds each median using a quantile sketch with a guaranteed rank error. The second
    clamps values to those bounds, counts the rows per value and finds the middle ranks from the cumulative
    counts. The sketch size and the number of rows within the bounds are both on the order of
    `sqrt(max_group_rows)`.
    """
    accuracy = max(10, math.isqrt(max_group_rows))
    margin = 2 / accuracy
    bounds = df.groupBy(*keys).agg(
        percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = least(greatest("value", col("bracket")[0]), col("bracket")[1])
    counts = (
        df.join(broadcast_if_small(bounds, num_groups), keys)
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )

    window = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "size": F.sum("count").over(window),
            "through": F.sum("count").over(window.orderBy("value")),
        }
    )
    lower = F.min(when(2 * col("through") >= col("size"), col("value")))
    upper = F.min(when(2 * col("through") > col("size"), col("value")))
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias("value"))


def _small_group_median_and_mad(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Add `median` and `mad` by sorting each group as an array. The caller ensures that groups fit in memory."""

    def compute_median(sorted_col: str) -> Column:
        size = F.size(sorted_col)
        return (
            get(sorted_col, shiftright(size - 1, 1)) / 2
            + get(sorted_col, shiftright(size, 1)) / 2
        )

    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(collect_list(struct(*non_key_cols)).alias("members"))
        .withColumn("values", sort_array(col("members")[value_col]))
        .withColumn("median", evaluate_once(compute_median("values")))
        .withColumn(
            "distances",
            sort_array(transform("values", lambda x: F.abs(x - col("median")))),
        )
        .withColumn("mad", evaluate_once(compute_median("distances")))
        .select(*keys, inline("members"), "median", "mad")
    )
