"""Trailing sums whose cost is independent of the window size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit, pmod, when


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    window_size: int,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add per-key sums of `sum_exprs` over the `order_col` range `(current - window_size, current]`.

    Spark recomputes a sliding frame for every row, and subtracting cumulative sums would let one extreme
    value corrupt all later results. Instead, rows are split into blocks of `window_size`, so each window is
    a prefix of its own block plus a suffix of the previous one (van Herk, 1992). Both are running sums.
    """
    block_window = Window.partitionBy(*keys, "_block")
    prefix = block_window.orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    suffix = block_window.orderBy(desc("_place"), "_carried").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_carryover = col("_carried") == 1
    totals = {
        name: F.sum(when(~is_carryover, expr)).over(prefix)
        + F.sum(when(is_carryover, expr).otherwise(0)).over(suffix)
        for name, expr in sum_exprs.items()
    }
    return (
        df.withColumn("_carried", explode(lit([0, 1])))
        .withColumns(
            {
                "_block": floor(col(order_col) / window_size) + col("_carried"),
                "_place": pmod(order_col, lit(window_size)),
            }
        )
        .withColumns(totals)
        .filter(~is_carryover)
        .drop("_carried", "_block", "_place")
    )
