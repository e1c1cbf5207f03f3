"""Top-N and latest-record selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with their 1-based rank in the `place` column.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles at most
    `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version_cols` in each group, comparing them from left to right."""
    return top_n_per_group(df, keys, [desc(name) for name in version_cols], 1).drop(
        "place"
    )
