"""Skew-tolerant duplicate flagging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when, xxhash64

from gridlens.operators.columns import quoted


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `repeat` flag that is false for exactly one row per key. No rows are dropped.

    Exact duplicates cannot be salted by content, so the input partition id is used as the salt. Rows are
    ranked within each salt first, and only the top row of each is ranked again across salts, so even a key
    with a billion duplicates is never shuffled to a single task. The unflagged row is chosen by content
    hash, independent of partitioning.
    """
    content_hash = xxhash64(*[col(quoted(name)) for name in df.columns])
    is_duplicate = (
        row_number().over(Window.partitionBy(*keys, "_salt").orderBy(content_hash)) > 1
    )
    return (
        df.withColumn("_salt", spark_partition_id())
        .withColumn("repeat", is_duplicate)
        .withColumn("_salt", when(col("repeat"), col("_salt")))
        .withColumn("repeat", col("repeat") | is_duplicate)
        .drop("_salt")
    )
