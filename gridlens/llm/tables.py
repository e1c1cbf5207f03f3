"""Persist intermediate tables to shared storage, and number rows without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, monotonically_increasing_id

from gridlens.session import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 << 20


def persist_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch folder and read it back, so that downstream steps survive executor loss."""
    return persist_to_path(df, scratch_folder(df.sparkSession, label))


def persist_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and read it back.

    Upstream shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    Row groups are small because a reader holds one in memory and these tables contain full document texts.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def persist_with_row_ids(df: DataFrame, id_col: str, label: str) -> DataFrame:
    """Persist `df` with a unique row id in `id_col`, which distinguishes duplicate rows and is stable once written."""
    return persist_to_scratch(
        df.withColumn(id_col, monotonically_increasing_id()), label
    )


def exclusive_prefix_sums(
    df: DataFrame, key_col: str, value_col: str, span: int = 4096
) -> DataFrame:
    """For each distinct integer in `key_col`, return the sum of `value_col` over all smaller keys as `before`.

    Keys are pre-aggregated into ranges of width `span`, so the unpartitioned window processes one row per range.
    """
    key_totals = (
        df.groupBy(key_col)
        .agg(F.sum(value_col).alias("own"))
        .withColumn("span", floor(col(key_col) / span))
    )
    span_totals = key_totals.groupBy("span").agg(F.sum("own").alias("own"))
    span_offsets = span_totals.select(
        "span",
        (F.sum("own").over(Window.orderBy("span")) - col("own")).alias("earlier"),
    )
    local_offset = F.sum("own").over(Window.partitionBy("span").orderBy(key_col)) - col(
        "own"
    )
    return key_totals.join(span_offsets, "span").select(
        key_col, (col("earlier") + local_offset).alias("before")
    )
