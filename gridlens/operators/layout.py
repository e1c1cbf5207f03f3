"""Size-aware partitioning, salting and join hints."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

BROADCAST_ROW_LIMIT = 200_000
ROWS_PER_TASK = "spark.gridlens.rowsPerTask"
MIN_SPLITS = "spark.sql.files.minPartitionNum"
SALT_COLUMN = "lane"

# Use several salt values per task to smooth out uneven hash partitioning.
_SALTS_PER_TASK = 3
_SPLITS_PER_CORE = 8


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a small table, otherwise a sort-merge join. Assumes a few fixed-width columns."""
    return broadcast(df) if row_count <= BROADCAST_ROW_LIMIT else df.hint("merge")


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys` so that each task handles about `ROWS_PER_TASK` of the expected `row_count` rows.

    Spark sizes tasks by compressed input bytes, a poor estimate of memory use when the input is exploded
    into many rows or sorted several times.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(row_count / _rows_per_task(df))), *keys)


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], salt_by: str, weight: Column
) -> DataFrame:
    """Like `repartition_by_row_count`, but split oversized groups by a new `SALT_COLUMN` hashed from `salt_by`.

    `weight` is the number of rows each input row will expand to. Summing it takes an extra pass.
    """
    group_weights = df.groupBy(*keys).agg(F.sum(weight).alias("weight"))
    total_rows, max_group_rows = (
        stat or 1
        for stat in group_weights.agg(F.sum("weight"), F.max("weight")).first()
    )
    num_salts = math.ceil(_SALTS_PER_TASK * max_group_rows / _rows_per_task(df))
    return repartition_by_row_count(
        df.withColumn(SALT_COLUMN, pmod(xxhash64(salt_by), lit(num_salts))),
        [*keys, SALT_COLUMN],
        total_rows,
    )


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if its input splits would occupy at most half of them.

    Text compresses well, so even a small split can be expensive to parse. Large scans already have
    enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if df.rdd.getNumPartitions() * 2 <= cores
        else df
    )


@contextmanager
def fine_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily request several input splits per core, unless the session already sets `MIN_SPLITS`.

    Spark targets one split per core before applying filters. When files are in arrival order, a time range
    matches only a few of those splits and leaves the other cores idle.
    """
    if spark.conf.get(MIN_SPLITS, None):
        yield
        return
    spark.conf.set(MIN_SPLITS, _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(MIN_SPLITS)


def _rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK, "500000"))
