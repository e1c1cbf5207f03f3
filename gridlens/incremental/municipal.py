"""Merge newly landed daily files into the municipal table without a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from gridlens.ingest import municipal
from gridlens.ingest.municipal import (
    DAILY_FILE_KEY,
    LOADED_FILES,
    MUNICIPAL_PRODUCTION,
    PARTITIONS,
)
from gridlens.operators.layout import (
    SALT_COLUMN,
    broadcast_if_small,
    repartition_with_salt,
)
from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.periods import ALL_DAYS, DateWindow
from gridlens.sinks.tiles import bucket_layout
from gridlens.sinks.warehouse import (
    Partition,
    Warehouse,
    as_partition,
    in_partitions,
    collect_partitions,
)
from gridlens.sources.delimited import FILE_VERSION_COLUMNS


def merge_daily_files(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    window: DateWindow = ALL_DAYS,
    excluded_names: Sequence[str] = municipal.EXCLUDED_NAMES,
) -> Outcome:
    """Append new days and overwrite refetched ones, even if the new file yields no rows.

    Files no newer than the loaded version are ignored, so they may arrive out of order or more than once.
    Files are marked as loaded only after their rows are written, so a failure in between causes reprocessing.
    """
    for table in PARTITIONS:
        warehouse.finish_commit(table)
    incoming_files = municipal.with_partition_columns(
        municipal.get_daily_fetches(files, window)
    ).filter(isnotnull("csv_text"))
    observation = Observation()
    partition_metrics = [
        collect_partitions(columns).alias(table)
        for table, columns in PARTITIONS.items()
    ]
    fetches = _filter_new_fetches(warehouse, incoming_files).observe(
        observation, *partition_metrics, count("*").alias("files")
    )
    new_files = warehouse.stage("newer_municipal_files", fetches)
    affected_partitions = {
        table: {as_partition(values) for values in observation.get[table]}
        for table in PARTITIONS
    }
    if not observation.get["files"] and warehouse.exists(MUNICIPAL_PRODUCTION):
        return log_outcome(
            MUNICIPAL_PRODUCTION,
            Action.SKIPPED,
            detail="no file is newer than the loaded ones",
        )

    daily_files = municipal.repartition_daily_files(new_files)
    production_df = municipal.with_partition_columns(
        municipal.build_municipal_rows(daily_files, lookup, excluded_names)
    )
    day_keys = broadcast_if_small(
        new_files.select(*DAILY_FILE_KEY), observation.get["files"]
    )
    outcome = _overwrite_days(
        warehouse,
        MUNICIPAL_PRODUCTION,
        production_df,
        day_keys,
        affected_partitions[MUNICIPAL_PRODUCTION],
    )
    _overwrite_days(
        warehouse,
        LOADED_FILES,
        municipal.get_file_versions(daily_files),
        day_keys,
        affected_partitions[LOADED_FILES],
    )
    return outcome


def _filter_new_fetches(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    if not warehouse.exists(LOADED_FILES):
        return fetches
    partition_columns = PARTITIONS[LOADED_FILES]
    partition_filter = in_partitions(
        partition_columns,
        map(
            as_partition, fetches.agg(collect_partitions(partition_columns)).first()[0]
        ),
    )
    loaded_versions = (
        warehouse.read(LOADED_FILES)
        .filter(partition_filter)
        .select(*DAILY_FILE_KEY, struct(*FILE_VERSION_COLUMNS).alias("loaded"))
    )
    is_newer = col("loaded").isNull() | (struct(*FILE_VERSION_COLUMNS) > col("loaded"))
    return (
        fetches.join(loaded_versions.hint("merge"), list(DAILY_FILE_KEY), "left")
        .filter(is_newer)
        .drop("loaded")
    )


def _overwrite_days(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    day_keys: DataFrame,
    affected_partitions: set[Partition],
) -> Outcome:
    """Rewrite `affected_partitions`, replacing the rows that match `day_keys` with `df`."""
    partition_columns = PARTITIONS[table]
    layout = bucket_layout(warehouse, table)
    if existing_partitions := affected_partitions & warehouse.partitions(table):
        unchanged_df = (
            warehouse.read(table)
            .filter(in_partitions(partition_columns, existing_partitions))
            .join(day_keys, list(DAILY_FILE_KEY), "left_anti")
        )
        # Stored rows are highly compressed, so one input split is too large for a task to sort on write.
        df = (
            repartition_with_salt(unchanged_df, partition_columns, "zone_id", lit(1))
            .drop(SALT_COLUMN)
            .unionByName(df)
        )
    return warehouse.replace_partitions(
        table, df, partition_columns, also_clear=affected_partitions, properties=layout
    )
