"""Tables that are updated incrementally by overwriting only the partitions (tiles) affected by new rows.

A tile is a (day, zone bucket) partition. Ranges of consecutive zone ids are assigned round-robin to a fixed number
of buckets, so adding zones increases tile size rather than tile count. A large tile is processed in parallel,
whereas each additional tile adds a directory move and a catalog update to every commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct, unix_date

from gridlens.functions.times import utc_day
from gridlens.operators.layout import fine_splits
from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.sinks.warehouse import Partition, Warehouse, in_partitions

ZONES_PER_BUCKET = "spark.gridlens.zonesPerBucket"
ZONE_BUCKETS = "spark.gridlens.zoneBuckets"
TILE_COLUMNS = ("tile_day", "zone_bucket")

_APPLIED_BATCHES = "gridlens.batches"
_BATCH_SOURCE = "gridlens.source"
_BUCKET_WIDTH = "gridlens.zones_per_bucket"
_BUCKET_COUNT_PROPERTY = "gridlens.zone_buckets"


class Tile(NamedTuple):
    """A partition key. `day` is days since the epoch, as a reset clock can report a year outside Python's range."""

    day: int
    bucket: int


class Batch(NamedTuple):
    """Identifies a batch to apply exactly once. Numbers are unique only within a `source`, such as one stream."""

    number: int
    source: str = ""


def zone_bucket(spark: SparkSession) -> Column:
    """Return the bucket for `zone_id`. If `ZONE_BUCKETS` is 0, each range of zone ids gets its own bucket."""
    zone_range = expr(f"coalesce(zone_id DIV {_zones_per_bucket(spark)}, 0)")
    num_buckets = _zone_buckets(spark)
    return pmod(zone_range, lit(num_buckets)) if num_buckets else zone_range


def bucket_layout(warehouse: Warehouse, name: str) -> dict[str, str]:
    """Return the bucket width and count as table properties. Raise if the table was written with other values."""
    width = str(_zones_per_bucket(warehouse.spark))
    count = str(_zone_buckets(warehouse.spark))
    properties = warehouse.properties(name)
    if (stored := properties.get(_BUCKET_WIDTH, width)) != width:
        raise ValueError(
            f"{name} has {stored} zones per bucket, but {ZONES_PER_BUCKET} is {width}"
        )
    if (
        _BUCKET_WIDTH in properties
        and (stored := properties.get(_BUCKET_COUNT_PROPERTY, "0")) != count
    ):
        raise ValueError(
            f"{name} needs {ZONE_BUCKETS} set to {stored}, but it is {count}"
        )
    return {_BUCKET_WIDTH: width, _BUCKET_COUNT_PROPERTY: count}


def shift_tiles(tiles: Iterable[Tile], days: int) -> set[Tile]:
    return {Tile(day + days, bucket) for day, bucket in tiles}


@dataclass(frozen=True)
class TiledTable:
    """A table partitioned by the day of `time_column` (a timestamp or date) and the bucket of `zone_id`.

    Only tile keys, which the catalog already tracks, are collected to the driver.
    """

    warehouse: Warehouse
    name: str
    time_column: str = "ts"

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def stored_tiles(self) -> set[Tile]:
        return {
            Tile(*map(int, values)) for values in self.warehouse.partitions(self.name)
        }

    def applied_batches(self) -> set[int]:
        return _parse_ranges(
            self.warehouse.properties(self.name).get(_APPLIED_BATCHES, "")
        )

    def read(self, tiles: Iterable[Tile] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given tiles."""
        df = self.warehouse.read(self.name)
        return (df if tiles is None else df.filter(_in_tiles(tiles))).drop(
            *TILE_COLUMNS
        )

    def within(self, df: DataFrame, tiles: Iterable[Tile]) -> DataFrame:
        """Filter `df` to the rows that belong to the given tiles."""
        return self._tiled(df).filter(_in_tiles(tiles)).drop(*TILE_COLUMNS)

    def tiles_of(self, df: DataFrame) -> set[Tile]:
        """Return the distinct tiles in `df`. This triggers a full scan."""
        return {
            Tile(*values)
            for values in self._tiled(df).select(*TILE_COLUMNS).distinct().collect()
        }

    def stage(self, changes_df: DataFrame) -> tuple[DataFrame, set[Tile]]:
        """Materialize `changes_df` and collect the affected tiles in the same pass."""
        observation = Observation()
        observed_df = self._tiled(changes_df).observe(
            observation, collect_set(struct(*TILE_COLUMNS)).alias("tiles")
        )
        with fine_splits(changes_df.sparkSession):
            staged_df = self.warehouse.stage(self.name, observed_df.drop(*TILE_COLUMNS))
        return staged_df, {Tile(*values) for values in observation.get["tiles"]}

    def rewrite(
        self, df: DataFrame, tiles: Iterable[Tile], batch: Batch | None = None
    ) -> Outcome:
        """Overwrite `tiles` with `df`, clearing any that receive no rows."""
        properties = bucket_layout(self.warehouse, self.name)
        if batch:
            batch_ranges = _format_ranges(self.applied_batches() | {batch.number})
            properties |= {_APPLIED_BATCHES: batch_ranges, _BATCH_SOURCE: batch.source}
        return self.warehouse.replace_partitions(
            self.name,
            self._gathered(df),
            TILE_COLUMNS,
            also_clear=_as_partitions(tiles),
            properties=properties,
        )

    def begin(self, batch: Batch | None) -> bool:
        """Complete any pending commit and return whether `batch` still needs to be applied.

        Batches from a different source are rejected, since their numbers could collide with applied ones.
        """
        self.warehouse.finish_commit(self.name)
        if (
            batch
            and self.warehouse.properties(self.name).get(_BATCH_SOURCE, batch.source)
            != batch.source
        ):
            raise RuntimeError(
                f"{self.name} holds batches that did not come from this stream or caller"
            )
        if batch and batch.number in self.applied_batches():
            log_outcome(
                self.name,
                Action.SKIPPED,
                detail=f"batch {batch.number} is already applied",
            )
            return False
        return True

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        tiles: set[Tile] | None = None,
    ) -> set[Tile]:
        """Overwrite the affected tiles with `merge_fn` applied to their old and new rows, and return those tiles.

        `batch` is recorded atomically with the data commit, so it is never applied twice.
        Pass `tiles` if the changes are already staged or can affect rows outside their own tile.
        """
        should_apply = self.begin(batch)

        def merge_with_existing(
            new_df: DataFrame, target_tiles: set[Tile]
        ) -> DataFrame:
            return merge_fn(
                self.read(target_tiles).select(new_df.columns).union(new_df)
                if self.exists()
                else new_df
            )

        if tiles is None:
            df, tiles = self.stage(merge_fn(changes_df))
            # Most of a batch lands in tiles with no existing rows and needs no further merging.
            if existing_tiles := tiles & self.stored_tiles():
                merged_df = merge_with_existing(
                    self.within(df, existing_tiles).select(changes_df.columns),
                    existing_tiles,
                )
                df = merged_df.unionByName(self.within(df, tiles - existing_tiles))
        else:
            df = merge_with_existing(changes_df, tiles)
        if should_apply:
            self.rewrite(df, tiles, batch)
        return tiles

    def append_new(self, df: DataFrame, tiles: set[Tile] | None = None) -> Outcome:
        """Append the distinct rows that are not already in the table, making the append idempotent.

        All columns must be non-null. Pass `tiles` if `df` is already staged.
        """
        if tiles is None:
            df, tiles = self.stage(df)
        flagged_df = df.withColumn("_stored", lit(False))
        layout = bucket_layout(self.warehouse, self.name)
        if self.exists():
            # Spark registers a new partition only after writing it, so a failure in between would hide its rows.
            self.warehouse.declare_partitions(
                self.name, TILE_COLUMNS, _as_partitions(tiles)
            )
            flagged_df = flagged_df.union(
                self.read(tiles).select(*df.columns, lit(True))
            )
        # Deduplicate within the batch and against existing rows in a single shuffle.
        deduplicated_df = flagged_df.groupBy(df.columns).agg(
            F.max("_stored").alias("_stored")
        )
        new_df = deduplicated_df.filter(~col("_stored")).drop("_stored")
        return self.warehouse.append(
            self.name, self._gathered(new_df), TILE_COLUMNS, layout
        )

    def _tiled(self, df: DataFrame) -> DataFrame:
        is_date = dict(df.dtypes)[self.time_column] == "date"
        day = unix_date(self.time_column if is_date else utc_day(self.time_column))
        return df.withColumns(
            dict(zip(TILE_COLUMNS, (day, zone_bucket(self.warehouse.spark))))
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance to one task, and so one file, per tile. Spark splits oversized tiles."""
        return self._tiled(df).hint("rebalance", *TILE_COLUMNS)


def _zones_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(ZONES_PER_BUCKET, "32"))


def _zone_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(ZONE_BUCKETS, "4"))


def _as_partitions(tiles: Iterable[Tile]) -> list[Partition]:
    return [tuple(map(str, tile)) for tile in tiles]


def _in_tiles(tiles: Iterable[Tile]) -> Column:
    return in_partitions(TILE_COLUMNS, _as_partitions(tiles))


def _format_ranges(numbers: set[int]) -> str:
    """Encode {1, 2, 3, 7} as `1:3,7:7` to keep the batch history of a long-running stream compact."""
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number for number in numbers if number + 1 not in numbers)
    return ",".join(f"{start}:{end}" for start, end in zip(starts, ends))


def _parse_ranges(text: str) -> set[int]:
    bounds = [
        map(int, range_text.split(":")) for range_text in text.split(",") if range_text
    ]
    return {number for start, end in bounds for number in range(start, end + 1)}
