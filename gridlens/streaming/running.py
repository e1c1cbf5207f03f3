"""Read landing tables as streams and start Structured Streaming queries on them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlens.sinks.tiles import Batch, TiledTable
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import SCHEMAS, Landing


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger configuration for streaming jobs.

    Each streamed landing table must be a directory that receives new Parquet files. Without a trigger
    `interval`, such as `"5 minutes"`, a job processes all available data and then stops.
    """

    landing: Landing
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, table: str) -> DataFrame:
        reader = self.landing.spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.landing.path(table))

    def start(
        self,
        table: str,
        df: DataFrame,
        apply_batch: Callable[[DataFrame, Batch], object],
    ) -> StreamingQuery:
        """Start a query that resumes from its checkpoint and passes each micro-batch of `df` to `apply_batch`.

        `apply_batch` stores its state in `table` and must be idempotent, because Spark replays an unfinished
        batch with the same batch ID after a restart. The query fails if the table and checkpoint do not
        match, since continuing would silently lose rows.
        """
        checkpoint = self.warehouse.folder("checkpoints", table)
        state_table = TiledTable(self.warehouse, table)
        sc = self.warehouse.spark.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > 0 and not state_table.exists():
                raise RuntimeError(
                    f"{checkpoint} has consumed input, but the catalog has no table {table}"
                )
            if max(state_table.applied_batches(), default=batch_id) > batch_id:
                raise RuntimeError(
                    f"{table} holds batches that did not come from {checkpoint}"
                )
            # The query ID is stored in the checkpoint, so it survives restarts but not a checkpoint reset.
            apply_batch(
                batch_df, Batch(batch_id, sc.getLocalProperty("sql.streaming.queryId"))
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
