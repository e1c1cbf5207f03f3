"""Replay historical data through a streaming job for backtesting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gridlens.operators.columns import union_by_name
from gridlens.operators.layout import fine_splits
from gridlens.session import run_concurrently, scratch_folder
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import Landing
from gridlens.streaming.running import Streams

ARRIVAL_COLUMNS = {
    "grid_load": "received_at",
    "production_raw": "received_at",
    "municipal_files": "fetched_at",
}

# Cap file size for read parallelism: millions of narrow rows would fit in one row group, read by a single task.
_ROWS_PER_FILE = 500_000


def replay(
    source: Landing,
    tables: Sequence[str],
    warehouse: Warehouse,
    job: Callable[[Streams], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay `tables` through `job` in arrival order, restarting it for each of `batches` time intervals.

    Rows are copied to a scratch landing zone one interval at a time. To backfill from files in place, in any
    order, start the job directly on the source with `files_per_batch` set.
    """
    target = Landing(source.spark, scratch_folder(source.spark, "replay"))
    for _ in _land_in_spans(source, target, tables, batches):
        job(Streams(target, warehouse)).awaitTermination()


def _land_in_spans(
    source: Landing, target: Landing, tables: Sequence[str], num_spans: int
) -> Iterator[None]:
    """Copy the next arrival-time interval from `source` to `target` on each iteration."""

    def arrival_col(table: str) -> Column:
        return col(ARRIVAL_COLUMNS[table])

    arrivals_df = union_by_name(
        source.read(table).select(unix_micros(arrival_col(table)).alias("at"))
        for table in tables
    )
    first, last = (
        micros or 0 for micros in arrivals_df.agg(F.min("at"), F.max("at")).first()
    )
    bounds = [
        timestamp_micros(lit(first + (last + 1 - first) * step // num_spans))
        for step in range(num_spans + 1)
    ]

    def copy_span(table: str, start: Column, end: Column) -> None:
        span_df = source.read(table).filter(
            (arrival_col(table) >= start) & (arrival_col(table) < end)
        )
        span_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            target.path(table), mode="append"
        )

    for start, end in zip(bounds, bounds[1:]):
        with fine_splits(target.spark):
            run_concurrently(
                target.spark,
                [partial(copy_span, table, start, end) for table in tables],
            )
        yield
