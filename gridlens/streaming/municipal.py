"""Streaming job for daily municipal files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlens.incremental.municipal import merge_daily_files
from gridlens.ingest.municipal import MUNICIPAL_PRODUCTION
from gridlens.periods import ALL_DAYS, DateWindow
from gridlens.streaming.running import Streams


def keep_municipal_production(
    streams: Streams, lookup: DataFrame, window: DateWindow = ALL_DAYS
) -> StreamingQuery:
    """Reshape and upsert daily files as they arrive. A refetched file replaces its previous version."""
    return streams.start(
        MUNICIPAL_PRODUCTION,
        streams.read("municipal_files"),
        lambda batch_df, _: merge_daily_files(
            streams.warehouse, batch_df, lookup, window
        ),
    )
