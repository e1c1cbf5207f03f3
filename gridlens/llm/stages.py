"""Run a pipeline of corpus stages with checkpoints, so that an interrupted run can resume.

Each stage attempt writes to a new folder and is committed by appending a row to the `progress` table. Nothing
is overwritten, and partial output from an interrupted attempt is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from gridlens.llm.corpus import read_table
from gridlens.llm.tables import persist_to_path
from gridlens.sources.landing import read_if_exists

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS_SCHEMA = (
    "stage string, source string, path string, n_rows long, finished_at timestamp"
)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Apply the named `stages` in order to the documents in `corpus_dir` and return the final output.

    Outputs are stored under `checkpoint_dir`. A stage already completed there with the same name and input path
    is skipped, so use a new directory whenever the corpus or a stage's code changes.
    """
    checkpoints = {
        (row.stage, row.source): row.path
        for row in read_progress(spark, checkpoint_dir).collect()
    }
    docs = read_table(spark, corpus_dir, "documents")
    source = corpus_dir.rstrip("/")
    for name, stage in stages:
        if path := checkpoints.get((name, source)):
            docs = spark.read.parquet(path)
        else:
            path = f"{checkpoint_dir}/{name}-{uuid.uuid4().hex[:12]}"
            docs = persist_to_path(stage(spark, docs, corpus_dir), path)
            metadata = {"stage": lit(name), "source": lit(source), "path": lit(path)}
            entry = docs.agg(
                count("*").alias("n_rows"), current_timestamp().alias("finished_at")
            )
            entry.withColumns(metadata).write.parquet(
                f"{checkpoint_dir}/progress", mode="append"
            )
        source = path
    return docs


def read_progress(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return each completed `stage` with its `source`, output `path` and row count, ordered by completion time."""
    entries = read_if_exists(
        lambda: spark.read.schema(_PROGRESS_SCHEMA).parquet(
            f"{checkpoint_dir}/progress"
        )
    )
    return (
        spark.createDataFrame([], _PROGRESS_SCHEMA)
        if entries is None
        else entries.orderBy("finished_at")
    )
