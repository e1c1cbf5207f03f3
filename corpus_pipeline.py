"""Five-stage pipeline from a raw corpus to packed training sequences: `corpus_pipeline.py CORPUS OUTPUT`.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages but the
last preserve their input columns, regardless of column names.

Null or empty text is dropped by the quality stage; later stages treat it as empty text. The near-duplicate
stage keeps one of each set of duplicate rows, and the other stages process duplicates identically. A null
`doc_id` is passed through and ranks last in tie-breaks. Text is never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gridlens.llm.corpus import read_table, with_trusted_flag
from gridlens.llm.decontamination import find_leaks
from gridlens.llm.near_copies import group_near_copies
from gridlens.llm.packing import pack_chunks, build_sequences
from gridlens.llm.quality import fit_log_ratios, score_quality
from gridlens.llm.queries import chunks_with_checksums
from gridlens.llm.secrets import redact_secrets
from gridlens.llm.stages import read_progress, run_stages
from gridlens.session import build_session, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and score as similar to those labelled as trusted."""
    log_ratios = fit_log_ratios(
        with_trusted_flag(docs, read_table(spark, sf_dir, "labels")), col("trusted")
    )
    return _unpack_other_columns(
        score_quality(_pack_other_columns(docs), log_ratios).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (80 percent overlap of 5-word shingles)."""
    return _unpack_other_columns(
        group_near_copies(_pack_other_columns(docs)).filter("kept"), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_docs = find_leaks(
        _pack_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_other_columns(flagged_docs.filter(~col("contaminated")), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token `ids`, a position in a 2048-token sequence."""
    return pack_chunks(chunks_with_checksums(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared scratch directory."""
    return run_stages(spark, STAGES, sf_dir, scratch_folder(spark, "pipeline"))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write each stage's output and the padded sequences to the output directory, and print their paths."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the results; give it again to resume a stopped run"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    sequences_stage = (
        "sequences",
        lambda _spark, chunks, _corpus: build_sequences(chunks),
    )
    run_stages(spark, [*STAGES, sequences_stage], args.corpus, args.output)
    for row in read_progress(spark, args.output).collect():
        print(f"{row.stage}: {row.n_rows} rows in {row.path}")


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that stage outputs with the same name cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_other_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in original_df.columns
        )
    )


if __name__ == "__main__":
    main()
