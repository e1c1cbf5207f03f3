"""Entry points that run each operator on a corpus folder, returning digests instead of full text and token ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from gridlens.llm.corpus import read_table, with_trusted_flag
from gridlens.llm.decontamination import find_leaks
from gridlens.llm.frames import read_token_frames, write_token_frames
from gridlens.llm.licences import fit_licence_model, scan_licences
from gridlens.llm.minhash import MinHash
from gridlens.llm.near_copies import group_near_copies
from gridlens.llm.packing import tokenize_and_chunk, pack_chunks
from gridlens.llm.perspectives import render_perspectives
from gridlens.llm.quality import fit_log_ratios, score_quality
from gridlens.llm.repeats import remove_duplicate_substrings
from gridlens.llm.secrets import BASE_KINDS, scan_secrets
from gridlens.llm.toxicity import fit_toxicity, score_toxicity
from gridlens.session import scratch_folder


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_perspectives(read_table(spark, folder, "conversations"))


def token_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as seekable frames, then read them back and return one row per document."""
    output_path = scratch_folder(spark, "token-frames")
    write_token_frames(_read_documents(spark, folder), output_path)
    return read_token_frames(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def likelihood_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's base measures and its likelihood ratio between trusted documents and the full corpus."""
    docs = _read_documents(spark, folder)
    log_ratios = fit_log_ratios(
        with_trusted_flag(docs, read_table(spark, folder, "labels")), col("trusted")
    )
    return score_quality(docs, log_ratios).drop("text")


def min_slack_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    return pack_chunks(
        chunks_with_checksums(_read_documents(spark, folder)).drop("ids")
    )


def deobfuscated_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_terms",
    )


def entropy_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per known pattern and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals for duplicate 400-byte substrings, with and without keeping the first occurrence.

    Repeated passages of over 50 words are also counted, since those under 400 bytes are not removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_duplicate_substrings(
        _read_documents(spark, folder), keep_first=False, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("later_copies").alias("n_removed_keeping_first"),
        (size("removed") > 0).alias("has_repeats"),
        sum_span_lengths("passages").alias("n_repeated_passage_words"),
        (size("passages") > 0).alias("has_repeated_passage"),
    )


def minhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85 percent similarity threshold over 3-word shingles."""
    clusters = group_near_copies(
        _read_documents(spark, folder), MinHash(shingle_words=3, min_percent=85)
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def licence_families(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence families mentioned in each document, along with the matching paragraphs."""
    docs = _read_documents(spark, folder)
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id", "licence", "licences", "notices"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their word-level edit distances."""
    leaks = find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_items"), "leaks"
    )


def chunks_with_checksums(docs: DataFrame) -> DataFrame:
    """Split `docs` into chunks for 2048-token sequences and add a checksum of each chunk's token ids."""
    return tokenize_and_chunk(docs).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
