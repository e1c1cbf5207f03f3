"""Read the Parquet tables in a corpus folder: `documents`, `labels`, `benchmark` and `conversations`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from gridlens.llm.tables import persist_to_scratch
from gridlens.operators.layout import BROADCAST_ROW_LIMIT

_FILTER_WORDS, _BITS_PER_ID = 1 << 20, 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_trusted_flag(
    docs: DataFrame, labels: DataFrame, max_broadcast_ids: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Return each document's `text` with a `trusted` flag: true if any of its `labels` has `quality` 1, else null.

    Up to `max_broadcast_ids` trusted ids use a broadcast join. Above that, a fixed-size Bloom filter is broadcast
    and only candidate matches are shuffled for the join. Both paths return the same rows. A null id is never trusted.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    trusted_ids = (
        labels.filter(col("quality") == 1).select(col("doc_id").cast("long")).dropna()
    )
    trusted_lookup = trusted_ids.distinct().withColumn("trusted", lit(True))
    if trusted_ids.count() <= max_broadcast_ids:
        return texts.join(broadcast(trusted_lookup), "doc_id", "left")
    candidates_df, unmatched_df = split_by_bloom_filter(texts, trusted_ids)
    return candidates_df.join(
        trusted_lookup.hint("merge"), "doc_id", "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    texts: DataFrame, ids: DataFrame, words: int = _FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split (`doc_id`, `text`) rows into possible matches for `ids` and definite non-matches.

    The broadcast Bloom filter has at most `words` rows of one 64-bit word each. Each id sets a few bits in one word.
    """
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftrightunsigned(id_hash, 6 * _BITS_PER_ID), lit(words)).alias(
        "word"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((xxhash64(doc_id) >> {6 * i}) & 63))"
            for i in range(_BITS_PER_ID)
        )
    )
    bloom_filter = persist_to_scratch(
        ids.groupBy(word_index).agg(bit_or(bitmask).alias("bits")), "id-filter"
    )
    probed_df = texts.select("doc_id", "text", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    is_candidate = col("doc_id").isNotNull() & col("bits").bitwiseAND(
        bitmask
    ).eqNullSafe(bitmask)
    return probed_df.filter(is_candidate).select("doc_id", "text"), probed_df.filter(
        ~is_candidate
    ).select("doc_id", "text")
