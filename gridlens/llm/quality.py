"""Score document quality by the n-gram likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in "Data Selection for Language
Models via Importance Resampling" (Xie et al., 2023). Counting shuffles one row per bucket per task, and scoring
is a projection, so text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridlens.llm.expressions import (
    nested_literal,
    let,
    text_or_empty,
    with_struct_fields,
)

# In Java regex, this matches everything except the space and ASCII characters 9 to 13.
_WORD_CHARACTER = r"\S"
_SYMBOL = r"[#*$%&|<>]"
# Preserve case and punctuation runs, because all-caps text and symbol noise signal low quality.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
# Weights are fixed-point integers (millionths of a nat), so sums and filtering decisions are exact.
_UNITS_PER_NAT = 1_000_000
_POSITION_MASK = (1 << 30) - 1

BASE_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY three IS NOT NULL
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def fit_log_ratios(
    docs: DataFrame,
    is_target: Column,
    is_raw: Column | bool = True,
    bucket_bits: int = 15,
    prior: float = 10.0,
) -> list[int]:
    """Return each hash bucket's log probability ratio between the trusted target corpus and the raw corpus.

    A single pass counts each document towards every corpus it belongs to; a null flag is treated as false. Raw
    counts are scaled to the target size and both are smoothed with `prior` pseudocounts, so sparse buckets
    stay near 0. If either corpus is empty, all log ratios are 0.
    """
    n_buckets = 1 << bucket_bits
    tokens = docs.select(
        is_target.alias("target"), lit(is_raw).alias("raw"), _tokenize().alias("tokens")
    )
    pairs = tokens.select("target", "raw", inline(_bigrams(col("tokens"))))
    ngrams = pairs.withColumn(
        "bucket",
        explode(array(*_ngram_buckets(col("token"), col("successor"), n_buckets))),
    )
    counts = ngrams.groupBy("bucket").agg(count_if("target"), count_if("raw")).collect()

    log_ratios = [0] * n_buckets
    if raw_total := sum(raw_count for _, _, raw_count in counts):
        scale = sum(target_count for _, target_count, _ in counts) / raw_total
        for bucket, target_count, raw_count in counts:
            log_ratios[bucket] = round(
                math.log((target_count + prior) / (raw_count * scale + prior))
                * _UNITS_PER_NAT
            )
    return log_ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[int],
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `base_measures` columns, `base_failed`, `kept` and `log_ratio` (mean per n-gram, in nats).

    A document fails the base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of
    its words are in repeated trigrams. Otherwise it is kept if `log_ratio` >= `threshold`. Null or empty text
    gets 0 for every measure and for the log ratio. Each row is scored independently on its full text, so
    duplicate rows get the same result. Empty input produces empty output.
    """
    weights = nested_literal(list(log_ratios), "array<double>")

    def add_weights(acc: Column, pair: Column) -> Column:
        unigram, bigram = _ngram_buckets(
            pair["token"], pair["successor"], len(log_ratios)
        )
        return acc + weights[unigram] + weights[bigram]

    def mean_log_ratio(tokens: Column) -> Column:
        total = aggregate(_bigrams(tokens), lit(0.0), add_weights)
        return total / greatest(2 * size(tokens), lit(1)) / _UNITS_PER_NAT

    def apply_rules(measures: Column, log_ratio: Column) -> Column:
        n_words = measures["n_words"]
        failed = (n_words < min_words) | (
            100 * measures["n_repeat_words"] > max_repeat_percent * n_words
        )
        flagged = measures.withField("base_failed", failed).withField(
            "kept", ~failed & (log_ratio >= threshold)
        )
        return flagged.withField("log_ratio", log_ratio)

    score = let(_tokenize(), mean_log_ratio)
    return with_struct_fields(
        docs,
        let(
            base_measures(text_or_empty()),
            lambda base: let(score, partial(apply_rules, base)),
        ),
    )


def base_measures(text: Column) -> Column:
    """Return a struct of basic text statistics, splitting words on ASCII whitespace.

    Fields: `n_words`; `word_chars`, code points in words; `n_symbols`, characters in `#*$%&|<>`; `n_dup_lines`,
    non-blank lines that duplicate an earlier line; `n_repeat_words`, words covered by a repeated trigram.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def compute_measures(words: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    return let(
        regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0), compute_measures
    )


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN), 0)


def _successors(values: Column) -> Column:
    return F.slice(values, 2, size(values))


def _bigrams(tokens: Column) -> Column:
    return arrays_zip(tokens.alias("token"), _successors(tokens).alias("successor"))


def _ngram_buckets(
    token: Column, successor: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of a unigram and of the bigram it starts. The last token's successor is null."""
    return F.hash(token).bitwiseAND(n_buckets - 1), F.hash(
        token, successor, lit(2)
    ).bitwiseAND(n_buckets - 1)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates, then sort those by text to verify them."""

    def pack_hash_and_position(third_word: Column, i: Column) -> Column:
        return (
            xxhash64(words[i], words[i + 1], third_word)
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(i)
        )

    def find_candidates(keys: Column) -> Column:
        def pair_if_same_hash(key: Column, next_key: Column) -> Column:
            return when(
                key.bitwiseOR(_POSITION_MASK) >= next_key, array(key, next_key)
            ).otherwise(array())

        return array_distinct(
            flatten(zip_with(keys, _successors(keys), pair_if_same_hash))
        )

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["words"] == get(trigrams, i - 1)["words"]) | (
                trigram["words"] == get(trigrams, i + 1)["words"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate),
            lambda t: array(*(t["at"] + i for i in range(3))),
        )
        return size(array_distinct(flatten(positions)))

    keys = sort_array(transform(F.slice(words, 3, size(words)), pack_hash_and_position))
    return let(
        sort_array(transform(let(keys, find_candidates), get_trigram)),
        count_covered_words,
    )
