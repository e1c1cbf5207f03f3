"""Test near-duplicate groups against an all-pairs baseline, and b-bit MinHash against exact Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridlens.llm import queries
from gridlens.llm.components import find_connected_components
from gridlens.llm.corpus import read_table
from gridlens.llm.minhash import MinHash
from gridlens.llm.near_copies import NEAR_COPY_GROUPS_SQL, group_near_copies
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    query_duckdb,
    make_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

TRIGRAM_MINHASH = MinHash(shingle_words=3, min_percent=85)


def test_sample_corpus_matches_all_pairs_baseline(spark, sample_folder):
    expected = query_duckdb(
        read_table(spark, sample_folder, "documents"), NEAR_COPY_GROUPS_SQL
    )
    assert_same_rows(queries.minhash_near_copies(spark, sample_folder), expected)


def test_dense_cluster_and_chain_match_all_pairs_baseline_with_split_buckets(spark):
    original = generate_text(1, 150)
    words = generate_text(2, 400).split()
    variants = [apply_random_edits(original, seed % 9, seed) for seed in range(120)]
    indirect_variants = [apply_random_edits(variants[8], 1, seed) for seed in range(5)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 140, 7)]
    docs = make_documents(
        spark,
        enumerate(
            [
                *variants,
                *indirect_variants,
                *chain,
                generate_text(3, 20_000),
                apply_random_edits(generate_text(3, 20_000), 99, 0),
            ]
        ),
    )
    grouped_df = group_near_copies(docs, TRIGRAM_MINHASH, block_shingles=6_000).drop(
        "text"
    )
    assert_same_rows(grouped_df, query_duckdb(docs, NEAR_COPY_GROUPS_SQL))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(4, 22).split()
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:19]).upper()),
        (3, " ".join(words[4:])),
        (None, " ".join(words)),
        (4, None),
        (5, " \n"),
        (6, "Két szó"),
        (6, "Két szó"),
        (7, "KÉT szó"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "kept", "row", "node", "digest", "doc"
    )
    grouped_df = group_near_copies(docs, TRIGRAM_MINHASH)
    assert grouped_df.columns == [
        "doc_id",
        "text",
        "row",
        "node",
        "digest",
        "doc",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert [
        tuple(row)
        for row in grouped_df.select("doc_id", *grouped_df.columns[-3:])
        .sort("doc_id", "kept")
        .collect()
    ] == [
        (None, 20, 1, False),
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 16, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 1, 6, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_estimate_is_unbiased_in_spark_and_numpy(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    word_lists = [
        [f"{pair}-{word}" for word in range(start, start + 90)]
        for pair in range(60)
        for start in (0, 30)
    ]
    pairs_df = spark.createDataFrame(
        [(" ".join(a), " ".join(b)) for a, b in zip(word_lists[::2], word_lists[1::2])],
        ["a", "b"],
    )
    signatures_df = pairs_df.coalesce(1).select(
        *(minhash.sketch(col(column))["signature"].alias(column) for column in "ab")
    )
    rows = signatures_df.withColumn(
        "estimate", minhash.estimate(col("a"), col("b"))
    ).collect()
    assert len(rows[0].a) * 64 == bits * minhash.permutations
    assert np.mean([row.estimate for row in rows]) == pytest.approx(0.5, abs=0.02)
    assert all(
        minhash.estimates(np.array(row.a), np.array([row.b]))
        == pytest.approx([row.estimate])
        for row in rows
    )


def test_finds_component_roots_in_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "node long, other long").coalesce(2)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
