"""Test base quality measures against reference SQL, and likelihood ratios against hand-computed values and labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from gridlens.llm.corpus import read_table, with_trusted_flag
from gridlens.llm.quality import BASE_MEASURES_SQL, fit_log_ratios, score_quality
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    query_duckdb,
    assert_native_projection,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

NEUTRAL_LOG_RATIOS = [0] * 4


def test_base_measures_match_reference_sql_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\n",
        "a b",
        "a a a a",
        "x y z\x0bx y z",
        "é\xa0😀 #<|>",
        "l\nl\n \n \nl\r\nl",
    ]
    docs = make_documents(spark, enumerate([*texts, generate_text(1, 30_000)]))
    scored_df = score_quality(
        with_conflicting_columns(docs, "kept", "log_ratio"), NEUTRAL_LOG_RATIOS
    )
    assert_native_projection(scored_df)
    assert_same_rows(
        scored_df.drop("text", "kept", "log_ratio"),
        query_duckdb(docs, BASE_MEASURES_SQL),
    )


def test_thresholds_are_inclusive(spark):
    repeated_text = f"{generate_text(2, 25)} {generate_text(2, 25)}"
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{repeated_text} {generate_text(3, 50)}",
        f"{repeated_text} {generate_text(3, 49)}",
    ]
    docs = make_documents(spark, [*enumerate(texts), (None, texts[1]), (1, texts[1])])
    assert [
        row.kept for row in score_quality(docs, NEUTRAL_LOG_RATIOS, 0.0).collect()
    ] == [False, True, True, False, True, True]
    assert not any(
        row.kept for row in score_quality(docs, NEUTRAL_LOG_RATIOS, 1e-9).collect()
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = make_documents(spark, [(1, "good good"), (2, "bad bad"), (None, None)])
    log_ratios = fit_log_ratios(docs, col("doc_id") == 1, prior=1)
    scores = [row.log_ratio for row in score_quality(docs, log_ratios).collect()]
    good_score = (math.log(3 / 2) + math.log(2 / 1.5)) / 2
    bad_score = (math.log(1 / 2) + math.log(1 / 1.5)) / 2
    assert scores == pytest.approx([good_score, bad_score, 0], abs=1e-6)
    assert not any(fit_log_ratios(docs, lit(False)))


def test_predictions_match_held_out_labels_on_sample_corpus(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        with_trusted_flag(docs, labels.filter("doc_id % 2 = 0")), col("trusted")
    )
    scored_table = score_quality(docs.select("doc_id", "text"), log_ratios).toArrow()
    assert_same_rows(
        scored_table.drop_columns(["text", "kept", "log_ratio"]),
        query_duckdb(docs, BASE_MEASURES_SQL),
    )
    held_out_labels = dict(
        labels.filter("doc_id % 2 = 1").select("doc_id", "quality").collect()
    )
    predictions = [
        row
        for row in scored_table.to_pylist()
        if row["doc_id"] in held_out_labels and not row["base_failed"]
    ]
    assert {(held_out_labels[row["doc_id"]], row["kept"]) for row in predictions} == {
        (1, True),
        (0, False),
    }
