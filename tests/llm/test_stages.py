"""Test resuming pipeline stages and flagging trusted documents without shuffling the rest."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from gridlens.llm.corpus import split_by_bloom_filter, with_trusted_flag
from gridlens.llm.stages import read_progress, run_stages
from tests.llm.texts import make_documents, with_conflicting_columns


def test_pipeline_resumes_from_first_incomplete_or_changed_stage(spark, tmp_path):
    corpus_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    calls = []
    make_documents(spark, [(doc_id, "text") for doc_id in range(12)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )

    def make_filter_stage(name, condition):
        def apply_filter(_spark, docs_df, _corpus_dir):
            calls.append(name)
            return docs_df.filter(condition)

        return name, apply_filter

    even = make_filter_stage("even", "doc_id % 2 = 0")
    low = make_filter_stage("low", "doc_id < 5")
    positive = make_filter_stage("up", "doc_id > 0")
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            [
                even,
                make_filter_stage("low", "assert_true(doc_id < 5, 'stopped') IS NULL"),
            ],
            corpus_dir,
            output_dir,
        )
    assert {
        row.doc_id
        for row in run_stages(spark, [even, low], corpus_dir, output_dir).collect()
    } == {0, 2, 4}
    assert [
        (row.stage, row.n_rows) for row in read_progress(spark, output_dir).collect()
    ] == [("even", 6), ("low", 3)]
    assert {
        row.doc_id
        for row in run_stages(
            spark, [even, positive, low], corpus_dir, output_dir
        ).collect()
    } == {2, 4}
    assert calls == ["even", "low", "low", "up", "low"]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_trusted_flag_is_identical_with_broadcast_ids_and_bloom_filter(
    spark, broadcast_ids
):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (-5, ""), (None, "e")]
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (-5, 1), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id int, quality int")
    flagged_df = with_trusted_flag(
        with_conflicting_columns(
            make_documents(spark, rows), "trusted", "word", "bits"
        ),
        labels_df,
        broadcast_ids,
    )
    expected = [(doc_id, text, doc_id in (1, 2, -5) or None) for doc_id, text in rows]
    assert Counter(map(tuple, flagged_df.collect())) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(100_000).select(
        col("id").alias("doc_id"), lit("").alias("text")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, docs_df.filter("doc_id % 100 = 0"), words=256
    )
    assert unmatched_df.filter("doc_id % 100 = 0").isEmpty()
    assert 1_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 2_000
