"""Test the pipeline stages on targeted synthetic cases, and all queries on an empty corpus."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import queries
from gridlens.llm.corpus import read_table
from gridlens.llm.tables import persist_to_scratch, exclusive_prefix_sums
from gridlens.llm.tokens import ID_TYPE, default_tokenizer_path
from tests.llm.texts import (
    make_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    queries.chat_perspectives,
    queries.token_frames,
    queries.likelihood_quality,
    queries.min_slack_packing,
    queries.deobfuscated_toxicity,
    queries.entropy_secrets,
    queries.repeated_substrings,
    queries.minhash_near_copies,
    queries.licence_families,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


def write_corpus(spark, folder, doc_rows, benchmark_rows) -> str:
    docs = make_documents(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": with_conflicting_columns(
            docs, "lang", "source", "kept", "leaks", "others"
        ),
        "labels": docs.filter("doc_id >= 100").selectExpr(
            "doc_id", "1 AS quality", "0 AS toxic"
        ),
        "benchmark": make_documents(spark, benchmark_rows, "item_id"),
        "conversations": docs.selectExpr(
            "doc_id AS conv_id", "0L AS turn", "'user' AS role", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    benchmark_item = generate_text(50, 25)
    rows = [
        (1, None),
        (2, generate_text(2, 200).replace(" ", " | ")),
        (3, generate_text(3, 300)),
        (3, generate_text(3, 300)),
        (4, apply_random_edits(generate_text(3, 300), 3, 0)),
        (5, f"{generate_text(5, 100)} {apply_random_edits(benchmark_item, 1, 0)}"),
        # Dummy password for testing.
        (6, f"{generate_text(6, 100)} password: not-a-real-password"),
        (None, generate_text(7, 5_000)),
        *((doc_id, generate_text(doc_id, 2_000)) for doc_id in (100, 101, 102)),
    ]
    folder = write_corpus(spark, tmp_path, rows, [(0, benchmark_item)])
    docs, doc_ids_by_stage = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = persist_to_scratch(stage(spark, docs, folder), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.sort("doc_id").collect()][:-3]
        )
    assert doc_ids_by_stage == [
        [None, 3, 3, 4, 5, 6],
        [None, 3, 5, 6],
        [None, 3, 6],
        [None, 3, 6],
    ]
    redacted = docs.filter("doc_id = 6").first()
    assert (
        redacted.text == f"{generate_text(6, 100)} password: [SECRET]"
        and redacted.n_chars == len(redacted.text)
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {row.doc_id for row in packed} == {None, 3, 6, 100, 101, 102}


def test_cli_writes_sequences_that_decode_to_cleaned_texts(spark, tmp_path, capsys):
    # Dummy password for testing.
    texts = {
        100: generate_text(1, 1_500),
        101: generate_text(2, 80),
        102: f"{generate_text(3, 80)} password: not-a-real-password",
    }
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, texts.items(), []), str(tmp_path / "output")],
        spark,
    )
    stage, *_, path = capsys.readouterr().out.splitlines()[-1].split()
    assert stage == "sequences:"
    pieces = {}
    for row in spark.read.parquet(path).collect():
        token_ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert len(token_ids) == 2048
        pieces |= {
            (piece.doc_id, piece.start): token_ids[
                piece.offset : piece.offset + piece.length
            ]
            for piece in row.pieces
        }
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text in texts.items():
        *token_ids, eos_id = sum(
            (pieces[key] for key in sorted(pieces) if key[0] == doc_id), []
        )
        assert (tokenizer.decode(token_ids), eos_id) == (
            text.replace("not-a-real-password", "[SECRET]"),
            1,
        )


def test_exclusive_prefix_sums_accumulate_across_spans(spark):
    df = spark.createDataFrame(
        [(-3, 1), (0, 2), (0, 3), (1, 4), (9, 5)], "key long, amount long"
    )
    assert dict(exclusive_prefix_sums(df, "key", "amount", span=2).collect()) == {
        -3: 0,
        0: 1,
        1: 6,
        9: 10,
    }
