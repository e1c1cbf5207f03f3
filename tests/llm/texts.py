"""Helpers for building small synthetic test corpora and checking queries over them."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo an el in or um st".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of two to four syllables. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Delete, replace or insert a word at each of `n_edits` distinct random positions."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{id_col: doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def query_duckdb(docs_df: DataFrame, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_projection(df: DataFrame) -> None:
    assert not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
