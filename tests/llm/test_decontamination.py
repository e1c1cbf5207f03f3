"""Test benchmark leak detection against the minimum edit distance over all word spans of each text."""

from __future__ import annotations

import re

import numpy as np
import pytest

from gridlens.llm import queries
from gridlens.llm.corpus import read_table
from gridlens.llm.decontamination import find_leaks
from gridlens.llm.edit_index import EditIndex, embed_windows
from tests.llm.texts import (
    make_documents,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def min_edit_distance(item_words: list[str], text_words: list[str]) -> int:
    costs = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[j] + (text_word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_embeddings_realign_after_insertion():
    rng = np.random.default_rng(0)
    window = rng.integers(1, 1 << 32, 61, np.uint32)
    embeddings = embed_windows(
        np.stack([window[1:], window[:-1]]),
        rng.integers(0, 1 << 32, (100, 200), np.uint32) | 1,
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 12


@pytest.mark.parametrize("n_words", [7, 14, 27, 60, 200])
def test_meets_target_recall_at_max_edit_distance(n_words):
    items = [(item_id, generate_text(item_id, n_words)) for item_id in range(20)]
    max_edits = n_words * 15 // 100
    sources = [items[seed % 20] for seed in range(200)]
    texts = [
        f"{generate_text(99, 9)} {apply_random_edits(text, max_edits, seed)} {generate_text(98, 9)}"
        for seed, (_, text) in enumerate(sources)
    ]
    matches = EditIndex(items, 15, 0.95, 5).search(texts)
    assert sum(map(bool, matches)) >= 0.95 * len(texts)
    for (item_id, item), text, leaks in list(zip(sources, texts, matches))[:40]:
        assert leaks in (
            [],
            [(item_id, min_edit_distance(item.split(), text.split()), n_words)],
        )


def test_handles_edge_case_rows_and_multiple_item_blocks(spark):
    item = generate_text(1, 20)
    other_item = generate_text(2, 30)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (None, other_item),
        (3, other_item),
        (4, None),
        (5, "too short"),
    ]
    cases = [
        (f"{generate_text(3, 30_000)} {', '.join(words).upper()}!", [(1, 0, 20)]),
        (" ".join(words[:17]), [(1, 3, 20)]),
        (" ".join(words[:16]), []),
        (" ".join(words[16:]), []),
        (f"{other_item} too short {item}", [(None, 0, 30), (1, 0, 20), (3, 0, 30)]),
        (None, []),
        ("", []),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(n, text) for n, (text, _) in enumerate(cases)] * 2),
        "leaks",
        "block",
    )
    leaks_df = find_leaks(
        docs, make_documents(spark, items, "item_id"), block_chars=300
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert [
        (row.contaminated, list(map(tuple, row.leaks)))
        for row in leaks_df.sort("doc_id").collect()
    ] == [(bool(leaks), leaks) for _, leaks in cases for _ in range(2)]


def test_zero_distance_leaks_match_substring_search_on_sample_corpus(
    spark, sample_folder
):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = read_table(spark, sample_folder, table).collect()
        return {
            row[id_column]: " ".join(
                ["", *re.findall(r"[^\W_]+", row.text.casefold()), ""]
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    rows = queries.benchmark_leaks(spark, sample_folder).collect()
    assert (
        expected
        and {
            (row.doc_id, leak.item_id)
            for row in rows
            for leak in row.leaks
            if not leak.distance
        }
        == expected
    )
