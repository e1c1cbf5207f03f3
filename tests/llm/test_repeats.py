"""Test substring deduplication and longest previous factors against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm import queries
from gridlens.llm.repeats import remove_duplicate_substrings
from gridlens.llm.suffixes import longest_previous_factors, minimizer_runs, suffix_array
from tests.llm.texts import (
    make_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def expected_removal_masks(
    texts: list[bytes], window_size: int, keep_first: bool
) -> list[np.ndarray]:
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    seen = set()
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window_size + 1):
            window = text[i : i + window_size]
            if window in seen if keep_first else counts[window] > 1:
                mask[i : i + window_size] = True
            seen.add(window)
    return masks


def spans_of(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


@settings(deadline=None)
@given(st.text("ab", min_size=8, max_size=120), st.integers(1, 8), st.randoms())
def test_longest_previous_factors_match_brute_force(text, depth, rng):
    starts = np.array(rng.sample(range(len(text) - depth + 1), len(text) - depth + 1))
    order, lcp = suffix_array(np.frombuffer(text.encode(), np.uint8), starts, depth)
    positions = starts[order]
    factors, sources = longest_previous_factors(positions, lcp)
    for position, factor, source in zip(positions, factors, sources):
        window = text[position : position + depth]
        assert factor == max(
            (len(os.path.commonprefix([window, text[i:]])) for i in range(position)),
            default=0,
        )
        assert not factor or (
            positions[source] < position
            and text.startswith(window[:factor], positions[source])
        )


def test_identical_windows_share_minimizers_across_chunk_boundaries():
    text = np.frombuffer((generate_text(1, 7_000) + "z" * 3_000).encode(), np.uint8)

    def compute_minimizers(data: np.ndarray) -> np.ndarray:
        offsets, values = minimizer_runs(data, 400, 66)
        assert np.diff(offsets).max() <= 400
        return np.repeat(values, np.diff(offsets))

    assert np.array_equal(
        compute_minimizers(np.concatenate([text, text]))[len(text) :],
        compute_minimizers(text),
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_substring_removal_matches_brute_force_on_skewed_buckets_and_edge_cases(
    spark, keep_first
):
    rng = random.Random(0)
    passage = generate_text(2, 8)
    texts = [
        f"{generate_text(seed, 5)} {passage} {generate_text(-seed, 5)}"
        for seed in range(10, 70)
    ]
    texts += ["".join(rng.choices("aé", [9, 1], k=300)) for _ in range(6)]
    texts += [
        None,
        "",
        "short",
        "ab" * 200,
        "q" * 24,
        "r" * 25,
        *[generate_text(3, 30)] * 3,
        apply_random_edits(generate_text(3, 30), 2, 0),
    ]
    ids = [*range(len(texts) - 3), len(texts) - 4, len(texts), None]
    docs_df = with_conflicting_columns(
        make_documents(spark, zip(ids, texts)), "data", "piece", "removed"
    )
    rows = remove_duplicate_substrings(
        docs_df, 24, keep_first, bucket_windows=60
    ).collect()

    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            spans_of(mask),
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        )
        for doc_id, text, mask in zip(
            ids, encoded_texts, expected_removal_masks(encoded_texts, 24, keep_first)
        )
    ]
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.text == bytes(row.kept_bytes).decode(errors="replace") for row in rows
    )


def test_query_reports_counts_and_digests_after_removing_400_byte_duplicates(
    spark, tmp_path
):
    long_text = generate_text(4, 12_000)
    passage = generate_text(5, 100)
    texts = [
        long_text,
        apply_random_edits(long_text, 150, 1),
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"[{passage[:399]}]",
        "é" * 201,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_texts = [text.encode() for text in texts]
    expected = [
        (
            len(text),
            mask.sum(),
            len(spans_of(mask)),
            hashlib.sha256(np.frombuffer(text, np.uint8)[~mask]).hexdigest(),
        )
        for text, mask in zip(
            encoded_texts, expected_removal_masks(encoded_texts, 400, keep_first=False)
        )
    ]
    rows = sorted(queries.repeated_substrings(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == expected
    assert [row.n_removed for row in rows[2:]] == [400, 400, 0, 402]
    assert [row.n_removed_keeping_first for row in rows[2:]] == [0, 400, 0, 400]
    assert [row.has_repeats for row in rows] == [
        n_removed > 0 for _, n_removed, _, _ in expected
    ]


def test_repeated_passage_over_50_words_is_flagged_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    passages = [
        over_limit,
        over_limit,
        over_limit.replace(" ", "\r\n"),
        at_limit,
        at_limit,
        "",
    ]
    texts = [
        f"{generate_text(seed, 70)} {passage} {generate_text(seed + 100, 70)}"
        for seed, passage in enumerate(passages)
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.repeated_substrings(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        (len(t), 0, 0, hashlib.sha256(t.encode()).hexdigest()) for t in texts
    ]
    assert [row.n_repeated_passage_words for row in rows] == [51, 51, 51, 0, 0, 0]
    assert [row.has_repeated_passage for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_passage_detection_matches_brute_force_on_skewed_buckets_and_edge_cases(
    spark, keep_first
):
    rng = random.Random(1)
    passage = generate_text(2, 14)
    texts = [
        f"{generate_text(seed, 9)} {passage} {generate_text(seed + 100, 9)}"
        for seed in range(10, 90)
    ]
    texts += [
        "".join(rng.choices(["a ", "é\t", "a", "\n"], [20, 2, 1, 2], k=200))
        for _ in range(6)
    ]
    texts += [
        passage.replace(" ", separator)
        for separator in ("\v\f", "\xa0", "\x08", "\x0e", "")
    ]
    texts += [
        None,
        "",
        " \n ",
        "q " * 12,
        "r " * 13,
        "ab ba " * 90,
        *[generate_text(3, 60)] * 3,
        apply_random_edits(generate_text(3, 60), 2, 0),
    ]
    ids = [*range(len(texts) - 3), len(texts) - 4, len(texts), None]
    docs_df = with_conflicting_columns(
        make_documents(spark, zip(ids, texts)), "bytes", "words", "passages"
    )
    rows = remove_duplicate_substrings(
        docs_df, 60, keep_first, bucket_windows=60, passage_words=12
    ).collect()

    encoded_texts = [(text or "").encode() for text in texts]
    passage_masks = expected_removal_masks(
        [tuple(text.split()) for text in encoded_texts], 12, keep_first
    )
    expected = zip(
        ids,
        map(spans_of, passage_masks),
        map(spans_of, expected_removal_masks(encoded_texts, 60, keep_first)),
    )
    actual = [
        (row.doc_id, list(map(tuple, row.passages)), list(map(tuple, row.removed)))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
