"""Test tokenization, seekable token shards and sequence packing."""

from __future__ import annotations

import io
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gridlens.llm import queries
from gridlens.llm.corpus import read_table
from gridlens.llm.frames import read_token_frames, write_token_frames
from gridlens.llm.packing import (
    find_closest_subset_sum,
    tokenize_and_chunk,
    fill_windows,
    pack_chunks,
    build_sequences,
)
from gridlens.llm.tokens import CachingEncoder, default_tokenizer_path
from tests.llm.texts import make_documents, generate_text, with_conflicting_columns

EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, generate_text(1, 30_000)),
    (5, "né 😀\n\n x"),
]
FRAGMENTS = [*"ab1.'s \t\n\r\x1c\x85\xa0 　é世😀", "  ", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module")
def forgetful_encoder() -> CachingEncoder:
    return CachingEncoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8"), remembered=50
    )


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_reference_tokenizer(
    forgetful_encoder, ids_of, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(text, 7) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    ids, _ = CachingEncoder(tokenizer_path.read_text(encoding="utf-8")).encode(
        pa.array(["Two  Words"]), 0
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(str(tokenizer_path))
        .encode("Two  Words", add_special_tokens=False)
        .ids,
        0,
    ]


def test_token_frames_round_trip_in_order_and_are_valid_zstandard(
    spark, tmp_path, ids_of
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(6, 60)
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, random.Random(0).sample(rows, len(rows))),
        "origin",
        "start",
        "ids",
    )
    manifest = (
        write_token_frames(docs_df, str(tmp_path), shard_tokens=1_000)
        .sort("start")
        .collect()
    )
    expected = [ids_of(text, 0) for _, text in rows]
    actual = read_token_frames(spark, str(tmp_path)).sort("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_ids(row.ids)) for row in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, expected), initial=0), expected
        )
    ]

    shards = io.BytesIO(
        b"".join((tmp_path / shard.file).read_bytes() for shard in manifest)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(shards, read_across_frames=True)
        .read()
    )
    assert len(manifest) > 3 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        expected, []
    )


def test_reader_decompresses_only_requested_frames_and_rejects_corrupt_frames(
    spark, tmp_path, ids_of
):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(5)]
    first_shard = (
        write_token_frames(make_documents(spark, rows), str(tmp_path))
        .sort("start")
        .first()
    )
    # Simulate corruption by flipping a bit in the frame of document 0.
    content = bytearray((tmp_path / first_shard.file).read_bytes())
    content[30] ^= 1
    (tmp_path / first_shard.file).write_bytes(content)

    requested_df = make_documents(spark, [(1, None), (3, None), (3, None), (99, None)])
    actual = sorted(read_token_frames(spark, str(tmp_path), requested_df).collect())
    assert [(row.doc_id, unpack_ids(row.ids)) for row in actual] == [
        (doc_id, ids_of(rows[doc_id][1], 0)) for doc_id in (1, 3)
    ]
    with pytest.raises(PythonException, match="frame 0 of"):
        read_token_frames(spark, str(tmp_path)).collect()


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 64))
def test_closest_subset_sum_matches_brute_force(lengths, capacity):
    available = Counter(lengths)
    selected = find_closest_subset_sum(sorted(available), available, capacity)
    sums = [
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    ]
    assert selected <= available and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_fill_windows_finds_exact_fit_where_greedy_packing_fails():
    assert list(fill_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [[5, 3, 2], [4, 3, 3]]


def test_sequences_contain_each_token_exactly_once_across_pools(spark, ids_of):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, doc_id % 37)) for doc_id in range(6, 300)
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "length", "start")
    packed_df = pack_chunks(
        with_conflicting_columns(
            tokenize_and_chunk(docs_df, 128), "offset", "pool", "number"
        ),
        128,
        pool_pieces=300,
    )
    sequences = sorted(build_sequences(packed_df, 128, pad_id=9).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))

    actual = Counter()
    for row in sequences:
        ids, boundaries = unpack_ids(row.ids), list(
            accumulate((chunk.length for chunk in row.pieces), initial=0)
        )
        assert [*(chunk.offset for chunk in row.pieces), row.n_tokens] == boundaries
        assert ids[row.n_tokens :] == [9] * (128 - row.n_tokens)
        actual.update(
            (
                chunk.doc_id,
                chunk.start,
                *ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in row.pieces
        )
    tokenized_docs = [(doc_id, ids_of(text, 1)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 128])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 128)
    )


def test_token_frames_and_packing_plan_on_sample_corpus(spark, sample_folder, ids_of):
    texts = dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {doc_id: ids_of(texts[doc_id], 1) for doc_id in sorted(texts)}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(map(tuple, queries.token_frames(spark, sample_folder).collect())) == [
        (doc_id, start, len(ids), crc32([*ids[:-1], 0]))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    plan = queries.min_slack_packing(spark, sample_folder).collect()
    assert all(
        row.ids_crc32
        == crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in plan
    )
    assert sum(row.length for row in plan) == sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in plan) > 0.995 * 2048 * len(
        {row.sequence_id for row in plan}
    )
