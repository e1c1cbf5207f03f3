"""Sliding windows over bytes or words, with their minimizer runs and the symbols used to sort them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from gridlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from gridlens.llm.suffixes import minimizer_runs, word_hashes

_RUN_FIELDS = {"offsets": np.int32, "seeds": np.int64}


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `length` bytes."""

    length: int

    def runs(self, seed_length: int) -> Column:
        """Return the `offsets` and `seeds` of the minimizer runs in the `data` column."""

        def find_runs(data: pa.Array) -> pa.Array:
            return _to_struct_of_lists(
                [
                    minimizer_runs(text, self.length, seed_length)
                    for text in _to_byte_arrays(data)
                ],
                _RUN_FIELDS,
            )

        return arrow_udf(find_runs, "offsets array<int>, seeds array<long>")("data")

    def bytes_of(self, run_index: Column) -> tuple[Column, Column]:
        """Return the start and end byte offsets of a run in `data`."""
        return (
            col("offsets")[run_index],
            col("offsets")[run_index + 1] + self.length - 1,
        )

    def symbols(self, data: pa.Array) -> np.ndarray:
        """Return the concatenated bytes of all texts."""
        return to_bytes_and_offsets(data)[0]


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of `length` words, ignoring differences in ASCII whitespace."""

    length: int

    def runs(self, seed_length: int) -> Column:
        """Return the minimizer runs in `data`: word `offsets`, `seeds`, and `starts` and `ends` in bytes."""

        def find_text_runs(text: np.ndarray) -> tuple[np.ndarray, ...]:
            word_bytes, starts, ends = _split_words(text)
            offsets, seeds = minimizer_runs(
                word_hashes(word_bytes, ends - starts), self.length, seed_length
            )
            return (
                offsets,
                seeds,
                starts[offsets[:-1]],
                ends[offsets[1:] + self.length - 2],
            )

        def find_runs(data: pa.Array) -> pa.Array:
            return _to_struct_of_lists(
                list(map(find_text_runs, _to_byte_arrays(data))),
                {**_RUN_FIELDS, "starts": np.int32, "ends": np.int32},
            )

        return arrow_udf(
            find_runs,
            "offsets array<int>, seeds array<long>, starts array<int>, ends array<int>",
        )("data")

    def bytes_of(self, run_index: Column) -> tuple[Column, Column]:
        """Return the start and end byte offsets of a run in `data`."""
        return col("starts")[run_index], col("ends")[run_index]

    def symbols(self, data: pa.Array) -> np.ndarray:
        """Dictionary-encode the words of all texts into one array of collision-free ids."""
        text, offsets = to_bytes_and_offsets(data)
        word_bytes, starts, ends = _split_words(np.insert(text, offsets[1:], ord(" ")))
        return (
            to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
            .dictionary_encode()
            .indices.to_numpy()
        )


Windows = ByteWindows | WordWindows


def _to_byte_arrays(data: pa.Array) -> list[np.ndarray]:
    text, offsets = to_bytes_and_offsets(data)
    return [text[start:end] for start, end in zip(offsets, offsets[1:])]


def _split_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-whitespace bytes and each word's start and end offsets in the original text."""
    in_word = (text != ord(" ")) & ((text < ord("\t")) | (text > ord("\r")))
    padded = np.concatenate([[False], in_word, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return text[in_word], boundaries[::2], boundaries[1::2]


def _to_struct_of_lists(
    rows: Sequence[Sequence[np.ndarray]], fields: dict[str, type]
) -> pa.Array:
    columns = [
        to_list_array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(fields.values())
    ]
    return pa.StructArray.from_arrays(columns, list(fields))
