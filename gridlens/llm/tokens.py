"""Encode documents to token ids with a byte-level BPE tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 64


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer (50,257 ids) under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], CachingEncoder]:
    """Return a getter for the worker's cached encoder. The tokenizer file only needs to exist on the driver."""
    definition = Path(tokenizer_file or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level BPE never merges across the space before a word, so a text's ids are the concatenation of its
    words' ids. Other tokenizers fall back to encoding whole texts. `remembered` limits the number of words
    cached between batches.
    """

    def __init__(self, definition: str, remembered: int = 2_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.remembered = remembered
        self.words = self.word_ids = pa.array([], pa.binary())

        config = json.loads(definition)
        self.by_word = _preserves_word_boundaries(config)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            self.token_bytes[token["id"]] = len(token["content"].encode())
            self.opens_word[token["content"].encode()[0]] = False

    @property
    def id_count(self) -> int:
        return len(self.token_bytes)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the text boundary offsets."""
        ids, offsets = (
            self._by_words(texts) if self.by_word else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts[spaces] = self.opens_word[data[spaces + 1]]
        return starts

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct `words` as bytes, encoding and caching any misses."""
        if (
            len(self.words) > self.remembered
            or self.words.nbytes > 32 * self.remembered
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            self.words, self.word_ids = (
                self.words[: len(self.words) // 2],
                self.word_ids[: len(self.words) // 2],
            )
        batch_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.word_ids = pa.concat_arrays([self.word_ids, self._learn(new_words)])
        return self.word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks to reduce call overhead, then split the ids per word by token byte length."""
        data, offsets = to_bytes_and_offsets(words)
        is_chunk_start = ~self._word_starts(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        raw = data.tobytes()
        ids, _ = self._whole(
            [
                raw[start:end].decode()
                for start, end in pairwise(offsets[is_chunk_start].tolist())
            ]
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
