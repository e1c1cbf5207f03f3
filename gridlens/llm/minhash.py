"""b-bit MinHash sketches of word shingles ("b-Bit Minwise Hashing", Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count

from gridlens.llm.batches import to_list_array, mix64

_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash for near-duplicates: texts whose `shingle_words`-word shingles reach `min_percent` Jaccard similarity.

    A sketch has `permutations` min-hash values. LSH bands over the full values generate candidate pairs; the
    lowest `bits` bits of each value are packed into a signature used to estimate similarity. The band shape and
    estimate cutoff are derived so that each has a false-negative rate of at most `miss` at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.permutations % 64
            or not 1 <= self.bits <= 32
            or not 10 <= self.min_percent <= 100
        ):
            raise ValueError(
                "permutations must be a multiple of 64, bits 1 to 32 and min_percent 10 to 100"
            )

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The LSH (bands, rows per band) that satisfies `miss`, preferring the most rows, then the fewest bands."""
        for rows_per_band in range(self.permutations, 0, -1):
            for n_bands in range(1, self.permutations // rows_per_band + 1):
                if (
                    1 - (self.min_percent / 100) ** rows_per_band
                ) ** n_bands <= self.miss:
                    return n_bands, rows_per_band
        raise ValueError("too few permutations for so low a threshold")

    @cached_property
    def min_estimate(self) -> float:
        """The estimated similarity below which the exact comparison is skipped, derived from the binomial tail."""
        match_prob = 1 - (1 - self.min_percent / 100) * (1 - 0.5**self.bits)
        n, tail_prob = self.permutations, 0.0
        for mismatches in range(n, -1, -1):
            tail_prob += (
                math.comb(n, mismatches)
                * (1 - match_prob) ** mismatches
                * match_prob ** (n - mismatches)
            )
            if tail_prob > self.miss:
                break
        return self.corrected(mismatches + 0.5)

    def corrected(
        self, mismatches: float | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Estimate Jaccard similarity from the number of min-hash values that differ between two signatures.

        Corrects for unequal values colliding in their low bits, which happens with probability 1 / 2^b.
        """
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signature columns."""
        n_words = self.permutations // 64
        planes = [
            [
                left[i].bitwiseXOR(right[i])
                for i in range(start, n_words * self.bits, n_words)
            ]
            for start in range(n_words)
        ]
        return self.corrected(
            sum(
                bit_count(reduce(lambda a, b: a.bitwiseOR(b), plane))
                for plane in planes
            )
        )

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity between `signature` and each row of `others`."""
        planes = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.permutations // 64)
        )
        return self.corrected(
            np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        )

    def is_link(
        self, intersection_size: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def shingles_of(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in `text`.

        Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than `shingle_words` words
        produces one shingle; empty text produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = np.sort(
            reduce(
                lambda acc, i: mix64(acc + word_hashes[i : i + count]),
                range(width),
                np.uint64(0),
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def shingles(self, text: Column) -> Column:
        def shingle_batch(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [self.shingles_of(text_bytes) for text_bytes in texts.to_pylist()],
                np.int64,
            )

        return arrow_udf(shingle_batch, "array<long>")(text.cast("binary"))

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, the shingle set's `digest`, the packed `signature` and one key per band."""
        schema = (
            "n_shingles long, digest binary, signature array<long>, bands array<long>"
        )

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                self.shingles_of(text_bytes) for text_bytes in texts.to_pylist()
            ]
            minima = self._minima(shingle_sets)
            columns = {
                "n_shingles": pa.array(
                    [len(shingles) for shingles in shingle_sets], pa.int64()
                ),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    pa.binary(),
                ),
                "signature": to_list_array(list(self._packed(minima)), np.int64),
                "bands": to_list_array(list(self._band_keys(minima)), np.int64),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        return arrow_udf(sketch_batch, schema)(text.cast("binary"))

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's min-hash values, using one 32-bit multiply-shift hash per permutation."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 64, self.permutations, np.uint64
        ) | np.uint64(1)
        minima = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(minima, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    (
                        shingles[start : start + _SHINGLES_PER_STEP, None] * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return minima >> np.uint64(32)

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits into 64-bit words by bit plane: bit 0 of all minima, then bit 1, and so on."""
        planes = [
            (minima >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(self.bits)
        ]
        return np.packbits(np.hstack(planes), axis=1).view(np.int64)

    def _band_keys(self, minima: np.ndarray) -> np.ndarray:
        n_bands, rows_per_band = self.band_shape
        keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = mix64(keys + minima[:, row * n_bands : (row + 1) * n_bands])
        return keys
