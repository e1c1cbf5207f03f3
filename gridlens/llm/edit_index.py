"""Edit-distance search for a block of items in a batch of texts: CGK embedding, LSH keys and exact verification."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridlens.llm.batches import lengths_to_offsets, indices_within_groups, mix64

_WORD_PATTERN = re.compile(r"[^\W_]+")
# Reserved symbols: padding outside a text, which a walk never advances past, and out-of-vocabulary words.
PADDING, FOREIGN = 0, 0x9E3779B9

_MAX_WINDOW_LENGTH = 64
_SIZE_RATIO = 1.25
_KEYS_PER_WALK, _PLACES_PER_KEY = 8, 4
_MOST_WALKS, _TRIALS = 128, 600
_CELLS_PER_STEP = 1 << 20
_FILTER_BITS = 22

log = logging.getLogger(__name__)


def embed_windows(windows: np.ndarray, hash_seeds: np.ndarray) -> np.ndarray:
    """Embed each window with one CGK random walk per column of `hash_seeds`; the result is (step, walk, window).

    Each step emits the current symbol, then advances or stays based on a pseudorandom bit derived from the step
    and the symbol. An edit misaligns two walks, but they drift until they realign and then remain aligned.
    """
    symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
    positions = np.tile(
        np.arange(len(windows)) * (windows.shape[1] + 1), (hash_seeds.shape[1], 1)
    )
    embeddings = np.empty((len(hash_seeds), *positions.shape), np.uint32)
    for step_symbols, step_seeds in zip(embeddings, hash_seeds):
        symbols.take(positions, out=step_symbols, mode="clip")
        positions += (step_symbols * step_seeds[:, None]) >> 31
    return embeddings


def substring_distances(item: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return, for each row of `segments`, the minimum edit distance between `item` and any substring of the row."""
    col_indices = np.arange(segments.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(segments), len(col_indices)), np.int32)
    for prefix_length, symbol in enumerate(item, 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (segments != symbol), costs[:, 1:] + 1
        )
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - col_indices, axis=1) + col_indices
    return costs.min(axis=1)


class SizeClass:
    """LSH tables for probes of similar length, using the shortest probe's length as the window size.

    The number of walks is calibrated on simulated copies with the maximum allowed edits: walks are added until
    the estimated recall is at least two standard errors above `target_recall`.
    """

    def __init__(
        self, probes: list[np.ndarray], max_edit_percent: int, target_recall: float
    ) -> None:
        self.size = min(map(len, probes))
        self.budgets = {
            len(probe): len(probe) * max_edit_percent // 100 for probe in probes
        }
        rng = np.random.default_rng(self.size)
        n_steps = 2 * self.size
        self.coins = rng.integers(
            0, 1 << 32, (n_steps, _MOST_WALKS), np.uint32
        ) | np.uint32(1)
        shape = (_PLACES_PER_KEY, _MOST_WALKS, _KEYS_PER_WALK)
        # Sample one position from each quarter of the walk, since adjacent positions tend to repeat the same word.
        quarters = np.arange(_PLACES_PER_KEY)[:, None, None] + rng.random(shape)
        self.places = (quarters * n_steps / _PLACES_PER_KEY).astype(np.int64)
        self.factors = rng.integers(0, 1 << 64, shape, np.uint64) | np.uint64(1)

        windows = np.stack([probe[: self.size] for probe in probes])
        trial_indices = rng.integers(0, len(probes), _TRIALS)
        edited_windows = np.stack(
            [self._edited(probes[probe_idx], rng) for probe_idx in trial_indices]
        )
        self.walks = _MOST_WALKS
        keys = self._keys(windows[trial_indices])
        has_collision = ((keys == self._keys(edited_windows)) & (keys != 0)).any(axis=1)
        recall = np.logical_or.accumulate(has_collision, axis=0).mean(axis=1)
        passing_indices = np.flatnonzero(
            recall - 2 * np.sqrt(recall * (1 - recall) / _TRIALS) >= target_recall
        )
        if len(passing_indices):
            self.walks = int(passing_indices[0]) + 1
        else:
            log.warning(
                "items of %d words reach a recall of only %.3f", self.size, recall[-1]
            )

        keys = np.concatenate(
            [self._keys(windows[chunk]) for chunk in self._parts(len(windows))], axis=2
        ).ravel()
        order = np.argsort(keys)
        order = order[keys[order] != 0]
        self.keys = keys[order]
        self.owners = (order % len(probes)).astype(np.int32)

    def candidates(
        self, symbols: np.ndarray, oov_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe indices and the start positions of the windows that share a key with them.

        `oov_counts` is the cumulative count of out-of-vocabulary symbols. Each costs one edit, so windows that
        exceed the edit budget are skipped before embedding.
        """
        n_windows = len(symbols) - _MAX_WINDOW_LENGTH
        within_budget = np.zeros(n_windows, bool)
        for length, budget in self.budgets.items():
            within_budget |= (
                oov_counts[length : length + n_windows] - oov_counts[:n_windows]
                <= budget
            )
        starts = np.flatnonzero(within_budget & (symbols[:n_windows] != PADDING))
        windows = sliding_window_view(symbols, self.size)
        shift = np.uint64(64 - _FILTER_BITS)
        key_filter = np.zeros(1 << _FILTER_BITS, bool)
        key_filter[self.keys >> shift] = True
        for chunk in self._parts(len(starts)):
            keys = self._keys(windows[starts[chunk]]).ravel()
            hits = np.flatnonzero(key_filter[(keys >> shift).view(np.int64)])
            bucket_starts = np.searchsorted(self.keys, keys[hits])
            counts = np.searchsorted(self.keys, keys[hits], "right") - bucket_starts
            probe_indices = self.owners[
                np.repeat(bucket_starts, counts) + indices_within_groups(counts)
            ]
            yield probe_indices, np.repeat(
                starts[chunk][hits % len(starts[chunk])], counts
            )

    def _parts(self, n_windows: int) -> list[slice]:
        chunk_size = max(
            1, _CELLS_PER_STEP // (self.walks * max(len(self.coins), _KEYS_PER_WALK))
        )
        return [
            slice(start, start + chunk_size)
            for start in range(0, n_windows, chunk_size)
        ]

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys indexed by (walk, sample, window). An all-padding sample has key 0."""
        embeddings = embed_windows(windows, self.coins[:, : self.walks])
        walk_indices = np.arange(self.walks)[:, None]
        samples = zip(self.places[:, : self.walks], self.factors[:, : self.walks])
        return sum(
            embeddings[positions, walk_indices] * factors[:, :, None]
            for positions, factors in samples
        )

    def _edited(self, probe: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        words = probe.tolist()
        for pos in sorted(
            rng.choice(len(words), self.budgets[len(words)], replace=False),
            reverse=True,
        ):
            words[pos : pos + 1] = ([], [FOREIGN], [FOREIGN, words[pos]])[
                rng.integers(3)
            ]
        return np.array((words + [FOREIGN] * self.size)[: self.size], np.uint32)


class EditIndex:
    """Index of (id, text) items for approximate substring matching by word-level edit distance.

    A short item is indexed as a single probe. A long item is split into several to keep windows short enough for
    the walks to realign. By the pigeonhole principle, at least one probe has no more than its share of the edits.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        max_edit_percent: int,
        target_recall: float,
        min_words: int,
    ) -> None:
        self.max_edit_percent = max_edit_percent
        ids_by_words = defaultdict(list)
        for item_id, text in items:
            words = tuple(_WORD_PATTERN.findall(text.casefold()))
            if len(words) >= max(min_words, 1) and item_id not in ids_by_words[words]:
                ids_by_words[words].append(item_id)
        vocabulary = sorted({word for words in ids_by_words for word in words})
        self.symbols = dict(
            zip(vocabulary, _generate_distinct_symbols(len(vocabulary)))
        )
        self.item_ids = [ids_by_words[words] for words in sorted(ids_by_words)]
        self.items = [self._encode(words) for words in sorted(ids_by_words)]

        probes = []
        for item_idx, item in enumerate(self.items):
            parts = np.array_split(item, -(-len(item) // _MAX_WINDOW_LENGTH))
            probes += zip(
                repeat(item_idx),
                lengths_to_offsets([len(part) for part in parts]),
                parts,
            )
        probes.sort(key=lambda probe: len(probe[2]))
        self.classes = []
        while probes:
            count = sum(
                len(probe[2]) <= _SIZE_RATIO * len(probes[0][2]) for probe in probes
            )
            (item_indices, offsets, parts), probes = (
                zip(*probes[:count]),
                probes[count:],
            )
            size_class = SizeClass(list(parts), max_edit_percent, target_recall)
            self.classes.append((size_class, np.array(item_indices), np.array(offsets)))

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, int, int]]]:
        """Return the (id, edit distance, word count) of every item found in each text."""
        padding = np.full(_MAX_WINDOW_LENGTH, PADDING, np.uint32)
        encoded = [
            self._encode(_WORD_PATTERN.findall(text.casefold())) for text in texts
        ]
        symbols = np.concatenate(
            [padding, *(part for words in encoded for part in (words, padding))]
        )
        bounds = len(padding) + lengths_to_offsets(
            [len(words) + len(padding) for words in encoded]
        )
        oov_counts = lengths_to_offsets(
            (symbols == FOREIGN) | (symbols == PADDING)
        ).astype(np.int32)

        candidates = [np.empty(0, np.int64)]
        for size_class, item_indices, offsets in self.classes:
            for probe_indices, starts in size_class.candidates(symbols, oov_counts):
                item_starts = np.maximum(
                    starts - offsets[probe_indices],
                    bounds[np.searchsorted(bounds, starts, "right") - 1],
                )
                candidates.append(
                    np.unique(item_indices[probe_indices] * len(symbols) + item_starts)
                )
        item_indices, item_starts = np.divmod(
            np.unique(np.concatenate(candidates)), len(symbols)
        )

        matches = [[] for _ in texts]
        for item_idx, first, count in zip(
            *np.unique(item_indices, return_index=True, return_counts=True)
        ):
            item = self.items[item_idx]
            for text_idx, distance in self._verify(
                item, item_starts[first : first + count], symbols, bounds
            ).items():
                matches[text_idx] += [
                    (item_id, distance, len(item))
                    for item_id in self.item_ids[item_idx]
                ]
        return matches

    def _encode(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(
            map(self.symbols.get, words, repeat(FOREIGN)), np.uint32, len(words)
        )

    def _verify(
        self,
        item: np.ndarray,
        starts: np.ndarray,
        symbols: np.ndarray,
        bounds: np.ndarray,
    ) -> dict[int, int]:
        """Return each text's minimum edit distance near the sorted candidate `starts`, if within the edit budget."""
        budget = len(item) * self.max_edit_percent // 100
        slack = len(item) // 2 + 2 * budget
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        # Adjacent windows find the same match, so round and deduplicate the start positions before verifying.
        starts, first = np.unique(
            starts - (starts - bounds[text_indices]) % (budget + 1), return_index=True
        )
        text_indices = text_indices[first]
        window_offsets = np.arange(-slack, len(item) + slack + budget)
        min_distances: dict[int, int] = {}
        chunk_size = max(1, _CELLS_PER_STEP // len(window_offsets))
        for i in range(0, len(starts), chunk_size):
            chunk_texts = text_indices[i : i + chunk_size]
            positions = starts[i : i + chunk_size, None] + window_offsets
            positions = np.clip(
                positions,
                bounds[chunk_texts, None] - 1,
                bounds[chunk_texts + 1, None] - 1,
            )
            distances = substring_distances(item, symbols[positions])
            for text_idx, distance in zip(
                chunk_texts[distances <= budget].tolist(),
                distances[distances <= budget].tolist(),
            ):
                min_distances[text_idx] = min(
                    distance, min_distances.get(text_idx, distance)
                )
        return min_distances


def _generate_distinct_symbols(count: int) -> list[int]:
    """Return distinct pseudorandom 32-bit values, excluding `PADDING` and `FOREIGN`."""
    unique_hashes = dict.fromkeys(
        mix64(mix64(np.arange(1, 2 * count + 9, dtype=np.uint64)))
        .astype(np.uint32)
        .tolist()
    )
    return [symbol for symbol in unique_hashes if symbol not in (PADDING, FOREIGN)][
        :count
    ]
