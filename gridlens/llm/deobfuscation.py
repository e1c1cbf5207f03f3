"""Deobfuscate text that uses leetspeak, inserted separators or repeated letters.

Obfuscation is modelled as a noisy channel: each character is either unchanged, a substitution for a similar-looking
letter, or an insertion. The Viterbi algorithm finds the decoding that minimises the channel cost plus the cost under
a character trigram model. Two consecutive unambiguous characters determine the model state, so decoding only the
segments between such pairs is equivalent to decoding the full lattice.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridlens.llm.batches import limit_arrow_batch_size
from gridlens.llm.expressions import text_or_empty

# Leetspeak substitutions: the letters that each digit or punctuation character may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
SEPARATORS = " .-_~"

# Channel costs in nats. Deleting a character also saves its model cost, so collapsing an ordinary double letter
# needs a high penalty. In a run of single characters the deletion cost is negative, to penalise keeping a separator.
_LOOKALIKE_COST = 2.0
_DOUBLED, _STRETCHED, _SPACER, _SPACED_OUT = range(1, 5)
_DROP_COSTS = {_DOUBLED: 8.0, _STRETCHED: 1.5, _SPACER: 1.5, _SPACED_OUT: -3.0}

# Model vocabulary: whitespace, non-uppercase ASCII, lowercase Latin-1 letters and one out-of-vocabulary symbol.
_ALPHABET = (
    " "
    + string.ascii_lowercase
    + string.digits
    + string.punctuation
    + "".join(map(chr, range(0xDF, 0x100)))
)
_NUM_SYMBOLS = len(_ALPHABET) + 1
_CHARACTERS = [chr(code) for code in range(256)] + ["ā"]
_CODE_TO_SYMBOL = np.array(
    [0 if c.isspace() else _ALPHABET.find(c) % _NUM_SYMBOLS for c in _CHARACTERS],
    np.int32,
)
_IS_LETTER = np.array([c.isalpha() and c in _ALPHABET for c in _CHARACTERS])
_IS_LOOKALIKE = np.array([c in LOOKALIKES for c in _CHARACTERS])
_IS_SEPARATOR = np.array([c in SEPARATORS for c in _CHARACTERS])
_IS_WORDLIKE = np.array([c.isalpha() for c in _CHARACTERS]) | _IS_LOOKALIKE
_BOUNDARY_PADDING = "\n\n"
_MAX_CACHED_LENGTH = 32


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character trigram model on the lowercased texts and return its negative log-probabilities in nats.

    Each task emits one count per distinct trigram. N-gram orders are combined by Witten-Bell interpolation, so
    unseen trigrams have a high but finite cost. An empty corpus gives a uniform distribution.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**3, np.int64)
        for batch in batches:
            symbols = _CODE_TO_SYMBOL[
                _to_code_points(
                    _BOUNDARY_PADDING.join(
                        ["", *filter(None, batch["text"].to_pylist()), ""]
                    ).lower()
                )
            ]
            counts += np.bincount(
                (symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS
                + symbols[2:],
                minlength=_NUM_SYMBOLS**3,
            )
        seen = np.flatnonzero(counts)
        yield pa.record_batch([seen, counts[seen]], names=["trigram", "n"])

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_trigrams, "trigram long, n long"
    )
    totals = partial_counts.groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    trigrams = np.zeros(_NUM_SYMBOLS**3)
    trigrams[totals["trigram"].to_numpy()] = totals["n"].to_numpy()
    trigrams = trigrams.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        n_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (counts + n_distinct * probs) / (
            counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


def deobfuscate_text(text: Column, model: np.ndarray) -> Column:
    """Return the most likely decoding of `text`, lowercased. Null becomes an empty string."""

    def deobfuscate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = make_decoder(model)
        for texts in batches:
            yield pa.array(
                [decode(raw_text or "") for raw_text in texts.to_pylist()], pa.string()
            )

    return arrow_udf(deobfuscate_batches, "string")(text)


def make_decoder(model: np.ndarray) -> Callable[[str], str]:
    """Return a function that deobfuscates one text, caching the results for short segments."""
    costs = memoryview(model)
    decode_cached = lru_cache(1 << 17)(
        lambda segment, drop_types: viterbi_decode(segment, drop_types, costs)
    )

    def decode(text: str) -> str:
        text = _BOUNDARY_PADDING + text.lower() + _BOUNDARY_PADDING
        drop_types, ambiguous = _build_lattice(_to_code_points(text))
        gaps = np.flatnonzero(np.diff(ambiguous) > 2)
        starts = np.append(ambiguous[:1], ambiguous[gaps + 1])
        ends = np.append(ambiguous[gaps], ambiguous[-1:]) + 1
        parts, prev_end = [], 2
        for start, end in zip(starts.tolist(), ends.tolist()):
            segment = text[start - 2 : end + 2], drop_types[start - 2 : end + 2]
            decoded = (
                decode_cached(*segment)
                if end - start <= _MAX_CACHED_LENGTH
                else viterbi_decode(*segment, costs)
            )
            parts += text[prev_end:start], decoded
            prev_end = end
        return "".join(parts) + text[prev_end:-2]

    return decode


def viterbi_decode(segment: str, drop_types: bytes, costs: memoryview) -> str:
    """Return the minimum-cost decoding of `segment`, excluding the two context characters at each end.

    Each state encodes the last two emitted symbols and maps to a cost and a (previous, character) backpointer.
    """
    symbols = _CODE_TO_SYMBOL[_to_code_points(segment)].tolist()
    paths = {symbols[0] * _NUM_SYMBOLS + symbols[1]: (0.0, None)}
    for pos in range(2, len(segment)):
        arcs = [(segment[pos], symbols[pos], 0.0)]
        if pos < len(segment) - 2:
            arcs += [
                (letter, _ALPHABET.index(letter), _LOOKALIKE_COST)
                for letter in LOOKALIKES.get(segment[pos], "")
            ]
        drop_cost = _DROP_COSTS.get(drop_types[pos])
        next_paths = (
            {
                state: (cost + drop_cost, backpointer)
                for state, (cost, backpointer) in paths.items()
            }
            if drop_cost
            else {}
        )
        for state, (cost, backpointer) in paths.items():
            for character, symbol, arc_cost in arcs:
                total = cost + arc_cost + costs[state * _NUM_SYMBOLS + symbol]
                next_state = state % _NUM_SYMBOLS * _NUM_SYMBOLS + symbol
                if next_state not in next_paths or total < next_paths[next_state][0]:
                    next_paths[next_state] = total, (backpointer, character)
        paths = next_paths
    backpointer, decoded = min(paths.values(), key=lambda path: path[0])[1], []
    while backpointer:
        backpointer, character = backpointer
        decoded.append(character)
    return "".join(reversed(decoded[2:]))


def _to_code_points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.int32), 256)


def _build_lattice(codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return each character's drop type (0 if it cannot be an insertion) and the ambiguous positions.

    Any separator can be dropped between two single characters; a non-space separator can also be dropped within a word.
    Only words that contain a letter are decoded, so numbers and runs of punctuation are left unchanged.
    """
    is_letter = _IS_LETTER[codes]
    is_lookalike = _IS_LOOKALIKE[codes]
    is_wordlike = _IS_WORDLIKE[codes]
    is_letterlike = is_letter | is_lookalike
    is_single, is_spacer, is_repeat = np.zeros((3, len(codes)), bool)
    is_single[1:-1] = is_letterlike[1:-1] & ~is_wordlike[:-2] & ~is_wordlike[2:]
    in_word = (is_single[:-2] & is_single[2:]) | (
        is_letterlike[:-2] & is_letterlike[2:] & (codes[1:-1] != ord(" "))
    )
    is_spacer[1:-1] = _IS_SEPARATOR[codes[1:-1]] & in_word
    is_repeat[1:] = is_letterlike[1:] & (codes[1:] == codes[:-1])
    drop_types = is_spacer * np.uint8(_SPACER) + is_repeat * np.uint8(_DOUBLED)
    drop_types[2:-2][is_spacer[2:-2] & (is_spacer[:-4] | is_spacer[4:])] = _SPACED_OUT
    drop_types[1:-1][is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:])] = _STRETCHED

    ambiguous = np.flatnonzero(is_spacer | is_repeat | is_lookalike)
    if is_lookalike.any():
        word_ids = np.cumsum(~(is_letterlike | is_spacer))
        has_letter = np.zeros(word_ids[-1] + 1, bool)
        has_letter[word_ids[is_letter]] = True
        ambiguous = ambiguous[has_letter[word_ids[ambiguous]]]
    return drop_types.tobytes(), ambiguous
