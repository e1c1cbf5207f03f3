"""Detect and redact credentials using known patterns and sliding-window entropy.

All logic is built from per-row column expressions, so there is no shuffle. Offsets are 0-based code point
positions, and span ends are exclusive.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_repeat,
    col,
    concat,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gridlens.llm.expressions import (
    nested_literal,
    let,
    index_range,
    prefix_scan,
    text_or_empty,
)

BASE_KINDS = ("assign", "access", "hex")

# Known patterns: an assignment to a credential-like name, a cloud access key id and a long hexadecimal number.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_NUMBER = r"[0-9a-f]{16,}"


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags a run of `alphabet` characters if any `window`-length substring reaches `min_bits` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        escaped = "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet)
        return f"(?<![{escaped}])[{escaped}]{{{self.window},}}"


# The thresholds are about one standard deviation below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.1),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.1,
    ),
)

# High-entropy false positives: numbers, placeholders, alphabets, and identifiers or paths made of words.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"(?i)example|placeholder|changeme|dummy|sample",
    r"(?i)abcdefgh|01234567",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-])++$",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a `secrets` array with each finding's `start`, `end`, `kind` and `value_start`, ordered by start, then kind.

    `BASE_KINDS` are known patterns, matched leftmost-first without overlap within a kind. An assignment's span
    includes the name, and its value begins at `value_start`. Each of `classes` flags entire high-entropy runs of
    its alphabet, unless the run matches an `allowlist` pattern. Different kinds may overlap, and known patterns
    are never suppressed. Texts are scanned in full regardless of length. Null or empty text has no findings,
    duplicate rows get the same findings, and empty input produces empty output.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), classes, allowlist))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Replace the values `scan_secrets` detects in `text` with `replacement`, merging overlapping or adjacent ones.

    No rows are dropped. Text with no findings, including null, is unchanged.
    """

    def redact(spans: Column) -> Column:
        value_spans = sort_array(
            transform(spans, lambda span: array(span["value_start"], span["end"]))
        )
        redacted = let(
            value_spans,
            lambda ranges: array_join(
                _text_outside_spans(col("text"), ranges), replacement
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text", let(secret_spans(text_or_empty(), classes, allowlist), redact)
    )


def secret_spans(
    text: Column, classes: Sequence[CharacterClass], allowlist: Sequence[str]
) -> Column:
    def assigned_value_length(match: Column) -> Column:
        return length(regexp_extract(match["value"], _ASSIGNMENT, 2))

    def is_secret(match: Column, char_class: CharacterClass) -> Column:
        is_allowlisted = array_contains(
            array(lit(False), *(match["value"].rlike(rule) for rule in allowlist)), True
        )
        threshold = char_class.min_bits
        return ~is_allowlisted & (
            max_window_entropy(match["value"], char_class, enough=threshold)
            >= threshold
        )

    matches_by_kind = {
        "assign": F.filter(
            _find_matches(text, _ASSIGNMENT),
            lambda match: assigned_value_length(match) >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        "access": _find_matches(text, _ACCESS_KEY),
        "hex": _find_matches(text, _HEX_NUMBER),
        **{
            char_class.kind: F.filter(
                _find_matches(text, char_class.pattern),
                lambda match: is_secret(match, char_class),
            )
            for char_class in classes
        },
    }

    def build_span(match: Column, rank: int, kind: str) -> Column:
        value_start = (
            match["end"] - assigned_value_length(match)
            if kind == "assign"
            else match["start"]
        )
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
            "value_start": value_start,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    ranked_spans = [
        transform(matches_by_kind[kind], lambda match: build_span(match, rank, kind))
        for rank, kind in enumerate(matches_by_kind)
    ]
    return transform(
        sort_array(concat(*ranked_spans)), lambda span: span.dropFields("rank")
    )


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run of the class's alphabet.

    A window of w characters with counts c has entropy log w - sum(c log c) / w. Each step removes one character
    from the counts and adds another, updating two terms of the sum. Terms are fixed-point integers (billionths),
    so rounding error does not accumulate. Counting stops early at the first window with at least `enough` bits.
    """
    window, scale = char_class.window, 1e9
    terms = [
        round(count * math.log2(max(count, 1)) * scale) for count in range(window + 1)
    ]
    term_deltas = nested_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<long>"
    )

    def entropy_bits(state: Column) -> Column:
        return math.log2(window) - state["lowest"] / scale / window

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        lower_count = state["counts"][symbol] + min(delta, 0)
        counts = transform(
            state["counts"],
            lambda count, i: when(i == symbol, count + delta).otherwise(count),
        )
        return state.withField("counts", counts).withField(
            "total", state["total"] + delta * term_deltas[lower_count]
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, pos: Column) -> Column:
            def update_minimum(updated: Column) -> Column:
                min_total = when(
                    pos >= window, least(updated["lowest"], updated["total"])
                ).otherwise(updated["total"])
                return updated.withField("lowest", min_total)

            after_removal = when(
                pos >= window, update_count(state, symbols[pos - window], -1)
            ).otherwise(state)
            next_state = let(
                let(
                    after_removal,
                    lambda current: update_count(current, symbols[pos], 1),
                ),
                update_minimum,
            )
            return when(
                (pos >= window) & (entropy_bits(state) >= enough), state
            ).otherwise(next_state)

        zero = lit(0).cast("long")
        counts = array_repeat(lit(0), len(char_class.alphabet) + 1)
        initial_state = struct(
            counts.alias("counts"), zero.alias("total"), zero.alias("lowest")
        )
        return aggregate(
            index_range(0, size(symbols)), initial_state, advance_window, entropy_bits
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(char_class.alphabet), char)
    )
    return let(symbols, scan_windows)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of each match. Offsets are prefix sums of the match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return when(size(values) > 0, zip_with(values, ends, build_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted [start, end] pairs, which may overlap."""
    starts = concat(
        array(lit(0)), prefix_scan(transform(spans, lambda span: span[1]), greatest)
    )
    ends = concat(transform(spans, lambda span: span[0]), array(length(text)))
    gaps = zip_with(starts, ends, lambda start, end: index_range(start, end))
    retained_gaps = F.filter(
        gaps, lambda gap, i: (size(gap) > 0) | (i == 0) | (i == size(spans))
    )
    return let(
        split(text, ""),
        lambda chars: transform(
            retained_gaps,
            lambda gap: array_join(transform(gap, lambda pos: chars[pos]), ""),
        ),
    )
