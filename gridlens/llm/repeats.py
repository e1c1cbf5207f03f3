"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A window is the `length` bytes at a given offset in a document. Identical windows share a seed (minimizer), so
the corpus suffix array can be partitioned into one bucket per seed, and consecutive windows with the same seed
are shuffled as a single run of text. A run whose seed occurs once is unique, so its text is never shuffled.
Identical runs are deduplicated before the shuffle, and oversized buckets are repartitioned by longer seeds, up
to the full window. Hashes are only used for partitioning: matches are always verified on the actual bytes.

Buckets emit first occurrences only. Every other window is a later duplicate, which avoids joining results back
to the many copies of a frequent passage.

Word windows use the same algorithm, with all lengths and positions measured in words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from gridlens.llm.batches import (
    lengths_to_offsets,
    indices_within_groups,
    limit_arrow_batch_size,
)
from gridlens.llm.expressions import let, index_range, text_or_empty
from gridlens.llm.suffixes import longest_previous_factors, suffix_array
from gridlens.llm.tables import persist_with_row_ids, persist_to_scratch
from gridlens.llm.windows import ByteWindows, Windows, WordWindows

_FIRST_OCCURRENCE_SCHEMA = "row long, start int, end int, repeated boolean"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    bucket_windows: int = 40_000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs elsewhere.

    With `keep_first`, the first occurrence is kept, ordered by `doc_id` and then by offset. Otherwise all
    occurrences are removed. Null ids sort last, and rows with the same id follow input order. Matches are
    computed on the original input and may overlap, but never cross document boundaries.

    For each row, returns `doc_id`, `n_bytes`, the maximal `removed` byte spans, the `later_copies` that
    `keep_first` removes, `kept_bytes` and `text`, where partially removed characters become U+FFFD. Null
    text is treated as empty, texts under `length` bytes are unchanged, and empty input produces empty output.
    A task sorts about `bucket_windows` suffixes at a time regardless of text length; this does not affect results.

    A long repeated passage with short words or different line breaks may contain no `length`-byte duplicate. If
    `passage_words` is set, the `passages` column lists the maximal 0-based word spans covered by a sequence of
    that many words that also occurs elsewhere. These spans are only reported and affect no other column.
    """
    if length < 1 or bucket_windows < length:
        raise ValueError("length must be positive and bucket_windows at least as large")
    windows_by_kind: dict[str, Windows] = {"bytes": ByteWindows(length)}
    if passage_words is not None:
        if not 1 <= passage_words <= bucket_windows:
            raise ValueError(
                "passage_words must be positive and bucket_windows at least as large"
            )
        # Word windows have larger shuffles, so process them first, while intermediate tables use the least disk.
        windows_by_kind = {"words": WordWindows(passage_words), **windows_by_kind}
    limit_arrow_batch_size(docs.sparkSession)
    binary_docs = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )

    def find_duplicates(kind: str, exclude_first: bool) -> Column:
        first_ranges = coalesce(kind, array())
        window_length = windows_by_kind[kind].length
        retained_ranges = (
            first_ranges
            if exclude_first
            else F.filter(first_ranges, lambda span: ~span["repeated"])
        )
        return _duplicate_spans(
            retained_ranges,
            col(f"windows_of_{kind}") + window_length - 1,
            window_length,
        )

    n_bytes = octet_length("data")
    spans = _with_first_occurrences(
        binary_docs, windows_by_kind, bucket_windows
    ).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        find_duplicates("bytes", keep_first).alias("removed"),
        find_duplicates("bytes", True).alias("later_copies"),
        *(
            [find_duplicates("words", keep_first).alias("passages")]
            if "words" in windows_by_kind
            else []
        ),
        "data",
    )
    retained_slices = _slice_spans(col("data"), _gaps(col("removed"), n_bytes))
    deduped = spans.withColumn(
        "kept_bytes",
        array_join(retained_slices.cast("array<string>"), "").cast("binary"),
    ).drop("data")
    return deduped.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _with_first_occurrences(
    docs: DataFrame, windows_by_kind: Mapping[str, Windows], bucket_windows: int
) -> DataFrame:
    """For each window kind, add the window count `windows_of_<kind>` and the first-occurrence ranges `<kind>`."""
    seed_lengths = {
        kind: _seed_lengths(windows.length) for kind, windows in windows_by_kind.items()
    }
    runs = {
        kind: windows.runs(seed_lengths[kind][0])
        for kind, windows in windows_by_kind.items()
    }
    docs_with_runs = persist_with_row_ids(docs.withColumns(runs), "piece", "runs")
    window_counts = (
        element_at(f"{kind}.offsets", -1).alias(f"windows_of_{kind}")
        for kind in windows_by_kind
    )
    result = docs_with_runs.select("piece", "doc_id", "data", *window_counts)
    initial_columns = {
        "row": col("piece"),
        "start": lit(0),
        "copies": lit(1).cast("long"),
    }
    for kind, windows in windows_by_kind.items():
        segments = docs_with_runs.select(
            "piece", "doc_id", "data", f"{kind}.*"
        ).withColumns(initial_columns)
        tables = _find_first_occurrences(
            segments, windows, seed_lengths[kind][1:], bucket_windows
        )
        first_occurrences = reduce(DataFrame.unionByName, tables)
        ranges = sort_array(collect_list(struct("start", "end", "repeated"))).alias(
            kind
        )
        result = result.join(
            first_occurrences.groupBy(col("row").alias("piece")).agg(ranges),
            "piece",
            "left",
        )
    return result


def _seed_lengths(window_length: int) -> list[int]:
    return sorted(
        {max(1, window_length // 6), window_length - window_length // 12, window_length}
    )


def _persist_with_runs(
    segments: DataFrame, windows: Windows, seed_length: int
) -> DataFrame:
    """Persist text segments with a unique `piece` id and the `offsets` and `seeds` of their runs."""
    segments_with_runs = segments.withColumn("runs", windows.runs(seed_length))
    return persist_with_row_ids(
        segments_with_runs.select(*segments.columns, "runs.*"), "piece", "runs"
    )


def _find_first_occurrences(
    segments: DataFrame,
    windows: Windows,
    next_seed_lengths: Sequence[int],
    bucket_windows: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of first-occurrence window ranges, flagged as `repeated` if they occur again.

    A segment is the `data` at offset `start` of document `row`, and is the earliest of `copies` identical segments.
    """
    run_seeds = segments.select("piece", posexplode("seeds").alias("run", "seed"))
    seed_counts = run_seeds.groupBy("seed").agg(
        count("*").alias("n"), *(F.max(c).alias(c) for c in ("piece", "run"))
    )
    unique_runs = (
        seed_counts.filter(col("n") == 1)
        .groupBy("piece")
        .agg(collect_list("run").alias("lone"))
    )
    annotated = segments.join(
        persist_to_scratch(unique_runs, "lone-runs"), "piece", "left"
    ).withColumn("lone", coalesce("lone", array()))

    yield annotated.select(
        "row",
        "copies",
        col("start").alias("base"),
        inline(_run_window_ranges(col("lone"))),
    ).select(
        "row",
        (col("base") + col("start")).alias("start"),
        (col("base") + col("end")).alias("end"),
        (col("copies") > 1).alias("repeated"),
    )

    runs = persist_to_scratch(
        _deduplicate_shared_runs(annotated, windows), "shared-runs"
    )
    bucket_sizes = runs.groupBy("seed").agg(F.sum("windows").alias("windows"))
    if next_seed_lengths:
        skewed_seeds = persist_to_scratch(
            bucket_sizes.filter(col("windows") > bucket_windows).select("seed"),
            "crowded-seeds",
        )
        if not skewed_seeds.isEmpty():
            reseeded = _persist_with_runs(
                runs.join(skewed_seeds, "seed", "semi").drop("seed", "windows"),
                windows,
                next_seed_lengths[0],
            )
            yield from _find_first_occurrences(
                reseeded, windows, next_seed_lengths[1:], bucket_windows
            )
            runs = runs.join(skewed_seeds, "seed", "anti")

    def process_batch(batch: pa.Table) -> pa.Table:
        return _first_occurrences_by_suffix_array(batch, windows)

    n_batches = (runs.agg(F.sum("windows")).first()[0] or 0) // bucket_windows + 1
    batched_runs = runs.withColumn("batch", pmod(xxhash64("seed"), lit(n_batches)))
    yield persist_to_scratch(
        batched_runs.groupBy("batch").applyInArrow(
            process_batch, _FIRST_OCCURRENCE_SCHEMA
        ),
        "first-windows",
    )


def _run_window_ranges(run_indices: Column) -> Column:
    """Return the `start` and `end` window offsets for each of the given runs in a segment."""
    offsets = col("offsets")
    return transform(run_indices, lambda run: _span(offsets[run], offsets[run + 1]))


def _deduplicate_shared_runs(segments: DataFrame, windows: Windows) -> DataFrame:
    """Deduplicate runs that share a seed, returning each distinct text with its earliest position and copy count."""

    def extract_runs(run_indices: Column) -> Column:
        spans = transform(run_indices, lambda run: _span(*windows.bytes_of(run)))

        def build_run_struct(run: Column, data: Column) -> Column:
            start = col("start") + col("offsets")[run]
            position = struct(
                col("doc_id").isNull().alias("unnamed"),
                "doc_id",
                "row",
                start.alias("start"),
            )
            n_windows = (col("offsets")[run + 1] - col("offsets")[run]).alias("windows")
            return struct(
                col("seeds")[run].alias("seed"),
                data.alias("data"),
                n_windows,
                position.alias("place"),
            )

        return zip_with(run_indices, _slice_spans(col("data"), spans), build_run_struct)

    shared_runs = segments.select(
        "copies",
        inline(let(array_except(index_range(0, size("seeds")), "lone"), extract_runs)),
    )
    grouped = shared_runs.groupBy("seed", "data", "windows")
    deduped = grouped.agg(
        F.min("place").alias("place"), F.sum("copies").alias("copies")
    )
    return deduped.select(
        "seed", "data", "place.doc_id", "place.row", "place.start", "copies", "windows"
    )


def _first_occurrences_by_suffix_array(runs: pa.Table, windows: Windows) -> pa.Table:
    """Find first occurrences in a batch of complete buckets: windows whose LPF is shorter than the window length."""
    # Sort into corpus order so that window indices can serve as positions in the LPF computation.
    runs = runs.sort_by(
        [("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")]
    )
    symbols = windows.symbols(runs["data"].combine_chunks())
    counts = runs["windows"].to_numpy()
    run_bounds = lengths_to_offsets(counts + windows.length - 1)
    window_bytes = windows.length * symbols.itemsize
    run_idx = np.repeat(np.arange(len(counts)), counts)
    offset = indices_within_groups(counts)
    order, lcp = suffix_array(
        symbols.view(np.uint8),
        (run_bounds[run_idx] + offset) * symbols.itemsize,
        window_bytes,
    )
    lpf, source_ranks = longest_previous_factors(order, lcp)

    unique, repeated, later_copy = range(3)
    state = np.where(runs["copies"].to_numpy()[run_idx] > 1, repeated, unique)
    state[order[source_ranks[lpf >= window_bytes]]] = repeated
    state[order[lpf >= window_bytes]] = later_copy
    boundaries = np.flatnonzero((offset == 0) | (state != np.roll(state, 1)))
    sizes = np.diff(boundaries, append=len(state))[state[boundaries] != later_copy]
    boundaries = boundaries[state[boundaries] != later_copy]
    starts = runs["start"].to_numpy()[run_idx[boundaries]] + offset[boundaries]
    return pa.table(
        {
            "row": runs["row"].take(run_idx[boundaries]),
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "repeated": state[boundaries] == repeated,
        }
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _gaps(spans: Column, end: Column) -> Column:
    """Return the complement of sorted, disjoint `spans` within [0, `end`)."""
    gaps = zip_with(
        concat(array(lit(0)), spans["end"]), concat(spans["start"], array(end)), _span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _duplicate_spans(
    retained_ranges: Column, end: Column, window_length: int
) -> Column:
    """Return the maximal spans within [0, `end`) covered by any window outside `retained_ranges`."""
    duplicate_ranges = let(
        retained_ranges, lambda ranges: _gaps(ranges, end - window_length + 1)
    )
    covered_spans = transform(
        duplicate_ranges,
        lambda span: _span(span["start"], span["end"] + window_length - 1),
    )
    return let(
        let(covered_spans, lambda spans: _gaps(spans, end)),
        lambda uncovered: _gaps(uncovered, end),
    )


def _slice_spans(data: Column, spans: Column) -> Column:
    def extract_slices(value: Column) -> Column:
        return transform(
            spans,
            lambda span: substring(
                value, span["start"] + 1, span["end"] - span["start"]
            ),
        )

    return let(data, extract_slices)
