"""Pack documents into training sequences using minimum bin slack bin packing.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns each chunk a sequence and offset,
and `build_sequences` assembles the token ids. Packing uses only chunk lengths, so its tasks never load the ids.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gridlens.llm.batches import (
    to_binary_array,
    indices_within_groups,
    limit_arrow_batch_size,
)
from gridlens.llm.expressions import text_or_empty
from gridlens.llm.tables import (
    persist_with_row_ids,
    persist_to_scratch,
    exclusive_prefix_sums,
)
from gridlens.llm.tokens import ID_TYPE, shared_encoder


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split it into chunks of `capacity` tokens plus a remainder.

    Returns one row per chunk with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and
    `ids` (little-endian uint32). A document that fits in `capacity` is never split. Null or empty text produces
    only `eos_id`. Each row is chunked independently, even if its `doc_id` is null or duplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"], eos_id)
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = indices_within_groups(chunk_counts) * capacity
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    np.diff(bounds),
                    doc_lengths[doc_indices],
                    to_binary_array(ids, bounds),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, pool_pieces: int = 10_000
) -> DataFrame:
    """Bin-pack chunks into sequences, adding `sequence_id` (consecutive from 0) and `offset`.

    Chunks are hash-partitioned into pools of about `pool_pieces`, regardless of document or source, and one task
    packs each pool's lengths. The other columns are shuffled once to join the assignments. Larger pools reduce
    padding slightly but take longer. Equal-length chunks are assigned in input order, so the result is
    deterministic for the same input files. A `length` that is null or outside 1 to `capacity` raises an error.
    Empty input returns no rows.
    """
    payload = chunks.drop("sequence_id", "offset")
    indexed = persist_with_row_ids(
        payload.select(struct("*").alias("piece")), "number", "pieces"
    )
    n_pools = max(1, -(-indexed.count() // pool_pieces))
    pooled = indexed.select(
        pmod(xxhash64("number"), lit(n_pools)).alias("pool"), "number", "piece.length"
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece must have a length of 1 to {capacity}")
        pending_by_length = defaultdict(list)
        for chunk_index in np.argsort(pool["number"].to_numpy())[::-1].tolist():
            pending_by_length[int(lengths[chunk_index])].append(chunk_index)
        windows, offsets = np.empty((2, len(lengths)), np.int64)
        for window, window_lengths in enumerate(
            fill_windows(Counter(lengths.tolist()), capacity)
        ):
            offset = 0
            for length in window_lengths:
                chunk_index = pending_by_length[length].pop()
                windows[chunk_index], offsets[chunk_index] = window, offset
                offset += length
        return pa.table(
            {
                "pool": pool["pool"],
                "number": pool["number"],
                "window": windows,
                "offset": offsets,
            }
        )

    schema = "pool long, number long, window long, offset long"
    # Pools are small but CPU-intensive, so set the partition count explicitly instead of relying on data size.
    packed = persist_to_scratch(
        pooled.repartition(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema),
        "placed",
    )
    window_starts = packed.select(
        "pool", (col("offset") == 0).cast("long").alias("windows")
    )
    sequence_id = (col("before") + col("window")).alias("sequence_id")
    assignments = packed.join(
        exclusive_prefix_sums(window_starts, "pool", "windows"), "pool"
    ).select("number", sequence_id, "offset")
    return indexed.join(assignments.hint("merge"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `capacity`, `n_tokens` and ordered chunk metadata in `pieces`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return grouped.select(
        "sequence_id",
        rpad(
            ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def fill_windows(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[list[int]]:
    """Yield the chunk lengths packed into each window, given the number of chunks of each length.

    Each window starts with the longest remaining chunk, since long chunks are the hardest to fit, and is filled
    as tightly as possible. The same pattern is repeated while enough chunks of those lengths remain.
    """
    remaining = Counter(length_counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = find_closest_subset_sum(
            lengths[: bisect_right(lengths, capacity - longest)],
            remaining,
            capacity - longest,
        )
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield from [sorted(pattern.elements(), reverse=True)] * repeats


def find_closest_subset_sum(
    lengths: list[int], length_counts: Mapping[int, int], target: int
) -> Counter[int]:
    """Return the chunk counts per length whose total is closest to `target` without exceeding it.

    `lengths` must be ascending. Bit s of the `reachable` bitset is set if some subset of the chunks seen so far
    sums to s. Lengths are tried longest first and an exact fit ends the search, saving short chunks for the
    gaps that need them.
    """
    target_mask = (2 << target) - 1
    reachable = 1
    history = []
    for length in reversed(lengths):
        history.append((length, reachable))
        copies = min(length_counts[length], target // length)
        batch_size = 1
        while copies:
            batch_size = min(batch_size, copies)
            reachable |= (reachable << batch_size * length) & target_mask
            copies = copies - batch_size
            batch_size = batch_size * 2
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected
