"""Approximate nearest neighbour search over earlier points, avoiding an all-pairs comparison.

Candidates are indexed in a tree of cells, each centred on a sampled pivot. A query descends the tree by
beam search and is compared with every candidate in the leaves it reaches. The tree is stored in DataFrames, so
nothing that scales with the data is collected to the driver, and work per query grows only with tree depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridlens.operators.layout import broadcast_if_small
from gridlens.operators.ranking import top_n_per_group
from gridlens.session import materialize

_POINT_KEYS = ["owner", "epoch"]
_MATCH_SCHEMA = (
    "owner bigint, epoch int, match_owner bigint, match_epoch int, distance double"
)
# Approximate limit on the rows per side (queries and targets) that a task compares at once.
_BLOCK_ROWS = 4096
# Compute distances for this many queries at a time so that they fit in the CPU cache.
_CACHED_ROWS = 64


def find_nearest_earlier_neighbours(
    points: DataFrame, k: int, leaf_size: int = 64, beam: int = 8, fanout: int = 2048
) -> DataFrame:
    """Find each point's `k` approximate nearest neighbours from strictly earlier epochs, or all if fewer exist.

    `points` has a `vector` and is keyed by `owner` and `epoch`. The result adds `match_owner`, `match_epoch`,
    the exact Euclidean `distance` and the rank as `place`. Leaves hold about `leaf_size` points, and a wider
    `beam` improves recall. The search only visits cells that contain an earlier point and scans them in full,
    so every point gets the expected number of matches.
    """
    if beam < k:
        raise ValueError(
            "the beam must be at least as wide as the number of neighbours"
        )
    points = materialize(points.select(*_POINT_KEYS, "vector"), "points")
    num_points = max(points.count(), 1)
    queries = candidates = points.withColumn("cell", lit(0).cast("bigint"))
    # Pivots cannot separate duplicate vectors, and only the earliest `k` of them are ever needed.
    fingerprint = {
        "first_hash": xxhash64("vector"),
        "second_hash": xxhash64(lit(1), "vector"),
    }
    earliest = top_n_per_group(
        candidates.withColumns(fingerprint), list(fingerprint), ["epoch", "owner"], k
    )
    candidates = materialize(earliest.select(candidates.columns), "candidates")
    num_leaves = 1 + num_points / leaf_size
    num_cells = 1
    depth = math.ceil(math.log(num_leaves, fanout))
    for level in range(1, depth + 1):
        candidates, cells = _split_cells(
            points, candidates, num_leaves ** (level / depth) / num_points, num_cells
        )
        routes = _find_nearest_targets(queries, cells, beam, num_cells).select(
            *_POINT_KEYS, col("match_owner").alias("cell")
        )
        queries = materialize(routes, "routes").join(points, _POINT_KEYS)
        num_cells = cells.count()
    return _find_nearest_targets(queries, candidates, k, num_cells)


def _split_cells(
    points: DataFrame, candidates: DataFrame, sample_rate: float, num_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each candidate to a child cell; also return the child cells as targets with their minimum epoch."""
    sample_hash = pmod(xxhash64(*_POINT_KEYS, lit("pivot")), lit(2**53)) / 2**53
    fallback_pivots = (
        top_n_per_group(candidates, ["cell"], [sample_hash], 1)
        .filter(sample_hash >= sample_rate)
        .drop("place")
    )
    pivots = materialize(
        candidates.filter(sample_hash < sample_rate).unionByName(fallback_pivots),
        "pivots",
    )

    assigned = _find_nearest_targets(
        candidates, pivots, 1, num_cells, earlier_only=False
    )
    assigned = materialize(
        assigned.select(
            *_POINT_KEYS, xxhash64("match_owner", "match_epoch").alias("cell")
        ),
        "cells",
    )
    min_epochs = assigned.groupBy(col("cell").alias("owner")).agg(
        F.min("epoch").alias("epoch")
    )
    children = pivots.select(
        "cell", xxhash64(*_POINT_KEYS).alias("owner"), "vector"
    ).join(min_epochs, "owner")
    return assigned.join(points, _POINT_KEYS), children


def _find_nearest_targets(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    num_cells: int,
    earlier_only: bool = True,
) -> DataFrame:
    """Find each query's `k` nearest targets within its cells. Large cells are split into blocks on both sides."""

    def count_blocks(side: Column) -> Column:
        return greatest(ceil(count_if(side) / _BLOCK_ROWS), lit(1))

    is_query = col("is_row")
    combined = queries.withColumn("is_row", lit(True)).unionByName(
        targets.withColumn("is_row", lit(False))
    )
    block_counts = combined.groupBy("cell").agg(
        count_blocks(is_query).alias("row_blocks"),
        count_blocks(~is_query).alias("target_blocks"),
    )

    def assign_blocks(is_own_side: Column, num_blocks: Column) -> Column:
        """Hash a point to one block on its own side and replicate it to every block on the other."""
        own_block = array(pmod(xxhash64(*_POINT_KEYS), num_blocks))
        return explode(
            when(is_own_side, own_block).otherwise(sequence(lit(0), num_blocks - 1))
        )

    def compare(block: pa.Table) -> pa.Table:
        return _compare_blocks(
            block.filter(pc.field("is_row")),
            block.filter(~pc.field("is_row")),
            k,
            earlier_only,
        )

    matches = (
        combined.join(broadcast_if_small(block_counts, num_cells), "cell")
        .withColumn("row_block", assign_blocks(is_query, col("row_blocks")))
        .withColumn("target_block", assign_blocks(~is_query, col("target_blocks")))
        .groupBy("cell", "row_block", "target_block")
        .applyInArrow(compare, _MATCH_SCHEMA)
    )
    return top_n_per_group(
        matches, _POINT_KEYS, ["distance", "match_epoch", "match_owner"], k
    )


def _compare_blocks(
    queries: pa.Table, targets: pa.Table, k: int, earlier_only: bool
) -> pa.Table:
    index_pairs = [np.empty((2, 0), dtype=np.int64)]
    distances = np.empty(0)
    if queries.num_rows and targets.num_rows:
        queries, targets = queries.sort_by("epoch"), targets.sort_by(
            [(name, "ascending") for name in ("epoch", "owner")]
        )
        query_vecs = _to_matrix(queries)
        target_vecs = _to_matrix(targets)
        # Targets are sorted by epoch, so each query's eligible targets form a prefix.
        num_eligible = (
            np.searchsorted(targets["epoch"], queries["epoch"])
            if earlier_only
            else np.full(len(query_vecs), len(target_vecs))
        )
        half_sq_norms = (target_vecs**2).sum(axis=1) / 2
        for start in range(0, len(query_vecs), _CACHED_ROWS):
            batch = slice(start, start + _CACHED_ROWS)
            max_eligible = num_eligible[batch].max()
            # Half the squared distance, minus a per-query constant that does not affect the ranking.
            scores = (
                half_sq_norms[:max_eligible]
                - query_vecs[batch] @ target_vecs[:max_eligible].T
            )
            scores[np.arange(max_eligible) >= num_eligible[batch, None]] = np.inf
            index_pairs += [
                indices + [[start], [0]]
                for indices in _iter_smallest_indices(scores, k)
            ]
    query_index, target_index = np.concatenate(index_pairs, axis=1)
    if len(query_index):
        distances = np.linalg.norm(
            query_vecs[query_index] - target_vecs[target_index], axis=1
        )
    return pa.table(
        {
            **{name: queries[name].take(query_index) for name in _POINT_KEYS},
            **{
                f"match_{name}": targets[name].take(target_index)
                for name in _POINT_KEYS
            },
            "distance": distances,
        }
    )


def _iter_smallest_indices(values: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Yield the (row, column) indices of each row's `k` smallest finite values, one rank at a time."""
    row_indices = np.arange(len(values))
    for _ in range(min(k, values.shape[1])):
        col_indices = values.argmin(axis=1)
        yield np.stack([row_indices, col_indices])[
            :, values[row_indices, col_indices] < np.inf
        ]
        values[row_indices, col_indices] = np.inf


def _to_matrix(block: pa.Table) -> np.ndarray:
    return (
        block["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.num_rows, -1)
    )
