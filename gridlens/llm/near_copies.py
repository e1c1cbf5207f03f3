"""Group near-duplicate documents using b-bit MinHash candidates verified against their full shingle sets.

No step materializes all pairs in a group:

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes with the same LSH band key share a bucket, whose most connected node is its leader. Buckets with the
   same leader are merged, so a cluster of duplicates is shuffled once rather than once per band.
3. Every node is compared with one hub, the most connected of its leaders. This links most of a cluster with one
   comparison per node. Large clusters are salted, and the hub's shingle set is replicated for each salt value.
4. A bucket whose members have different hubs is split into blocks of bounded size. Each pair of blocks that
   may contain a new edge is one task, which returns only edges that merge components. Oversized buckets are first
   pruned of members that share too few shingles with all other members combined to match any of them.
5. The connected components of all edges are the groups.

Joins that carry texts, shingle sets or bands use sort-merge hints because both sides grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from gridlens.llm.batches import lengths_to_offsets, limit_arrow_batch_size
from gridlens.llm.components import find_connected_components
from gridlens.llm.expressions import index_range, text_or_empty
from gridlens.llm.minhash import MinHash
from gridlens.llm.tables import persist_with_row_ids, persist_to_scratch

_OUTPUT_COLUMNS = ("n_shingles", "component_id", "kept")
# Per-member overhead added to the shingle count when sizing blocks; also bounds the members per block.
_MEMBER_WEIGHT = 500

# Reference query for the groups at 85% Jaccard similarity of 3-word shingles. Not designed to scale.
NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 1 OR lead(word, 2) OVER onwards IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def group_near_copies(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest `doc_id` in the connected component) and `kept`.

    `kept` marks one row per group: the one with the smallest id, or the first if that id is duplicated. Null ids
    sort last, so `component_id` is null only if all ids in the group are. Text that is null or has no words has
    no shingles and forms its own group. Empty input returns no rows, and text is never truncated. Each task
    holds about twice `block_shingles` shingles; this setting does not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sketched = docs.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("doc"), minhash.sketch(text_or_empty()).alias("sketch")
    )
    sketches = persist_with_row_ids(
        sketched.select("doc", "sketch.*"), "row", "sketches"
    )

    distinct_sets = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    nodes = persist_to_scratch(distinct_sets, "nodes")
    node_bands = sketches.select(col("row").alias("node"), "bands").join(
        nodes.hint("merge"), "node", "semi"
    )
    candidates = _bucket_members(node_bands)
    shingle_sets = _candidate_shingle_sets(candidates, sketches, minhash)
    members = _merge_buckets_by_leader(candidates, shingle_sets)
    hub_edges = _find_hub_edges(members, shingle_sets, minhash, block_shingles)
    edges = hub_edges.unionByName(
        _find_cross_hub_edges(members, shingle_sets, hub_edges, minhash, block_shingles)
    )

    groups = nodes.join(find_connected_components(edges), "node", "left").select(
        "digest", coalesce("root", "node").alias("group")
    )
    grouped = sketches.select("row", "doc.doc_id", "digest").join(
        groups, "digest", "left"
    )
    grouped = persist_to_scratch(
        grouped.select("row", "doc_id", coalesce("group", "row").alias("group")),
        "groups",
    )
    representatives = grouped.groupBy("group").agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "row")).alias("first")
    )
    assignments = grouped.join(
        persist_to_scratch(representatives, "firsts"), "group"
    ).select(
        "row",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )
    return sketches.join(assignments.hint("merge"), "row").select(
        "doc.*", *_OUTPUT_COLUMNS
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and bucket `size` for LSH buckets with more than one node."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    fingerprint_aggs = [
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("all"),
    ]
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(*fingerprint_aggs).filter(col("size") > 1)
    )
    distinct_buckets = (
        shared_buckets.groupBy("size", "first", "all")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    return persist_to_scratch(
        node_buckets.join(
            persist_to_scratch(distinct_buckets, "buckets").hint("merge"), "bucket"
        ),
        "members",
    )


def _candidate_shingle_sets(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each candidate node's signature, shingles and `company` (the sum of its bucket sizes)."""
    connectivity = (
        members.groupBy("node").agg(F.sum("size").alias("company")).hint("merge")
    )
    texts = sketches.select(
        col("row").alias("node"), "doc.text", "n_shingles", "signature"
    ).join(connectivity, "node")
    return persist_to_scratch(
        texts.withColumn("shingles", minhash.shingles(col("text"))).drop("text"), "sets"
    )


def _merge_buckets_by_leader(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Re-key each `bucket` by its leader's (`company`, `node`) and deduplicate its members."""
    ranked = members.join(
        shingle_sets.select("node", struct("company", "node").alias("rank")), "node"
    )
    leaders = persist_to_scratch(
        ranked.groupBy("bucket").agg(F.max("rank").alias("leader")), "leaders"
    )
    return persist_to_scratch(
        members.join(leaders, "bucket")
        .select(col("leader").alias("bucket"), "node")
        .distinct(),
        "merged",
    )


def _find_hub_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return the verified edges between nodes and their hubs, salting the join key with `lane`.

    A hub's `company` is an upper bound on its node count, so a salt value gets no more members than a block.
    """
    hubs = (
        members.groupBy("node")
        .agg(F.max("bucket").alias("hub"))
        .filter(col("node") != col("hub.node"))
    )
    n_salts = ceil(col("hub.company") * _MEMBER_WEIGHT / block_shingles)
    salted = hubs.select(
        "node",
        col("hub.node").alias("other"),
        pmod(xxhash64("node"), n_salts).alias("lane"),
    )
    node_sets = shingle_sets.select("node", "signature", "shingles").hint("merge")
    replicated_hubs = (
        salted.select("other", "lane")
        .distinct()
        .join(node_sets.toDF("other", "hub_signature", "hub_shingles"), "other")
    )
    pairs = salted.join(node_sets, "node").join(
        replicated_hubs.hint("merge"), ["other", "lane"]
    )
    passes_prefilter = (
        minhash.estimate(col("signature"), col("hub_signature")) >= minhash.min_estimate
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    is_match = when(
        passes_prefilter,
        minhash.is_link(intersection_size, size("shingles") + size("hub_shingles")),
    )
    return persist_to_scratch(pairs.filter(is_match).select("node", "other"), "spokes")


def _find_cross_hub_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    hub_edges: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Return edges between the hubs of matching nodes that share a bucket.

    Members of a bucket's main hub are already connected. They are assigned to the last blocks, which are paired
    with the other blocks but not with each other.
    """
    hubs = shingle_sets.join(hub_edges, "node", "left").select(
        "node", coalesce("other", "node").alias("hub"), "n_shingles"
    )
    member_hubs = members.select(col("bucket.node").alias("bucket"), "node").join(
        hubs, "node"
    )
    multi_hub_buckets = _find_multi_hub_buckets(member_hubs, block_shingles)
    oversized_buckets = multi_hub_buckets.filter(col("main_blocks") > 0).select(
        "bucket", "smallest"
    )
    if oversized_buckets.count():
        unmatchable = _find_unmatchable_members(
            member_hubs.join(oversized_buckets, "bucket"), shingle_sets, minhash
        )
        member_hubs = persist_to_scratch(
            member_hubs.join(unmatchable, ["bucket", "node"], "anti"), "linkable"
        )
        multi_hub_buckets = _find_multi_hub_buckets(member_hubs, block_shingles)

    is_main = col("hub") == col("main_hub")
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    block = when(is_main, open_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, open_blocks)
    )
    paired_blocks = index_range(
        0, when(is_main, open_blocks).otherwise(open_blocks + col("main_blocks"))
    )
    # A task compares all of its members, so a block paired with other blocks needs no self-pair.
    paired_blocks = when(
        col("main_blocks") > 0, array_remove(paired_blocks, block)
    ).otherwise(paired_blocks)
    assignments = member_hubs.join(multi_hub_buckets, "bucket")
    assignments = assignments.select(
        "bucket",
        "node",
        "hub",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    tile_key = struct(
        "bucket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    tiles = assignments.join(shingle_sets.hint("merge"), "node").select(
        tile_key.alias("tile"), "hub", "signature", "shingles"
    )

    def find_tile_edges(tile_members: pa.Table) -> pa.Table:
        edges = np.array(_find_spanning_edges(tile_members, minhash), np.int64).reshape(
            -1, 2
        )
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "node long, other long")


def _find_multi_hub_buckets(member_hubs: DataFrame, block_shingles: int) -> DataFrame:
    """Return multi-hub buckets with their `smallest` set size and block counts for the `main_hub` and the rest."""
    weight = F.sum(col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    hub_weights = member_hubs.groupBy("bucket", "hub").agg(
        weight, F.min("n_shingles").alias("smallest")
    )
    bucket_weights = hub_weights.groupBy("bucket").agg(
        F.max(struct("weight", "hub")).alias("main"),
        F.sum("weight").alias("all"),
        F.min("smallest").alias("smallest"),
    )
    is_oversized = col("all") > block_shingles
    multi_hub_buckets = bucket_weights.filter(col("all") > col("main.weight")).select(
        "bucket",
        "smallest",
        when(is_oversized, col("main.hub")).alias("main_hub"),
        when(is_oversized, ceil(col("main.weight") / block_shingles))
        .otherwise(0)
        .alias("main_blocks"),
        ceil((col("all") - col("main.weight")) / block_shingles).alias("open_blocks"),
    )
    return persist_to_scratch(multi_hub_buckets, "unsettled")


def _find_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members whose upper bound on Jaccard similarity within their bucket is below the threshold.

    The bound assumes the smallest possible set containing every shingle that the member shares with any other.
    """
    member_sets = members.join(
        shingle_sets.select("node", "shingles").hint("merge"), "node"
    )
    member_cols = ("node", "n_shingles", "smallest")
    by_shingle = member_sets.withColumn("shingle", explode("shingles")).groupBy(
        "bucket", "shingle"
    )
    shingle_counts = by_shingle.agg(
        count("*").alias("holders"), *(F.max(name).alias(name) for name in member_cols)
    )
    unshared_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("bucket", *member_cols)
        .count()
    )
    max_intersection = col("n_shingles") - col("count")
    can_match = minhash.is_link(
        max_intersection, col("n_shingles") + greatest("smallest", max_intersection)
    )
    return unshared_counts.filter(~can_match).select("bucket", "node")


def _find_spanning_edges(members: pa.Table, minhash: MinHash) -> list[tuple[int, int]]:
    """Return the edges that merge components, comparing each member with earlier members of other components.

    Pairs are prefiltered by estimated similarity and then verified on their full shingle sets.
    """
    groups = members["hub"].to_numpy().copy()
    signatures = (
        members["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(groups), -1)
    )
    shingle_lists = members["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    encoded = shingle_lists.flatten().dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
    edges = []
    for member in range(1, len(groups)):
        candidates = np.flatnonzero(groups[:member] != groups[member])
        candidates = candidates[
            minhash.estimates(signatures[member], signatures[candidates])
            >= minhash.min_estimate
        ]
        if not len(candidates):
            continue
        last_seen_in[shingle_sets[member]] = member
        is_shared = (
            last_seen_in[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            == member
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for group in set(
            groups[
                candidates[
                    minhash.is_link(
                        intersection_sizes, sizes[candidates] + sizes[member]
                    )
                ]
            ].tolist()
        ):
            edges.append((group, int(groups[member])))
            groups[groups == group] = groups[member]
    return edges
