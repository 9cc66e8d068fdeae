"""Multi-index Hamming join of b-bit MinHash signatures that avoids enumerating pairs within dense clusters.

A signature has 24 chunks of six 8-bit symbols, and the Hamming distance is the number of symbols that differ.
By the pigeonhole principle, two signatures within ``RADIUS`` have a chunk with at most one mismatch. Each chunk
is indexed once per symbol position, with that position masked, so the two are guaranteed to share a key.
The false negative rate is about 1 in 9,000 at Jaccard similarity 0.8, and 1 in 35 million at 0.85.

The join returns a cover rather than a list of pairs: every signature is assigned to a cluster (``family``), and
any two within the radius share either a cluster or a cross-cluster tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from epispark.functions.columns import alias_columns
from epispark.llm.arrays import (
    Batches,
    Ragged,
    mix_hash,
    odd_multipliers,
    rebatch_by_key,
)
from epispark.llm.frames import repartition_and_sort
from epispark.operators.keys import keep_top_n
from epispark.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_aggregates,
)

CHUNKS, SYMBOLS_PER_CHUNK = 24, 6
RADIUS = 2 * CHUNKS - 1

# These settings only affect how the work is partitioned, not which pairs are covered.
_CLUSTER_RADIUS = 2 * RADIUS
_MAX_CANDIDATE_CENTERS = 3
_SIGNATURES_PER_SLICE = 1_000
_PAIR_BATCH_SIZE = 20_000


def compute_signatures(sets: Ragged) -> pa.Array:
    """Compute the MinHash signature of each set of 64-bit hashes, one integer per chunk. Empty sets have no chunks."""
    is_nonempty = sets.lengths > 0
    hashes = (sets.values >> 32).astype(np.uint32)
    starts = sets.offsets[:-1][is_nonempty]
    symbols = np.zeros((len(starts), CHUNKS, 8), np.uint8)
    for index, multiplier in enumerate(
        odd_multipliers(CHUNKS * SYMBOLS_PER_CHUNK).astype(np.uint32)
    ):
        chunk, position = divmod(index, SYMBOLS_PER_CHUNK)
        symbols[:, chunk, position] = (
            np.minimum.reduceat(hashes * multiplier, starts) * multiplier
        ) >> 24
    return Ragged(
        symbols.view("<i8").ravel(), CHUNKS * np.append(0, np.cumsum(is_nonempty))
    ).to_lists()


def distance(left: str, right: str) -> Column:
    """Return the Hamming distance, in symbols, between two signature columns."""
    low_mask, high_mask = (int(byte * SYMBOLS_PER_CHUNK, 16) for byte in ("7f", "80"))
    mismatches = (
        f"bit_count(((((a ^ b) & {low_mask}) + {low_mask}) | (a ^ b)) & {high_mask})"
    )
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> {mismatches}), 0, (total, n) -> total + n)"
    )


def index_keys(nodes: DataFrame) -> DataFrame:
    """Explode signatures into (``node``, ``key``) rows. A key packs a masked chunk, its index and the masked position."""
    chunk_bits = 8 * SYMBOLS_PER_CHUNK
    keys = (
        expr(
            f"shiftleft(bigint(number * 8 + {position}), {chunk_bits}) | (chunk & ~shiftleft(255L, {8 * position}))"
        )
        for position in range(SYMBOLS_PER_CHUNK)
    )
    chunks = nodes.select("node", posexplode("signature").alias("number", "chunk"))
    return chunks.select("node", explode(array(*keys)).alias("key"))


def find_shared_keys(nodes: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the index entries whose key is shared by multiple nodes, with the node count as ``bucket_size``."""
    return with_group_aggregates(
        index_keys(nodes), ["key"], {"bucket_size": count("*")}, hot
    ).where("bucket_size > 1")


def find_candidate_centers(entries: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the top candidate cluster centers (``head``) from each node's buckets, ranked by ``preference``.

    Candidates are ranked by centrality, the sum of their bucket sizes, which favors an original over its copies.
    """
    centrality = entries.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    center_agg = {"leader": F.max(struct("centrality", "node"))}
    centers = with_group_aggregates(
        entries.join(centrality, "node"), ["key"], center_agg, hot
    ).select("node", "leader")
    top_centers = keep_top_n(
        centers.distinct(),
        ["node"],
        [desc("leader")],
        _MAX_CANDIDATE_CENTERS,
        "preference",
    )
    return top_centers.select("node", col("leader.node").alias("head"), "preference")


def assign_clusters(nodes: DataFrame, centers: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``centers`` a ``family``: its best center within ``_CLUSTER_RADIUS``, or else itself."""
    center_signatures = nodes.select(
        *alias_columns(head="node", head_signature="signature")
    )
    candidates = centers.join(nodes.select("node", "signature"), "node")
    joined = salted_join(
        candidates,
        center_signatures,
        "head",
        spread_by="node",
        hot=find_hot_keys(centers, ["head"]),
    )
    is_within_radius = distance("signature", "head_signature") <= _CLUSTER_RADIUS
    best_center = min_by("head", when(is_within_radius, col("preference")))
    return joined.groupBy("node").agg(
        coalesce(best_center, col("node")).alias("family")
    )


def build_cross_cluster_tiles(
    entries: DataFrame, members: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return (``node``, ``tile``) rows such that nodes within ``RADIUS`` in different clusters share a tile.

    ``members`` provides each node's ``signature``, ``family`` and ``block``, and a tile is a subset of two blocks.
    Within a bucket, only nodes outside the largest cluster are compared with the rest.
    """
    clustered = entries.join(members.select("node", "family", "family_size"), "node")
    clustered = with_group_aggregates(
        clustered, ["key"], {"main": F.max(struct("family_size", "family"))}, hot
    )
    in_minor_cluster = col("family") != col("main.family")
    mixed_buckets = with_group_aggregates(
        clustered, ["key"], {"outsiders": count_if(in_minor_cluster)}, hot
    ).where("outsiders > 0")
    slice_counts = (
        ceil(col(size_column) / _SIGNATURES_PER_SLICE)
        for size_column in ("outsiders", "bucket_size")
    )
    tiled = assign_comparison_tiles(
        mixed_buckets, "key", in_minor_cluster, *slice_counts
    )
    tiled = tiled.join(members.select("node", "family", "block", "signature"), "node")
    return (
        repartition_and_sort(tiled, ["tile"], desc("is_chosen"))
        .mapInArrow(_find_similar_blocks, "node long, tile long")
        .distinct()
    )


def assign_comparison_tiles(
    rows: DataFrame,
    key: str,
    is_chosen: Column,
    n_query_slices: Column,
    n_target_slices: Column,
) -> DataFrame:
    """Assign nodes to bounded-size tiles so each query node (``is_chosen``) is paired with every node with its ``key``.

    Query nodes are hashed into ``n_query_slices`` and all nodes into ``n_target_slices``. A tile is one slice of each.
    """

    def build_tile(query_slice: Column, target_slice: Column, is_query: bool) -> Column:
        return struct(
            *alias_columns(
                tile=xxhash64(key, query_slice, target_slice), is_chosen=lit(is_query)
            )
        )

    node_query_slice, node_target_slice = (
        pmod(xxhash64("node"), n) for n in (n_query_slices, n_target_slices)
    )
    target_tiles = transform(
        sequence(lit(0), n_query_slices - 1),
        lambda slice_id: build_tile(slice_id, node_target_slice, False),
    )
    query_tiles = transform(
        sequence(lit(0), n_target_slices - 1),
        lambda slice_id: build_tile(node_query_slice, slice_id, True),
    )
    return rows.select(
        "node",
        inline(
            when(is_chosen, concat(target_tiles, query_tiles)).otherwise(target_tiles)
        ),
    )


def _find_similar_blocks(batches: Batches) -> Batches:
    for rows, offsets in rebatch_by_key(batches, "tile"):
        symbols = (
            rows["signature"].flatten().to_numpy().view(np.uint8).reshape(len(rows), -1)
        )
        node, cluster, block = (
            rows[name].to_numpy() for name in ("node", "family", "block")
        )
        block = mix_hash(block.view(np.uint64)).view(np.int64)
        is_chosen = np.asarray(rows["is_chosen"])
        assignments = set()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            target_start = start + np.count_nonzero(is_chosen[start:end])
            batch_size = 1 + _PAIR_BATCH_SIZE // (end - start)
            for query_start in range(start, target_start, batch_size):
                queries = slice(
                    query_start, min(query_start + batch_size, target_start)
                )
                distances = (
                    (symbols[queries, None] != symbols[target_start:end])
                    .view(np.uint8)
                    .sum(axis=2, dtype=np.uint8)
                )
                left, right = np.nonzero(
                    (distances <= RADIUS)
                    & (cluster[queries, None] != cluster[target_start:end])
                )
                tiles = (
                    block[query_start + left] + block[target_start + right]
                ).tolist()
                assignments.update(
                    zip(node[query_start + left].tolist(), tiles),
                    zip(node[target_start + right].tolist(), tiles),
                )
        if assignments:
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*assignments)],
                ["node", "tile"],
            )
