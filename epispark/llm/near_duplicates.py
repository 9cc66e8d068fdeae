"""Near-duplicate document detection based on the Jaccard similarity of word shingles."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from epispark.functions.columns import alias_columns, row_count
from epispark.llm.arrays import (
    Batches,
    Ragged,
    run_start_mask,
    rechunk_batches,
    rebatch_by_key,
)
from epispark.llm.frames import (
    DOCUMENT_KEYS,
    Materializer,
    repartition_and_sort,
    select_keyed_text,
    unnest_columns,
    scratch_tables,
    join_document_results,
)
from epispark.llm.hamming import (
    assign_clusters,
    index_keys,
    find_candidate_centers,
    find_shared_keys,
    compute_signatures,
    assign_comparison_tiles,
    build_cross_cluster_tiles,
)
from epispark.llm.words import hash_plain_words, hash_shingles
from epispark.operators.graphs import connected_components
from epispark.operators.keys import keep_first
from epispark.operators.skew import (
    HotKeys,
    Transform,
    find_hot_keys,
    salted_join,
    with_group_aggregates,
)
from epispark.sources.workspace import checkpoint

# Fixed per-document overhead, in shingles, so that the block size also limits the number of documents per block.
_DOCUMENT_WEIGHT = 300
_MAX_CELLS_PER_BATCH = 1 << 22


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``min_percent``,
    which must be 80 or higher. Each connected component is identified by its smallest id. Candidates come from
    a Hamming join of MinHash signatures; every edge is verified against the full sets, in tiles of two blocks
    of about ``block_shingles`` each. Identical sets are deduplicated first, and documents connected to their
    cluster center are compared only within their block, so a cluster of close copies takes linear time.

    Text shorter than a shingle counts as one shingle. Text that is null or has no words matches nothing, and
    long text is not truncated. If several rows share the smallest id, ``row_key`` breaks the tie; duplicate
    rows get the same result. Null ids sort last. Empty input returns no rows. Other columns are ignored.
    """
    if not 80 <= min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "the signatures suit similarities of 80 to 100 percent, on shingles of at least one word"
        )
    with scratch_tables(docs.sparkSession, "near-duplicates") as materialize:
        schema = "doc_id long, row_key long, n_shingles long, digest binary, signature array<long>"
        signatures = select_keyed_text(docs).mapInArrow(
            partial(_compute_document_signatures, shingle_words=shingle_words), schema
        )
        signatures = materialize(
            signatures.withColumn("node", monotonically_increasing_id())
        )

        digests = signatures.where("n_shingles > 0").select("digest", "node")
        canonical_map = materialize(
            with_group_aggregates(digests, ["digest"], {"twin": F.min("node")}).drop(
                "digest"
            )
        )
        nodes = materialize(
            signatures.join(
                canonical_map.where("node = twin").select("node"), "node"
            ).drop("digest")
        )
        verify = partial(
            _verify_candidates, shingle_words=shingle_words, min_percent=min_percent
        )
        components = connected_components(
            _find_duplicate_edges(docs, nodes, verify, block_shingles, materialize)
        )

        labels = components.select(col("node").alias("twin"), "component")
        labels = salted_join(canonical_map, labels, "twin", "left", spread_by="node")
        labeled_docs = signatures.select("node", *DOCUMENT_KEYS, "n_shingles").join(
            labels, "node", "left"
        )
        labeled_docs = materialize(
            labeled_docs.select(
                *DOCUMENT_KEYS,
                "n_shingles",
                coalesce("component", "twin", "node").alias("component"),
            )
        )
        sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEYS)
        return checkpoint(
            with_group_aggregates(
                labeled_docs, ["component"], {"first": F.min(sort_key)}
            ).select(
                *DOCUMENT_KEYS,
                "n_shingles",
                *alias_columns(
                    component_id=col("first.doc_id"), kept=sort_key == col("first")
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns, even if rows are duplicated."""
    keep_flags = (
        find_near_duplicates(docs, shingle_words, min_percent)
        .groupBy(*DOCUMENT_KEYS, "kept")
        .agg(row_count("rows"))
    )
    duplicates = checkpoint(keep_flags.where("NOT kept OR rows > 1").drop("rows"))
    flagged_docs = join_document_results(docs, duplicates)
    deduplicated = flagged_docs.where("kept IS NULL")
    if not duplicates.where("kept").isEmpty():
        deduplicated = deduplicated.union(
            keep_first(
                flagged_docs.where("kept"), ["document"], [col("row").cast("string")]
            )
        )
    return unnest_columns(deduplicated)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = hash_shingles(hash_plain_words(texts), shingle_words, short_as_one=True)
    for index in range(len(texts)):
        sets.row(index).sort()
    is_first_occurrence = run_start_mask(sets.values)
    is_first_occurrence[sets.offsets[:-1][sets.lengths > 0]] = True
    return sets.where(is_first_occurrence)


def _compute_document_signatures(batches: Batches, shingle_words: int) -> Batches:
    for chunk in rechunk_batches(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.row(index)) for index in range(len(chunk))
        ]
        signature_columns = {
            "n_shingles": sets.lengths,
            "digest": digests,
            "signature": compute_signatures(sets),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in DOCUMENT_KEYS} | signature_columns
        )


def _find_duplicate_edges(
    docs: DataFrame,
    nodes: DataFrame,
    verify: Transform,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Return enough verified edges between distinct shingle sets to recover the full graph's connected components."""
    hot_keys = find_hot_keys(nodes, ["key"], derive=index_keys)
    index_entries = materialize(find_shared_keys(nodes, hot_keys))
    clusters = materialize(
        assign_clusters(
            nodes, materialize(find_candidate_centers(index_entries, hot_keys))
        ).join(nodes, "node")
    )
    hot_clusters = find_hot_keys(clusters, ["family"])
    members = materialize(_assign_blocks(clusters, block_shingles, hot_clusters))

    cross_cluster_tiles = build_cross_cluster_tiles(
        index_entries, members, hot_keys
    ).withColumn("is_head", lit(False))
    tiles = materialize(_build_center_tiles(members).unionByName(cross_cluster_tiles))
    candidate_keys = members.join(tiles.select("node").distinct(), "node").select(
        "node", *DOCUMENT_KEYS
    )
    candidate_docs = join_document_results(
        docs.select("doc_id", "text"), materialize(candidate_keys), "inner"
    )
    texts = materialize(
        keep_first(candidate_docs.select("node", "row.text"), ["node"], ["node"])
    )

    def verify_tiles(tiles: DataFrame, *sort_columns: Column) -> DataFrame:
        tiles_with_text = salted_join(tiles, texts, "node", spread_by="tile")
        return materialize(
            repartition_and_sort(
                tiles_with_text, ["tile"], *sort_columns, "node"
            ).mapInArrow(verify, "source long, target long")
        )

    edges = verify_tiles(tiles, desc("is_head"))
    multi_block_members = members.where("n_blocks > 1")
    if multi_block_members.isEmpty():
        return edges
    return edges.union(
        verify_tiles(
            materialize(
                _build_unmatched_tiles(
                    multi_block_members, edges, block_shingles, hot_clusters
                )
            )
        )
    )


def _assign_blocks(
    clusters: DataFrame, block_shingles: int, hot_keys: HotKeys
) -> DataFrame:
    weighted = clusters.withColumn(
        "weight", least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(block_shingles))
    )
    with_totals = with_group_aggregates(
        weighted,
        ["family"],
        {"family_size": count("*"), "load": F.sum("weight")},
        hot_keys,
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), "n_blocks"))
    return with_totals.withColumn(
        "n_blocks", ceil(col("load") / block_shingles)
    ).withColumn("block", block_id)


def _build_center_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cluster block, containing the block's members and the cluster center."""
    non_centers = members.where("node != family")
    block_ids = transform(
        sequence(lit(0), col("n_blocks") - 1),
        lambda block_index: xxhash64("family", block_index),
    )
    centers = non_centers.select("family", "n_blocks").distinct()
    centers = centers.select(
        *alias_columns(node="family", tile=explode(block_ids), is_head=lit(True))
    )
    return non_centers.select(
        *alias_columns(node="node", tile="block", is_head=lit(False))
    ).union(centers)


def _build_unmatched_tiles(
    members: DataFrame, edges: DataFrame, block_shingles: int, hot_keys: HotKeys
) -> DataFrame:
    """Build tiles that compare members not yet connected to their center against the whole cluster."""
    matched = edges.select(
        *alias_columns(node="source", family="target", is_attached=lit(True))
    ).distinct()
    flagged_members = members.select("node", "family", "weight", "n_blocks").join(
        matched, ["node", "family"], "left"
    )
    is_unmatched = expr("is_attached IS NULL AND node != family")
    with_load = with_group_aggregates(
        flagged_members,
        ["family"],
        {"load": F.sum(when(is_unmatched, col("weight")))},
        hot_keys,
    )
    n_unmatched_blocks = ceil(col("load") / block_shingles)
    return assign_comparison_tiles(
        with_load.where("load > 0"),
        "family",
        is_unmatched,
        n_unmatched_blocks,
        col("n_blocks"),
    )


def _verify_candidates(
    batches: Batches, shingle_words: int, min_percent: int
) -> Batches:
    """Check Jaccard similarity within each tile and yield an edge from each node to its component's first node."""
    for batch, offsets in rebatch_by_key(rechunk_batches(batches), "tile"):
        sets = shingle_sets(batch["text"], shingle_words)
        roots = []
        for start, end in zip(offsets[:-1], offsets[1:]):
            n_shared = _intersection_sizes(sets.rows(start, end))
            sizes = np.diff(sets.offsets[start : end + 1])
            adjacency = 100 * n_shared >= min_percent * (
                sizes[:, None] + sizes - n_shared
            )
            roots.append(start + _label_components(adjacency))
        source = batch["node"].to_numpy()
        target = source[np.concatenate(roots)]
        yield pa.record_batch({"source": source, "target": target}).filter(
            source != target
        )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    codes, _ = pd.factorize(sets.values)
    is_shared = np.bincount(codes) > 1
    positions = np.flatnonzero(is_shared[codes])
    rows = sets.row_at(positions)
    columns = (np.cumsum(is_shared) - 1)[codes[positions]]
    n_sets = len(sets.lengths)
    n_columns = np.count_nonzero(is_shared)
    n_shared = np.zeros((n_sets, n_sets))
    step = _MAX_CELLS_PER_BATCH // n_sets
    for start in range(0, n_columns, step):
        incidence = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        in_batch = (columns >= start) & (columns < start + step)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        n_shared += incidence @ incidence.T
    return n_shared


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
