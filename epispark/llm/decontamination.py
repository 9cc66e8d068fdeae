"""Detect benchmark contamination with greedy string tiling (Wise, 1993), which also matches reordered text."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from epispark.functions.columns import alias_columns, row_count, sum_where
from epispark.llm.arrays import Batches, Ragged, rechunk_batches
from epispark.llm.frames import (
    DOCUMENT_KEYS,
    select_keyed_text,
    unnest_columns,
    scratch_tables,
    text_or_empty,
    join_document_results,
)
from epispark.llm.words import RollingHash, hash_normalized_words, hash_shingles
from epispark.operators.skew import lookup_join, with_group_aggregates
from epispark.sources.workspace import checkpoint

_FILTER_BITS_PER_SEED = 1_024
_MAX_FILTER_BITS = 1 << 27
# Seeds shared by more items than this, such as a common question prefix, are excluded from the join where possible.
_COMMON_SEED_ITEMS = 16


@dataclass(frozen=True)
class OverlapConfig:
    """A document matches an item if tiles of at least ``min_tile`` words cover ``min_percent`` of the item's words.

    The tiles must also cover ``min_words`` words (or all of a shorter item), so common phrases alone do not match.
    """

    min_tile: int = 4
    min_percent: int = 50
    min_words: int = 12


class Tile(NamedTuple):
    """A span of words shared by an item and a document, with zero-based start offsets."""

    item_start: int
    doc_start: int
    length: int


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``row_key``) and matching benchmark ``item_id``.

    Each row has ``item_words``, ``covered_words``, their ratio ``coverage``, and the ``tiles``. Case and
    punctuation are ignored. Documents and items are joined on seeds (shingles of ``min_tile`` words), and
    pairs whose shared seeds cannot reach the threshold are pruned before tiling.

    Texts are never truncated. A text that is null or shorter than a tile matches nothing. Null ids are
    preserved, and duplicate rows in either table count once. Ties between equally long matches go to the
    earliest position in the item, then in the document. The result is empty if either table is empty. Other
    columns are ignored.
    """

    def hash_items(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            words = hash_normalized_words(batch["text"])
            columns = {
                "item_words": words.lengths,
                "words": words.to_bytes(),
                "seeds": _compute_seed_hashes(words, config).to_lists(),
            }
            yield pa.record_batch({"item_id": batch["item_id"]} | columns)

    def compute_tiles(batches: Batches) -> Batches:
        tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        for batch in rechunk_batches(batches):
            texts, patterns = hash_normalized_words(batch["text"]), Ragged.from_bytes(
                batch["words"], "u8"
            )
            tiles = [
                greedy_tiles(patterns.row(row), texts.row(row), config.min_tile)
                for row in range(len(batch))
            ]
            yield batch.drop_columns(["words", "text"]).append_column(
                "tiles", pa.array(tiles, tiles_type)
            )

    relative_min_words = ceil(col("item_words") * config.min_percent / 100)
    required_words = greatest(
        relative_min_words, least("item_words", lit(config.min_words))
    )
    with scratch_tables(docs.sparkSession, "contamination") as materialize:
        items = benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct()
        items = items.mapInArrow(
            hash_items, "item_id long, item_words long, words binary, seeds array<long>"
        )
        items = materialize(
            items.withColumns(
                {"item": monotonically_increasing_id(), "needed": required_words}
            )
        )
        grouped_seeds = items.select(
            "item", "needed", explode("seeds").alias("seed")
        ).groupBy("item", "needed", "seed")
        seeds = materialize(
            _select_join_seeds(
                materialize(grouped_seeds.agg(row_count("uses"))), config
            )
        )

        doc_seeds = materialize(
            _extract_candidate_seeds(docs, _build_seed_filter(seeds), config)
        )
        shared_seeds = lookup_join(
            doc_seeds, seeds, "seed", spread_by="row_key"
        ).groupBy(*DOCUMENT_KEYS, "item", "lacking")
        candidates = materialize(
            shared_seeds.agg(F.sum("reach").alias("reach"))
            .where("reach >= lacking")
            .select(*DOCUMENT_KEYS, "item")
        )
        candidates = materialize(
            lookup_join(candidates, items.drop("seeds"), "item", spread_by="row_key")
        )

        joined = join_document_results(
            docs.select("doc_id", "text"), candidates, "inner"
        )
        tiled = joined.select(
            "document.*", "item_id", "item_words", "words", "row.text"
        ).mapInArrow(
            compute_tiles,
            "doc_id long, row_key long, item_id long, item_words long, "
            "tiles array<struct<item_start: long, doc_start: long, length: long>>",
        )
        covered_words = aggregate(
            "tiles.length", lit(0).cast("long"), lambda acc, length: acc + length
        )
        metrics = alias_columns(
            covered_words=covered_words, coverage=covered_words / col("item_words")
        )
        matches = tiled.where(covered_words >= required_words).select(
            *DOCUMENT_KEYS, "item_id", "item_words", *metrics, "tiles"
        )
        return checkpoint(matches.distinct())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    contaminated = checkpoint(
        find_contamination(docs, benchmark, config).select(*DOCUMENT_KEYS).distinct()
    )
    return unnest_columns(join_document_results(docs, contaminated, "left_anti"))


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_tile: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none has at least ``min_tile`` tokens.

    Runs are compared by Karp-Rabin hash, then verified token by token. The search length never increases,
    because marking tokens cannot make a match longer.
    """
    pattern_hash = RollingHash(pattern)
    text_hash = RollingHash(text)
    # Upper bound on the length of a match starting at each position.
    pattern_limits = _usable_run_lengths(np.isin(pattern, text))
    text_limits = _usable_run_lengths(np.isin(text, pattern))

    def find_first_match(length: int) -> Tile | None:
        pattern_starts = np.flatnonzero(pattern_limits >= length)
        text_starts = np.flatnonzero(text_limits >= length)
        pattern_hashes = pattern_hash.of(pattern_starts, length)
        text_hashes = text_hash.of(text_starts, length)
        for index in np.flatnonzero(np.isin(pattern_hashes, text_hashes)):
            pattern_start = int(pattern_starts[index])
            for text_start in text_starts[
                text_hashes == pattern_hashes[index]
            ].tolist():
                if np.array_equal(
                    pattern[pattern_start : pattern_start + length],
                    text[text_start : text_start + length],
                ):
                    return Tile(pattern_start, text_start, length)
        return None

    tiles, length = [], int(pattern_limits.max(initial=0))
    while length >= min_tile:
        if (tile := find_first_match(length)) is None:
            length = (
                min_tile
                - 1
                + bisect_left(
                    range(min_tile, length),
                    True,
                    key=lambda n: find_first_match(n) is None,
                )
            )
            continue
        tiles.append(tile)
        for limits, start in (
            (pattern_limits, tile.item_start),
            (text_limits, tile.doc_start),
        ):
            affected = np.arange(max(start - length, 0), start + length)
            limits[affected] = np.clip(start - affected, 0, limits[affected])
    return tiles


def _usable_run_lengths(is_usable: np.ndarray) -> np.ndarray:
    positions = np.arange(len(is_usable))
    return (
        np.minimum.accumulate(np.where(is_usable, len(is_usable), positions)[::-1])[
            ::-1
        ]
        - positions
    )


def _compute_seed_hashes(words: Ragged, config: OverlapConfig) -> Ragged:
    hashes = hash_shingles(words, config.min_tile)
    return Ragged(hashes.values.view(np.int64), hashes.offsets)


def _select_join_seeds(seed_counts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select the seeds to use as join keys for each item.

    Common seeds are assumed to match and are dropped, as long as they cannot reach the coverage threshold on
    their own. A matching document must therefore share one of the remaining seeds. ``reach`` is the maximum
    number of words a seed can cover, and ``lacking`` is the number the remaining seeds must still cover.
    """
    seeds = with_group_aggregates(seed_counts, ["seed"], {"items": count("*")})
    seeds = seeds.withColumn("reach", col("uses") * config.min_tile)
    item_window = Window.partitionBy("item")
    cumulative_coverage = F.sum("reach").over(
        item_window.orderBy(desc("items"), "seed")
    )
    seeds = seeds.withColumn(
        "assumed",
        (col("items") > _COMMON_SEED_ITEMS) & (cumulative_coverage < col("needed")),
    )
    seeds = seeds.withColumn(
        "lacking", col("needed") - sum_where("assumed", "reach").over(item_window)
    )
    return seeds.where("NOT assumed").select("seed", "item", "reach", "lacking")


def _build_seed_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a seed membership test from a size-limited bitset, with few false positives and no false negatives."""
    n_bits = min(_FILTER_BITS_PER_SEED << seeds.count().bit_length(), _MAX_FILTER_BITS)
    bitmasks = seeds.groupBy(
        shiftright(col("seed").bitwiseAND(n_bits - 1), 6).alias("word")
    )
    bitmasks = bitmasks.agg(
        expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset)
    return (
        lambda hashes: (
            broadcast_bitset.value[(hashes & (n_bits - 1)) >> 6] >> (hashes & 63)
        )
        & 1
        == 1
    )


def _extract_candidate_seeds(
    docs: DataFrame,
    seed_filter: Callable[[np.ndarray], np.ndarray],
    config: OverlapConfig,
) -> DataFrame:
    def extract_seeds(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            seeds = _compute_seed_hashes(hash_normalized_words(batch["text"]), config)
            yield batch.select(DOCUMENT_KEYS).append_column(
                "seeds", seeds.where(seed_filter(seeds.values)).to_lists()
            )

    doc_seeds = select_keyed_text(docs).mapInArrow(
        extract_seeds, "doc_id long, row_key long, seeds array<long>"
    )
    return doc_seeds.select(
        *DOCUMENT_KEYS, explode(array_distinct("seeds")).alias("seed")
    )
