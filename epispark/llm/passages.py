"""Detection and removal of passages that are exact or near duplicates of text in an earlier document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epispark.functions.columns import alias_columns
from epispark.llm.arrays import (
    Batches,
    Ragged,
    run_start_mask,
    rechunk_batches,
    mix_hash,
    lengths_to_offsets,
    ranges,
    count_unique_values,
    text_sizes,
    rebatch_by_key,
)
from epispark.llm.compact_windows import passage_signatures
from epispark.llm.frames import (
    DOCUMENT_KEYS,
    Materializer,
    bind_once,
    repartition_and_sort,
    select_keyed_text,
    unnest_columns,
    scratch_tables,
    join_document_results,
)
from epispark.llm.words import (
    WHITESPACE_CHARS,
    RollingHash,
    hash_plain_words,
    hash_shingles,
)
from epispark.operators.skew import (
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    salted_join,
    with_group_aggregates,
)
from epispark.sources.workspace import checkpoint

# Passages within this many positions of a candidate are verified along with it.
_MARGIN = 16
# Slice requests for a heavily referenced source text are split across tasks, with about this many shingles each.
_SHINGLES_PER_REQUEST = 200_000
_DOCUMENT_PAIR_SCHEMA = "doc_id long, row_key long, source_id long"
# Larger buckets are split into blocks of about this many members, and each pair of blocks is compared in a tile.
_MEMBERS_PER_BLOCK = 10_000
# Batch sizes for the search within a tile. They bound memory use without affecting recall.
_PASSAGES_AT_ONCE, _PAIRS_AT_ONCE = 2_048, 8_192
# Values of the ``kind`` column: similar to a source, exact duplicate, candidate with no exact match, signature match.
_ALIKE, _VERBATIM, _UNSETTLED, _SIGNED = range(4)


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and MinHash LSH settings for passage matching.

    Passages of ``min_words`` words match if the Jaccard similarity of their shingles is at least ``min_percent``.
    Two passages become candidates if all ``hashes_per_band`` MinHash values agree in any of the ``bands``. With
    the defaults, recall is 95% for an isolated pair exactly at the threshold, and higher for longer matches.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self):
        if not 0 < self.shingle_words < self.min_words:
            raise ValueError("a passage must be longer than a shingle")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """The maximum number of unmatched shingles a passage can have while still meeting the threshold."""
        return self.width * (100 - self.min_percent) // (100 + self.min_percent)


def find_repeated_passages(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Return the spans ``[start_word, end_word)`` in which a document duplicates text from ``source_doc_ids``.

    Documents are identified and ordered by ``doc_id`` and ``row_key``, and a source always precedes its duplicate.
    Passages that share a signature are verified against its first occurrence rather than pairwise, so a passage
    found in a million documents costs a million comparisons. Those that do not match it exactly are then grouped
    by their full content, and the distinct ones are searched for among all earlier passages with the same
    signature. This keeps the first occurrence from masking exact or near duplicates among later passages.

    Words are split on whitespace, and ASCII letters are lowercased. Text that is null or shorter than a passage
    has no spans, long text is not truncated, and duplicates within a document are ignored. Null ids sort first.
    Duplicate rows count as one document and are reported once. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = select_keyed_text(docs)
    with scratch_tables(docs.sparkSession, "passages") as materialize:
        signature_matches = _find_signature_matches(texts, likeness, materialize)
        verification_results = materialize(
            _verify_candidates(
                texts,
                materialize(_merge_adjacent_matches(signature_matches)),
                likeness,
                materialize,
            )
        )
        spans = verification_results.where(col("kind") == _ALIKE).drop(
            "content", "shingles"
        )
        spans = spans.unionByName(
            materialize(_find_exact_duplicate_spans(verification_results))
        )

        members = materialize(
            _build_bucket_members(
                signature_matches,
                verification_results.where(col("kind") == _UNSETTLED),
                spans,
                likeness,
            )
        )
        bucket_candidates = materialize(
            _merge_adjacent_matches(
                _find_bucket_matches(members, likeness, materialize)
            )
        )
        candidate_keys = bucket_candidates.select(
            explode(array("row_key", "source.row_key")).alias("row_key")
        )
        candidate_texts = bloom_prefilter(
            texts, candidate_keys, "row_key", candidate_keys.count()
        )
        near_duplicate_spans = _verify_candidates(
            candidate_texts, bucket_candidates, likeness, materialize
        ).where(col("kind") == _ALIKE)
        spans = spans.unionByName(near_duplicate_spans.drop("content", "shingles"))
        source_ids = sort_array(collect_set("source_id"))
        merged = _group_intervals(spans, DOCUMENT_KEYS, "start", "end").agg(
            *alias_columns(
                start_word=F.min("start"),
                end_word=F.max("end"),
                source_doc_ids=source_ids,
            )
        )
        return checkpoint(merged.drop("island"))


def remove_repeated_passages(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages``, dropping documents that lose all their words.

    Each word is removed with its trailing whitespace. All other characters and columns are unchanged.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start_word")
    spans = find_repeated_passages(docs, likeness).withColumn(
        "kept_from", lag("end_word", default=0).over(doc_window)
    )
    gap = struct(
        *alias_columns(
            start=col("kept_from") + 1, length=col("start_word") - col("kept_from")
        )
    )
    retained_ranges = spans.groupBy(*DOCUMENT_KEYS).agg(
        *alias_columns(gaps=sort_array(collect_list(gap)), rest=F.max("end_word") + 1)
    )

    def concat_retained_words(words: Column) -> Column:
        gap_words = flatten(
            transform("gaps", lambda gap: F.slice(words, gap["start"], gap["length"]))
        )
        return concat_ws("", gap_words, F.slice(words, col("rest"), size(words)))

    text = col("row.text")
    is_unchanged = col("gaps").isNull()
    retained_text = bind_once(
        regexp_extract_all(
            text,
            lit(
                f"(?:^[{WHITESPACE_CHARS}]*+)?[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"
            ),
            0,
        ),
        concat_retained_words,
    )
    text_array = when(is_unchanged, array(text)).otherwise(
        array_remove(array(retained_text), "")
    )
    return unnest_columns(
        join_document_results(docs, checkpoint(retained_ranges)).withColumn(
            "text", explode(text_array)
        ),
        "text",
    )


def _find_signature_matches(
    texts: DataFrame, likeness: Likeness, materialize: Materializer
) -> DataFrame:
    """Match passages to the first occurrence of their signature ``key``.

    Each row covers the passages from ``first`` to ``last``. The first occurrence is in ``source``, offset by ``shift``.
    """
    width = likeness.width

    def compute_batch_signatures(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches):
            hashes = hash_shingles(
                hash_plain_words(chunk["text"]), likeness.shingle_words
            )
            key, first, last, anchor = passage_signatures(
                hashes, width, likeness.bands, likeness.hashes_per_band
            )
            row = hashes.row_at(first)
            # Pack three positions into one integer for the shuffle, with the anchor as the most significant part.
            extent = (
                ((anchor - hashes.offsets[row]) * width + anchor - first) * width
                + anchor
                - last
            )
            yield pa.record_batch(
                {name: chunk[name].take(row) for name in DOCUMENT_KEYS}
                | {"extent": extent, "key": key}
            )

    def compute_signatures(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            compute_batch_signatures, "doc_id long, row_key long, extent long, key long"
        )

    # Salt hot keys across all tasks, materialize their rows, and only then join in each key's global first occurrence.
    location = struct(*DOCUMENT_KEYS, "extent")
    hot_keys = find_hot_keys(texts, ["key"], derive=compute_signatures)
    is_hot = hot_keys.include(["key"]) if hot_keys else lit(False)
    bucket_window = Window.partitionBy("key", when(is_hot, col("row_key")))
    occurrences = compute_signatures(texts).withColumns(
        {"origin": F.min(location).over(bucket_window), "is_hot": is_hot}
    )
    occurrences = materialize(
        occurrences.where(col("is_hot") | (location != col("origin")))
    )
    one_row_per_hot_key = (
        occurrences.where("is_hot")
        .groupBy("key")
        .agg(F.min(location).alias("first_of_all"))
    )
    occurrences = occurrences.join(broadcast(one_row_per_hot_key), "key", "left")
    matches = occurrences.withColumn(
        "origin", coalesce("first_of_all", "origin")
    ).where(location != col("origin"))

    anchor = expr(f"extent DIV {width**2}")
    source = col("origin").dropFields("extent")
    shift = when(
        source != struct(*DOCUMENT_KEYS), expr(f"origin.extent DIV {width**2}") - anchor
    ).otherwise(0)
    first = anchor - expr(f"extent DIV {width} % {width}")
    last = anchor - col("extent") % width
    return matches.select(
        *DOCUMENT_KEYS,
        "key",
        *alias_columns(first=first, last=last, source=source, shift=shift),
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge nearby passages with the same ``source`` and ``shift`` into candidate ranges."""
    runs = _group_intervals(
        matches, [*DOCUMENT_KEYS, "source", "shift"], "first", "last", gap=2 * _MARGIN
    )
    return runs.agg(*alias_columns(first=F.min("first"), last=F.max("last"))).drop(
        "island"
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    likeness: Likeness,
    materialize: Materializer,
) -> DataFrame:
    """Extract the candidates' shingle slices and verify them with ``_verify_batches``."""
    slices = repartition_and_sort(
        _extract_shingle_slices(texts, candidates, likeness, materialize),
        ["row_key"],
        "doc_id",
        desc("is_own"),
    )
    schema = f"{_DOCUMENT_PAIR_SCHEMA}, kind int, start long, end long, content long, shingles binary"
    return slices.mapInArrow(partial(_verify_batches, likeness=likeness), schema)


def _find_exact_duplicate_spans(verification_results: DataFrame) -> DataFrame:
    """Return spans of unresolved passages whose content hash also occurs in an earlier document."""
    doc_key = struct(*DOCUMENT_KEYS)
    hashed_passages = verification_results.where("content IS NOT NULL").drop(
        "kind", "shingles"
    )
    with_source = with_group_aggregates(
        hashed_passages, ["content"], {"source": F.min(doc_key)}
    )
    duplicates = with_source.where(doc_key != col("source")).withColumn(
        "source_id", col("source.doc_id")
    )
    runs = _group_intervals(
        duplicates, [*DOCUMENT_KEYS, "source_id"], "start", "start", gap=1
    )
    return runs.agg(
        *alias_columns(kind=lit(_VERBATIM), start=F.min("start"), end=F.max("end"))
    ).drop("island")


def _build_bucket_members(
    signature_matches: DataFrame,
    unresolved: DataFrame,
    spans: DataFrame,
    likeness: Likeness,
) -> DataFrame:
    """Return signature matches with no exact match in an earlier document, as runs of passages sharing a ``key``.

    Each run includes its ``shingles`` and an ``is_open`` mask with one byte per passage, set if the passage has
    words not covered by ``spans``.
    """
    width = likeness.width
    min_words = likeness.min_words

    def extract_runs(batches: Batches) -> Batches:
        for rows, _ in rebatch_by_key(
            rechunk_batches(batches, sizes=partial(text_sizes, column="shingles")),
            "row_key",
        ):
            slices = Ragged.from_bytes(rows["shingles"], "<u4")
            kind = rows["kind"].to_numpy()
            # Put the document index in the high bits so that positions are sorted across all rows.
            doc_offset = np.cumsum(_document_start_mask(rows)) << 32
            start, end = (
                doc_offset + rows[name].to_numpy() for name in ("start", "end")
            )
            counts = np.maximum(slices.lengths - width + 1, 0)
            passage_starts = ranges(start, counts)
            positions = ranges(slices.offsets[:-1], counts)
            is_new = ~_is_within_spans(
                passage_starts,
                min_words,
                start[kind == _VERBATIM],
                end[kind == _VERBATIM],
            )
            passage_starts = passage_starts[is_new]
            positions = positions[is_new]

            is_span = (kind == _ALIKE) | (kind == _VERBATIM)
            span_starts = start[is_span]
            max_ends = np.maximum.accumulate(end[is_span])
            is_island_start = span_starts > np.append(0, max_ends[:-1])
            is_uncovered = ~_is_within_spans(
                passage_starts,
                min_words,
                span_starts[is_island_start],
                max_ends[np.roll(is_island_start, -1)],
            )

            signature_rows = np.flatnonzero(kind == _SIGNED)
            low, high = np.searchsorted(
                passage_starts,
                (start[signature_rows], end[signature_rows] - min_words + 1),
            )
            row, passage_indices = np.repeat(signature_rows, high - low), ranges(
                low, high - low
            )
            run_starts = np.flatnonzero(
                run_start_mask(row)
                | run_start_mask(
                    positions[passage_indices] - np.arange(len(passage_indices))
                )
            )
            uncovered_flags = Ragged(
                is_uncovered[passage_indices],
                np.append(run_starts, len(passage_indices)),
            )
            row, first, lengths = (
                row[run_starts],
                passage_indices[run_starts],
                uncovered_flags.lengths + width - 1,
            )
            run_shingles = Ragged(
                slices.values[ranges(positions[first], lengths)],
                lengths_to_offsets(lengths),
            )
            run_columns = {
                "start": passage_starts[first] - doc_offset[row],
                "shingles": run_shingles.to_bytes(),
                "is_open": uncovered_flags.to_bytes(),
            }
            yield pa.record_batch(
                {name: rows[name].take(row) for name in (*DOCUMENT_KEYS, "key")}
                | run_columns
            )

    span_columns = alias_columns(
        kind=lit(_SIGNED), start=col("first"), end=col("last") + min_words
    )
    combined = unresolved.unionByName(spans, allowMissingColumns=True).drop(
        "source_id", "content"
    )
    combined = combined.unionByName(
        signature_matches.select(*DOCUMENT_KEYS, "key", *span_columns),
        allowMissingColumns=True,
    )
    combined = combined.withColumn("shingles", coalesce("shingles", lit(b"")))
    schema = "doc_id long, row_key long, key long, start long, shingles binary, is_open binary"
    return repartition_and_sort(combined, ["row_key"], "doc_id", "start").mapInArrow(
        extract_runs, schema
    )


def _find_bucket_matches(
    members: DataFrame, likeness: Likeness, materialize: Materializer
) -> DataFrame:
    """Match uncovered passages to similar passages in the same signature bucket.

    Each passage starts at ``first``. Its match is in the earlier document ``source``, offset by ``shift``.
    """
    block_counts = members.groupBy("key").agg(
        ceil(count("*") / _MEMBERS_PER_BLOCK).alias("n_blocks")
    )
    with_block_counts = lookup_join(
        members,
        materialize(block_counts.where("n_blocks > 1")),
        "key",
        "left",
        spread_by="row_key",
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block_pair = pmod(xxhash64("row_key", "start"), n_blocks), col("other")
    replicated = with_block_counts.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    tile = xxhash64("key", least(*block_pair), greatest(*block_pair))
    tiles = repartition_and_sort(
        replicated.withColumn("tile", tile).drop("key", "n_blocks", "other"),
        ["tile"],
        *DOCUMENT_KEYS,
        "start",
    )
    schema = f"{_DOCUMENT_PAIR_SCHEMA}, source_key long, first long, shift long"
    pairs = tiles.mapInArrow(partial(_search_tiles, likeness=likeness), schema)
    source = struct(*alias_columns(doc_id=col("source_id"), row_key=col("source_key")))
    return pairs.select(
        *DOCUMENT_KEYS,
        "first",
        "shift",
        *alias_columns(last=col("first"), source=source),
    )


def _search_tiles(batches: Batches, likeness: Likeness) -> Batches:
    """Run ``_find_duplicates_in_tiles`` and map its matches back to document keys and positions."""
    for rows, _ in rebatch_by_key(
        rechunk_batches(batches, sizes=partial(text_sizes, column="shingles")), "tile"
    ):
        slices = Ragged.from_bytes(rows["shingles"], "<u4")
        uncovered_flags = Ragged.from_bytes(rows["is_open"], "?")
        uncovered_starts = ranges(slices.offsets[:-1], uncovered_flags.lengths)[
            uncovered_flags.values
        ]
        tile = np.cumsum(run_start_mask(rows["tile"].to_numpy()))
        document = np.cumsum(_document_start_mask(rows))
        doc_offset = slices.offsets[:-1] - rows["start"].to_numpy()
        for positions, source, distance in _find_duplicates_in_tiles(
            slices, tile, document, uncovered_starts, likeness
        ):
            row = slices.row_at(positions)
            key_columns = [
                rows[name].take(side)
                for side in (row, source)
                for name in DOCUMENT_KEYS
            ]
            columns = [
                *key_columns,
                positions - doc_offset[row],
                distance + doc_offset[row] - doc_offset[source],
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEYS, "source_id", "source_key", "first", "shift"]
            )


def _find_duplicates_in_tiles(
    slices: Ragged,
    tile: np.ndarray,
    document: np.ndarray,
    wanted: np.ndarray,
    likeness: Likeness,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ``wanted`` passages that match an earlier document in their tile, with the match's row and distance.

    Uses prefix filtering: a match must contain at least one of any ``slack + 1`` shingles of a passage, so earlier
    occurrences of the rarest ones are probed in order until one matches or none remain. A passage is yielded
    twice if its endpoints match at different distances.
    """
    width = likeness.width
    slack = likeness.slack
    index = np.arange(len(slices.values))
    row = np.repeat(np.arange(len(tile)), slices.lengths)
    tile_shingle_keys = (tile[row] << 32) | slices.values
    postings = np.argsort(tile_shingle_keys, kind="stable")
    is_first = run_start_mask(tile_shingle_keys[postings])
    postings_start = np.empty_like(index)
    doc_postings_start = np.empty_like(index)
    postings_start[postings] = np.maximum.accumulate(index * is_first)
    doc_postings_start[postings] = np.maximum.accumulate(
        index * (is_first | run_start_mask(document[row[postings]]))
    )
    n_earlier = doc_postings_start - postings_start

    is_new = n_earlier == 0
    cumulative_new = lengths_to_offsets(is_new)
    wanted = wanted[
        (cumulative_new[wanted + width] - cumulative_new[wanted] <= slack)
        & ~is_new[wanted]
        & ~is_new[wanted + width - 1]
    ]
    frequency_windows = sliding_window_view((n_earlier << 32) | index, width)
    for batch_start in range(0, len(wanted), _PASSAGES_AT_ONCE):
        pending = wanted[batch_start : batch_start + _PASSAGES_AT_ONCE]
        n_probed = 0
        rarest = (
            np.partition(frequency_windows[pending], slack)[:, : slack + 1] & 0xFFFFFFFF
        )
        while len(pending):
            probes, _ = count_unique_values(rarest.ravel())
            step = min(n_probed, _PAIRS_AT_ONCE // len(probes)) + 1
            counts = np.clip(n_earlier[probes] - n_probed, 0, step)
            target_pos = np.repeat(probes, counts)
            source_pos = postings[ranges(postings_start[probes] + n_probed, counts)]
            pairs = np.stack(
                (source_pos - target_pos, row[source_pos], row[target_pos])
            )
            pairs = pairs[:, np.lexsort(pairs)]
            distance, source, target = pairs[
                :, np.any([run_start_mask(field) for field in pairs], axis=0)
            ]

            pair_indices, positions, distances = _match_passages(
                slices, target, source, distance, likeness
            )
            matched, resolved_indices, first_match_indices = np.intersect1d(
                pending, positions, return_indices=True
            )
            if len(matched):
                start_distance, end_distance = distances[:, first_match_indices]
                source_rows = source[pair_indices[first_match_indices]]
                distances_differ = start_distance != end_distance
                output_indices = np.append(
                    np.arange(len(matched)), np.flatnonzero(distances_differ)
                )
                yield matched[output_indices], source_rows[output_indices], np.append(
                    start_distance, end_distance[distances_differ]
                )
            n_probed += step
            is_pending = n_earlier[rarest[:, slack]] > n_probed
            is_pending[resolved_indices] = False
            pending = pending[is_pending]
            rarest = rarest[is_pending]


def _match_passages(
    slices: Ragged,
    target: np.ndarray,
    source: np.ndarray,
    distance: np.ndarray,
    likeness: Likeness,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find passages in each ``target`` row that match a passage about ``distance`` away in its ``source`` row.

    Returns the pair indices, the passage positions and the distance from each endpoint to its matching shingle.
    Both endpoints must match: spans are trimmed to matched shingles and would otherwise end up shorter than
    a passage.
    """
    width, slack = likeness.width, likeness.slack
    lengths = slices.lengths[target] + 2 * slack
    pair_indices = np.repeat(np.arange(len(target)), lengths)
    positions = ranges(slices.offsets[target] - slack, lengths)

    def take_padded(
        row: np.ndarray, indices: np.ndarray, fill_value: int
    ) -> np.ndarray:
        in_bounds = (slices.offsets[row][pair_indices] <= indices) & (
            indices < slices.offsets[row + 1][pair_indices]
        )
        return np.where(in_bounds, slices.values.take(indices, mode="clip"), fill_value)

    target_shingles = Ragged(
        take_padded(target, positions, 0), lengths_to_offsets(lengths)
    )
    match_positions, n_shared = _match_shingles(
        target_shingles,
        take_padded(source, positions + distance[pair_indices], 1),
        width,
    )
    similar_starts = np.flatnonzero(n_shared >= width - slack)
    valid_starts = similar_starts[
        (match_positions[similar_starts] >= 0)
        & (match_positions[similar_starts + width - 1] >= 0)
    ]
    endpoints = np.stack((valid_starts, valid_starts + width - 1))
    return (
        pair_indices[valid_starts],
        positions[valid_starts],
        distance[pair_indices[valid_starts]] + match_positions[endpoints] - endpoints,
    )


def _document_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    """Return a mask marking the first row of each document. A document's rows must be contiguous."""
    return run_start_mask(rows["row_key"].to_numpy()) | run_start_mask(
        rows["doc_id"].fill_null(0).to_numpy()
    )


def _is_within_spans(
    starts: np.ndarray, length: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> np.ndarray:
    """Check whether the ``length`` words from each start fit within a single span. ``span_starts`` must be sorted."""
    max_ends = np.maximum.accumulate(np.append(0, span_ends))
    return (
        starts + length <= max_ends[np.searchsorted(span_starts, starts, side="right")]
    )


def _extract_shingle_slices(
    texts: DataFrame,
    candidates: DataFrame,
    likeness: Likeness,
    materialize: Materializer,
) -> DataFrame:
    """Extract a source shingle slice per candidate, and a target slice per document covering all its candidates."""
    bounds = {
        "start": greatest(col("first") - _MARGIN, lit(0)),
        "end": col("last") + likeness.width + _MARGIN,
    }
    with_bounds = candidates.withColumns(bounds)
    target_ranges = with_bounds.groupBy(*DOCUMENT_KEYS).agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    target_ranges = target_ranges.withColumns(
        {"source": struct(*DOCUMENT_KEYS), "is_own": lit(True)}
    )
    # A document cannot be its own source: self-matches get an empty slice and fall through to content matching.
    start = greatest("start", -col("shift"))
    end = when(col("source") == struct(*DOCUMENT_KEYS), start).otherwise(col("end"))
    source_ranges = with_bounds.withColumns(
        {"start": start, "end": end, "is_own": lit(False)}
    )
    slice_ranges = source_ranges.unionByName(
        target_ranges, allowMissingColumns=True
    ).fillna(0, ["shift", "first", "last"])

    load = F.sum(col("end") - col("start") + 1)
    source_loads = slice_ranges.groupBy("source").agg(load.alias("load"))
    slice_ranges = salted_join(
        slice_ranges,
        source_loads,
        "source",
        spread_by="row_key",
        hot=find_hot_keys(candidates, ["source"]),
    )
    salt = pmod(col("row_key"), ceil(col("load") / _SHINGLES_PER_REQUEST))
    source_id = col("source.doc_id").alias("source_id")
    request = struct(
        *DOCUMENT_KEYS, source_id, "is_own", "first", "last", "start", "end", "shift"
    )
    requests = slice_ranges.groupBy("source", salt.alias("part")).agg(
        *alias_columns(wanted=collect_list(request), load=load)
    )
    sources = texts.select(struct(*DOCUMENT_KEYS).alias("source"), "text")

    def extract_slices(batches: Batches) -> Batches:
        for chunk in rechunk_batches(
            batches,
            sizes=lambda batch: text_sizes(batch) + 4 * batch["load"].to_numpy(),
        ):
            hashes = hash_shingles(
                hash_plain_words(chunk["text"]), likeness.shingle_words
            )
            row = chunk["wanted"].value_parent_indices().to_numpy()
            request_batch = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            start, end = (
                request_batch[name].to_numpy() + request_batch["shift"].to_numpy()
                for name in ("start", "end")
            )
            lengths = np.minimum(end, hashes.lengths[row]) - start
            positions = ranges(hashes.offsets[row] + start, lengths)
            slices = Ragged(
                hashes.values.astype("<u4")[positions], lengths_to_offsets(lengths)
            )
            yield request_batch.drop_columns(["end", "shift"]).append_column(
                "shingles", slices.to_bytes()
            )

    schema = f"{_DOCUMENT_PAIR_SCHEMA}, is_own boolean, first long, last long, start long, shingles binary"
    return salted_join(
        materialize(requests), sources, "source", spread_by="part"
    ).mapInArrow(extract_slices, schema)


def _verify_batches(batches: Batches, likeness: Likeness) -> Batches:
    """Yield spans that are similar to their source, and the candidates that are not exact matches.

    The latter are emitted twice: individually with a ``content`` hash, and as runs with their ``shingles``.
    """
    width = likeness.width
    small_batches = rechunk_batches(
        batches, sizes=partial(text_sizes, column="shingles")
    )
    for rows, _ in rebatch_by_key(small_batches, "row_key"):
        slices = Ragged.from_bytes(rows["shingles"], "<u4")
        is_target = np.asarray(rows["is_own"])
        start, first, last = (
            rows[name].to_numpy() for name in ("start", "first", "last")
        )
        target_row = np.maximum.accumulate(np.where(is_target, np.arange(len(rows)), 0))
        # For each row, the position its document's first shingle would have in the flattened slice values.
        doc_offset = slices.offsets[target_row] - start[target_row]
        lengths = np.where(
            is_target,
            0,
            np.minimum(
                slices.lengths, slices.offsets[target_row + 1] - doc_offset - start
            ),
        )
        positions = ranges(doc_offset + start, lengths)
        target_shingles = Ragged(slices.values[positions], lengths_to_offsets(lengths))
        match_positions, n_shared = _match_shingles(
            target_shingles, slices.values[ranges(slices.offsets[:-1], lengths)], width
        )

        def build_result_batch(
            kind: int,
            row: np.ndarray,
            start_positions: np.ndarray,
            n_words,
            **extra_columns: pa.Array,
        ) -> pa.RecordBatch:
            start_word = start_positions - doc_offset[row]
            span_columns = {
                "kind": np.full(len(row), kind, np.int32),
                "start": start_word,
                "end": start_word + n_words,
            }
            span_columns |= {
                "content": pa.nulls(len(row), pa.int64()),
                "shingles": pa.nulls(len(row), pa.binary()),
            } | extra_columns
            return pa.record_batch(
                {name: rows[name].take(row) for name in (*DOCUMENT_KEYS, "source_id")}
                | span_columns
            )

        similar_starts = np.flatnonzero(
            100 * n_shared >= likeness.min_percent * (2 * width - n_shared)
        )
        span_starts, span_ends = _merge_into_spans(
            target_shingles, similar_starts, np.flatnonzero(match_positions >= 0), width
        )
        n_words = span_ends - span_starts + likeness.shingle_words - 1
        yield build_result_batch(
            _ALIKE, target_shingles.row_at(span_starts), positions[span_starts], n_words
        )

        is_unresolved = np.zeros(len(slices.values), bool)
        is_unresolved[
            ranges(doc_offset + first, np.where(is_target, 0, last - first + 1))
        ] = True
        is_unresolved[positions[n_shared == width]] = False
        unresolved = np.flatnonzero(is_unresolved)
        content_hashes = pa.array(
            RollingHash(mix_hash(slices.values.astype(np.uint64)))
            .of(unresolved, width)
            .view(np.int64)
        )
        yield build_result_batch(
            _VERBATIM,
            slices.row_at(unresolved),
            unresolved,
            likeness.min_words,
            content=content_hashes,
        )

        run_starts = np.flatnonzero(
            run_start_mask(unresolved - np.arange(len(unresolved)))
        )
        run_positions = unresolved[run_starts]
        run_lengths = np.diff(run_starts, append=len(unresolved)) + width - 1
        run_shingles = Ragged(
            slices.values[ranges(run_positions, run_lengths)],
            lengths_to_offsets(run_lengths),
        ).to_bytes()
        yield build_result_batch(
            _UNSETTLED,
            slices.row_at(run_positions),
            run_positions,
            run_lengths + likeness.shingle_words - 1,
            shingles=run_shingles,
        )


def _match_shingles(
    target_shingles: Ragged, source_shingles: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target shingle's matching source position (or -1) and the shared shingle count per aligned passage.

    A shingle has at most one match, always within the same row: the source shingle at the same position or,
    failing that, an equal one shifted by an edit.
    """
    row = np.repeat(np.arange(len(target_shingles.lengths)), target_shingles.lengths)
    aligned = np.flatnonzero(target_shingles.values == source_shingles)
    mismatched = np.flatnonzero(target_shingles.values != source_shingles)
    row_shingle_keys = (
        (row[mismatched] << 32) | side[mismatched]
        for side in (target_shingles.values, source_shingles)
    )
    _, target_pos, source_pos = np.intersect1d(*row_shingle_keys, return_indices=True)
    is_near = np.abs(mismatched[target_pos] - mismatched[source_pos]) < width
    target_pos, source_pos = (
        np.concatenate((aligned, mismatched[side[is_near]]))
        for side in (target_pos, source_pos)
    )

    increments = np.bincount(
        np.maximum(np.maximum(target_pos, source_pos) - width + 1, 0),
        minlength=len(row) + 1,
    )
    decrements = np.bincount(
        np.minimum(target_pos, source_pos) + 1, minlength=len(row) + 1
    )
    in_bounds = np.arange(len(row)) + width <= target_shingles.offsets[row + 1]
    match_positions = np.full(len(row), -1)
    match_positions[target_pos] = source_pos
    return match_positions, np.cumsum(increments - decrements)[:-1] * in_bounds


def _merge_into_spans(
    target_shingles: Ragged, similar_starts: np.ndarray, matched: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the passages at ``similar_starts``, trim to ``matched`` shingles, and drop spans shorter than ``width``."""
    breaks = np.flatnonzero(
        (np.diff(similar_starts) > width)
        | (np.diff(target_shingles.row_at(similar_starts)) > 0)
    )
    first_starts = np.append(similar_starts[:1], similar_starts[breaks + 1])
    last_starts = np.append(similar_starts[breaks], similar_starts[-1:])
    span_starts = matched[np.searchsorted(matched, first_starts)]
    span_ends = matched[np.searchsorted(matched, last_starts + width) - 1] + 1
    is_long_enough = span_ends - span_starts >= width
    return span_starts[is_long_enough], span_ends[is_long_enough]


def _group_intervals(
    rows: DataFrame, key: Sequence[str], start: str, end: str, gap: int = 0
) -> GroupedData:
    """For each key, group intervals that overlap or are at most ``gap`` apart (gaps and islands)."""
    window = Window.partitionBy(*key).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = rows.withColumn("opens", col(start) > previous_max_end + gap)
    return flagged.withColumn("island", count_if("opens").over(window)).groupBy(
        *key, "island"
    )
