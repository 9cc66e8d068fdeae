"""Order-preserving packing of documents into fixed-length training sequences."""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substr

from epispark.llm.arrays import Batches, Ragged, rechunk_batches, ranges
from epispark.llm.sharding import CHUNKS_PER_PARTITION, partition_by_size
from epispark.llm.tokenizing import EncodedBatch, broadcast_encoder

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class CutCosts:
    """Penalties, in padding tokens, for ending a sequence inside a document. Document boundaries have no penalty.

    A sentence longer than ``stride`` tokens may also be split every ``stride`` tokens, so that text without
    sentence boundaries still fills its sequences.
    """

    between_sentences: int = 6
    inside_sentence: int = 32
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    costs: CutCosts = CutCosts(),
    chunk_bytes: int = 3 << 20,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``n_tokens``, padded ``ids`` and ``pieces``.

    Documents are packed in id order, each followed by ``end_id``, and no token is dropped. Dynamic programming
    chooses the cuts that minimize padding plus ``costs``. It runs on about ``chunk_bytes`` of text at a time,
    which bounds task memory and wastes less than one sequence per chunk. ``ids`` are little-endian unsigned
    32-bit integers. Sequence ids are increasing but not consecutive, and the result does not depend on how the
    input is partitioned.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as needed. Null ids
    sort first, and rows with the same id are all packed consecutively. Empty input returns no sequences. Other
    columns are ignored.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Batches) -> Batches:
        n_sequences = 0
        for chunk in rechunk_batches(batches, chunk_bytes):
            encoded = get_encoder().encode(chunk["text"], end_id)
            cuts = find_optimal_cuts(
                *find_candidate_cuts(encoded, length, costs), length
            )
            sizes = np.diff(cuts)
            padded = np.full((len(sizes), length), pad_id, "<u4")
            padded[np.arange(length) < sizes[:, None]] = encoded.ids.values
            yield pa.record_batch(
                {
                    "sequence_id": (chunk["stretch"][0].as_py() << 40)
                    + n_sequences
                    + np.arange(len(sizes)),
                    "n_tokens": sizes,
                    "ids": Ragged(
                        padded.ravel(), length * np.arange(len(cuts))
                    ).to_bytes(),
                    "pieces": _build_segments(chunk["doc_id"], encoded.ids, cuts),
                }
            )
            n_sequences += len(sizes)

    return partition_by_size(docs, CHUNKS_PER_PARTITION * chunk_bytes).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per document segment, with its ``ids``, ``start`` in the document and position in the sequence."""
    segment_token_ids = substr(
        col("ids"), (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", segment_token_ids
    )


def find_candidate_cuts(
    encoded: EncodedBatch, length: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, at most ``length`` apart, and their costs."""
    cost_by_position = np.full(len(encoded.ids.values) + 1, -1, np.int32)
    cost_by_position[encoded.sentence_ends] = costs.between_sentences
    cost_by_position[encoded.ids.offsets] = 0
    boundaries = np.flatnonzero(cost_by_position >= 0)
    stride = min(costs.stride, length)
    n_splits = (np.diff(boundaries) - 1) // stride
    cost_by_position[
        np.repeat(boundaries[:-1], n_splits) + stride * ranges(1, n_splits)
    ] = costs.inside_sentence
    positions = np.flatnonzero(cost_by_position >= 0)
    return positions, cost_by_position[positions]


def find_optimal_cuts(
    positions: np.ndarray, costs: np.ndarray, length: int
) -> np.ndarray:
    """Select cuts from the first position to the last, at most ``length`` apart, that minimize padding plus cost.

    The total padding up to a position is ``length`` times the number of sequences, minus the position. The best
    predecessor is therefore the cheapest one within ``length`` tokens, a sliding-window minimum that is tracked
    with a monotonic queue.
    """
    queue = deque([(0, int(positions[0]), 0)])
    predecessors = [0]
    for index, (position, cost) in enumerate(
        zip(positions[1:].tolist(), costs[1:].tolist()), 1
    ):
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, best_index = queue[0]
        predecessors.append(best_index)
        total_cost = min_cost + length + cost
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, index))

    path = [len(predecessors) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _build_segments(
    doc_ids: pa.Array, doc_tokens: Ragged, cuts: np.ndarray
) -> pa.ListArray:
    boundaries = np.union1d(cuts, doc_tokens.offsets)
    starts = boundaries[:-1]
    doc_indices = doc_tokens.row_at(starts)
    segments = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_tokens.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": doc_tokens.lengths[doc_indices],
            "offset": starts - cuts[np.searchsorted(cuts, starts, side="right") - 1],
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, cuts).astype(np.int32), segments.to_struct_array()
    )
