"""Vectorized NumPy and Arrow helpers for processing batches of documents in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
# The odd 64-bit constants of the SplitMix generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self, start: int, end: int) -> "Ragged":
        """Return a view of the rows in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``amounts``, which must be aligned with ``values``."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), np.result_type(amounts, np.int64))
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_bytes(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(n: int) -> np.ndarray:
    """Return deterministic odd multipliers for ``n`` multiplicative hash functions."""
    return mix_hash(np.arange(1, n + 1, dtype=np.uint64) * GOLDEN) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def text_sizes(batch: pa.RecordBatch, column: str = "text") -> np.ndarray:
    """Return the byte length of ``column`` in each row, plus a fixed per-row overhead."""
    return pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 16


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int = CHUNK_BYTES,
    sizes: Callable[[pa.RecordBatch], np.ndarray] = text_sizes,
) -> Batches:
    """Regroup rows into chunks that end on reaching ``target_size``, regardless of Spark's batch boundaries."""
    buffered, remaining_size = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(sizes(batch))
        start = 0
        while (end := np.searchsorted(offsets, offsets[start] + remaining_size)) < len(
            offsets
        ):
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_size = target_size
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_size -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with their group offsets, never splitting consecutive rows with the same integer ``key``."""

    def concat_with_offsets(
        slices: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(slices)
        return combined, np.append(
            np.flatnonzero(run_start_mask(combined[key].to_numpy())), len(combined)
        )

    buffered = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield concat_with_offsets([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield concat_with_offsets(buffered)
