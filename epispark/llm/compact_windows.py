"""MinHash signatures for all passages of a text, computed with compact windows (Feng and Deng, 2021).

In the Cartesian tree over a text's shingle hashes, each node is the minimum of a window, and every passage
inside that window that contains the node has the same min-hash. For each hash function, all ``n`` passages
of ``width`` shingles can therefore be represented by about ``2 n / width`` windows.
"""

from typing import NamedTuple

import numpy as np

from epispark.llm.arrays import (
    Ragged,
    mix_hash,
    odd_multipliers,
    lengths_to_offsets,
    count_unique_values,
)


class Windows(NamedTuple):
    """Cartesian tree nodes: ``centre`` is the position of the leftmost minimum in ``[left, right)``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Signatures(NamedTuple):
    """Band signatures: passages starting in ``[first, last]`` share a ``key`` and a first min-hash at ``anchor``."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def compact_windows(hashes: Ragged, width: int) -> Windows:
    """Return each row's Cartesian tree nodes that span at least ``width`` values, sorted by position.

    ``width`` must be at least 2. The trees for all rows are built together, level by level. Tied minima are
    split in the same step, so repetitive text does not produce a deep tree.
    """
    nodes_by_level = [np.empty((3, 0), np.int64)]
    values = hashes.values
    lefts = hashes.offsets[:-1]
    lengths = hashes.lengths
    while (is_wide := lengths >= width).any():
        values = values[np.repeat(is_wide, lengths)]
        lefts = lefts[is_wide]
        lengths = lengths[is_wide]
        level = Ragged(values, lengths_to_offsets(lengths))
        starts = level.offsets[:-1]
        ends = level.offsets[1:]
        roots = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, starts), lengths)
        )
        subtree_idx = level.row_at(roots)
        shift = lefts - starts
        window_starts = np.maximum(starts[subtree_idx], np.append(0, roots[:-1] + 1))
        nodes_by_level.append(
            np.stack((window_starts, roots, ends[subtree_idx])) + shift[subtree_idx]
        )

        bounds = np.sort(np.concatenate((level.offsets, roots, roots + 1)))
        lefts = bounds[:-1] + shift.take(level.row_at(bounds[:-1]), mode="clip")
        lengths = np.diff(bounds)
    nodes = np.concatenate(nodes_by_level, axis=1)
    nodes = nodes[:, nodes[2] - nodes[0] >= width]
    return Windows(*nodes[:, np.argsort(nodes[1])])


def passage_signatures(
    shingles: Ragged, width: int, num_bands: int, hashes_per_band: int
) -> Signatures:
    """For each LSH band, return the intervals of passages that share all of the band's min-hashes.

    Each hash function's windows partition the passage start positions into intervals. An interval join across
    the band's functions gives the intervals on which every min-hash is constant.
    """
    band_signatures = []
    for factors in odd_multipliers(num_bands * hashes_per_band).reshape(num_bands, -1):
        hashes = (
            Ragged(
                ((shingles.values * factor) >> 32).astype(np.uint32), shingles.offsets
            )
            for factor in factors
        )
        trees = [compact_windows(hash_values, width) for hash_values in hashes]
        starts_by_tree = [
            np.maximum(windows.left, windows.centre - width + 1) for windows in trees
        ]
        starts, _ = count_unique_values(np.concatenate(starts_by_tree))

        band_key = np.full(len(starts), factors[0])
        ends_by_tree = []
        centres = []
        for windows, tree_starts in zip(trees, starts_by_tree):
            window_idx = np.searchsorted(tree_starts, starts, side="right") - 1
            centres.append(windows.centre[window_idx])
            ends_by_tree.append(
                np.minimum(centres[-1], windows.right[window_idx] - width)
            )
            band_key = mix_hash(band_key + shingles.values[centres[-1]])
        band_signatures.append(
            (band_key.view(np.int64), starts, np.min(ends_by_tree, axis=0), centres[0])
        )
    return Signatures(*map(np.concatenate, zip(*band_signatures)))
