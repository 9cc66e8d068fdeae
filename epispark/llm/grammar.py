"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from epispark.llm.arrays import GOLDEN, run_start_mask, mix_hash, lengths_to_offsets

# Storing a rule takes three integers, so it only saves space for pairs that occur at least four times.
_MIN_PAIR_COUNT = 4
# Each pass replaces all pairs whose count is within this factor of the highest count.
_FREQUENCY_BAND = 16
# Small enough for a batch's hash slots to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Grammar:
    """Token ids encoded as a ``sequence`` of grammar symbols.

    Terminal symbol ``s`` maps to the id ``alphabet[s]``. Symbols beyond the alphabet refer to rules: rule ``r``
    produces ``left[r]`` followed by ``right[r]``, which together expand to ``rule_lengths[r]`` ids.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            (np.ones(len(self.alphabet), np.int64), self.rule_lengths.astype(np.int64))
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, end)
        base_offset = self._offsets[first]
        symbols = self.sequence[first:last].astype(np.intp)
        positions = self._offsets[first:last] - base_offset
        expanded = np.empty(self._offsets[last] - base_offset, np.intp)
        while len(symbols):
            # Each nonterminal is overwritten by its left child in the next iteration.
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rules = symbols[nonterminals] - len(self.alphabet)
            positions = positions[nonterminals]
            left = self.left[rules].astype(np.intp)
            symbols = np.concatenate((left, self.right[rules]))
            positions = np.concatenate((positions, positions + self._lengths[left]))
        return self.alphabet.astype("<u4")[
            expanded[start - base_offset : end - base_offset]
        ]


def compress(token_ids: np.ndarray) -> Grammar:
    """Repeatedly replace the most frequent pairs of adjacent symbols with new symbols while doing so saves space.

    Each pass replaces a whole frequency band rather than a single pair, until no pair occurs at least
    ``_MIN_PAIR_COUNT`` times. Symbols are widened from 16 to 32 bits when needed.
    """
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[token_ids]
    left = np.empty(0, np.uint32)
    right = np.empty(0, np.uint32)
    lengths = np.ones(len(alphabet), np.int64)
    # Once computed, a mask of where a frequent pair may start. No rule ever spans the two halves of a rare pair.
    is_active = None

    while True:
        symbol_type, pair_type = (
            (np.uint16, np.uint32)
            if len(lengths) <= 1 << 16
            else (np.uint32, np.uint64)
        )
        bits = np.iinfo(symbol_type).bits
        starts = slice(None) if is_active is None else np.flatnonzero(is_active[:-1])
        pairs = (
            sequence[:-1][starts].astype(pair_type, copy=False) << bits
        ) | sequence[1:][starts]
        unique_pairs, counts = _find_frequent_pairs(pairs)
        repeat_positions = np.flatnonzero(sequence[:-1] == sequence[1:])
        overlap_positions = _select_alternate_positions(
            repeat_positions[1:][np.diff(repeat_positions) == 1]
        )
        overlap_pairs = np.sort(
            sequence[overlap_positions].astype(pair_type) * ((1 << bits) + 1)
        )
        counts -= np.searchsorted(
            overlap_pairs, unique_pairs, side="right"
        ) - np.searchsorted(overlap_pairs, unique_pairs)
        threshold = max(_MIN_PAIR_COUNT, counts.max(initial=0) // _FREQUENCY_BAND)
        frequent = np.flatnonzero(counts >= threshold)
        if not len(frequent):
            return Grammar(
                alphabet,
                left,
                right,
                lengths[len(alphabet) :],
                sequence.astype(symbol_type),
            )
        # Break ties by hash. In symbol order, only one pair of an ascending run would be replaced per pass.
        ranks = (counts[frequent].astype(np.uint64) << 32) | (
            mix_hash(unique_pairs[frequent].astype(np.uint64)) >> 32
        )
        candidates = unique_pairs[frequent[np.argsort(ranks, kind="stable")]]
        positions, pair_ids = _find_pair_occurrences(pairs, candidates)
        if is_active is not None:
            positions = starts[positions]
        if threshold == _MIN_PAIR_COUNT:
            is_active = np.zeros(len(sequence), bool)
            is_active[positions] = True
        positions, pair_ids = _resolve_overlaps(positions, pair_ids)

        meets_min_count = (
            np.bincount(pair_ids, minlength=len(candidates)) >= _MIN_PAIR_COUNT
        )
        should_replace = meets_min_count[pair_ids]
        positions = positions[should_replace]
        new_rules = candidates[meets_min_count]
        sequence[positions + 1] = (len(lengths) + np.cumsum(meets_min_count) - 1)[
            pair_ids[should_replace]
        ]
        sequence = np.delete(sequence, positions)
        if is_active is not None:
            is_active = np.delete(is_active, positions)
        new_left = (new_rules >> bits).astype(symbol_type)
        new_right = new_rules.astype(symbol_type)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted pairs that occur at least ``_MIN_PAIR_COUNT`` times (most do not) and their counts."""
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    boundaries = np.flatnonzero(
        np.diff(sorted_pairs[lag:] == sorted_pairs[:-lag], prepend=False, append=False)
    )
    return sorted_pairs[boundaries[::2]], boundaries[1::2] - boundaries[::2] + lag


def _find_pair_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each occurrence of a candidate pair, and that pair's index in ``candidates``."""
    pair_bits = 8 * pairs.itemsize
    slot_bits = len(candidates).bit_length() + 4
    multiplier = (GOLDEN >> (64 - pair_bits)).astype(pairs.dtype)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * multiplier) >> (pair_bits - slot_bits)

    hash_table = np.zeros(1 << slot_bits, np.int32)
    is_occupied = np.zeros(1 << slot_bits, bool)
    hash_table[hash_to_slots(candidates)], is_occupied[hash_to_slots(candidates)] = (
        np.arange(len(candidates)),
        True,
    )
    batches = np.array_split(pairs, 1 + len(pairs) // _PAIR_BATCH_SIZE)
    positions = np.flatnonzero(
        np.concatenate(
            [is_occupied.take(hash_to_slots(batch), mode="wrap") for batch in batches]
        )
    )
    hits = pairs.take(positions)
    pair_ids = hash_table.take(hash_to_slots(hits))
    # Fall back to binary search for the few hash collisions.
    collisions = np.flatnonzero(candidates.take(pair_ids) != hits)
    order = np.argsort(candidates)
    pair_ids[collisions] = order.take(
        np.searchsorted(candidates[order], hits[collisions]), mode="clip"
    )
    is_match = candidates.take(pair_ids) == hits
    return positions[is_match], pair_ids[is_match]


def _resolve_overlaps(
    positions: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping occurrences, resolving each overlap in favor of the higher pair id."""
    is_adjacent = np.diff(positions) == 1
    is_dropped = np.zeros(len(positions), bool)
    is_dropped[:-1] = is_adjacent & (pair_ids[1:] > pair_ids[:-1])
    is_dropped[1:] |= is_adjacent & (pair_ids[:-1] > pair_ids[1:])
    # A pair overlaps itself in a run of identical symbols, so drop every second occurrence.
    is_dropped[
        _select_alternate_positions(
            np.flatnonzero(is_adjacent & (pair_ids[:-1] == pair_ids[1:])) + 1
        )
    ] = True
    selected = np.flatnonzero(~is_dropped)
    return positions[selected], pair_ids[selected]


def _select_alternate_positions(positions: np.ndarray) -> np.ndarray:
    """Return every other position in each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
