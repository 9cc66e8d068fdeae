"""Compute 64-bit hashes of words and shingles (word n-grams) for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epispark.llm.arrays import GOLDEN, Ragged, mix_hash, lengths_to_offsets, ranges

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that match ``WHITESPACE_CHARS``."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def encode_with_terminator(texts: pa.Array, terminator: bytes) -> Ragged:
    """Encode each text as UTF-8 and append ``terminator``."""
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    return Ragged.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), suffix, separator)
    )


def hash_plain_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on whitespace and hash each word."""
    encoded = encode_with_terminator(pc.ascii_lower(texts), b" ")
    return _hash_words(encoded, ~is_whitespace(encoded.values))


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase all Unicode letters, split on whitespace and punctuation, and hash each word."""
    encoded = encode_with_terminator(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), b" "
    )
    data = encoded.values
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # In UTF-8, Latin-1 symbols start with C2 and general punctuation starts with E2 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[
        np.concatenate(
            (
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            )
        )
    ] = False
    return _hash_words(encoded, word_mask)


def _hash_words(encoded: Ragged, word_mask: np.ndarray) -> Ragged:
    """Hash each contiguous run of bytes selected by ``word_mask``, in 8-byte chunks."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(
        len(word_mask),
        "<u8",
        np.append(encoded.values, np.zeros(8, np.uint8)),
        strides=1,
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix_hash(
            (uint64_view[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = 8 * ranges(1, n_extra_chunks)
    hashes[long_word_idx] += np.add.reduceat(
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    hashes[long_word_idx] = mix_hash(hashes[long_word_idx])
    return Ragged(hashes, np.searchsorted(starts, encoded.offsets))


class RollingHash:
    """Rabin-Karp rolling hash that hashes any contiguous slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(np.full(len(values), GOLDEN)), out=self._sums[1:])
        self._unshift = np.cumprod(np.full(len(values), inverse))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the slices defined by ``starts`` and ``lengths``."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]


def hash_shingles(words: Ragged, size: int, *, short_as_one: bool = False) -> Ragged:
    """Hash every shingle of ``size`` words, in order.

    A text with fewer words yields no shingles, unless ``short_as_one`` is set, in which case its words (if any)
    form a single shingle.
    """
    sizes = np.clip(words.lengths, 1 if short_as_one else size, size)
    counts = np.maximum(words.lengths - sizes + 1, 0)
    hashes = RollingHash(words.values).of(
        ranges(words.offsets[:-1], counts), np.repeat(sizes, counts)
    )
    return Ragged(mix_hash(hashes), lengths_to_offsets(counts))
