"""Text encoding with a ``tokenizers`` tokenizer file, caching token ids per word to avoid repeated work."""

import re
from array import array
from collections.abc import Callable
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epispark.llm.arrays import (
    GOLDEN,
    Ragged,
    rechunk_batches,
    lengths_to_offsets,
    ranges,
)
from epispark.llm.words import is_whitespace

_SLOT_BITS = 21
_MAX_CACHED_WORD_BYTES = 15
_MAX_REMEMBERED_IDS = 8 << 20
# Small enough for a chunk's arrays and tokens to fit in the CPU cache.
_BYTES_AT_ONCE = 1 << 18
_WORD_BATCH_SIZE = 256

# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_WHITESPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xa0\xc2"
_WORD_ENDS = b'!"#$%&()*+,.'
_SENTENCE_ENDS = b".!?"
_CLOSING_PUNCTUATION = b"\"')]"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = " It's  a test, e.g. this one.\nOr\n\nÉté \u00a0 x\t(12345) so!! x$$ f(x) ...\r\n end?\n  "


class EncodedBatch(NamedTuple):
    """Token ``ids`` for a batch of texts, and the token offsets of sentence or line boundaries inside those texts."""

    ids: Ragged
    sentence_ends: np.ndarray


class WordEncoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split where whitespace begins and between a letter and punctuation such as a comma. Each word's token
    ids are cached in a fixed-size hash table. This requires a tokenizer that splits at the same boundaries, as
    byte-level and word-level BPE do. Raises ``ValueError`` if the tokenizer gives different ids for a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_translation_table(self._tokenizer)
        # Each slot is three int64s: two pack the word's bytes and length, and one packs its ids' offset and count.
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.int64)
        self._ids = array("I")
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]), 0).ids.values[:-1].tolist() != expected_ids:
            raise ValueError("this tokenizer's tokens depend on more than one word")

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Encode each text as token ids followed by ``end_id``."""
        batches = rechunk_batches([pa.record_batch({"text": texts})], _BYTES_AT_ONCE)
        parts = [
            self._encode_at_once(chunk, end_id)
            for chunk in [batch["text"] for batch in batches] or [texts]
        ]
        values, lengths = zip(*((part.ids.values, part.ids.lengths) for part in parts))
        starts = lengths_to_offsets([len(ids) for ids in values])
        sentence_ends = np.concatenate(
            [start + part.sentence_ends for start, part in zip(starts, parts)]
        )
        return EncodedBatch(
            Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))),
            sentence_ends,
        )

    def _encode_at_once(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        text = Ragged.from_bytes(texts)
        boundaries = _find_word_boundaries(text)
        ids = self._ids_of(Ragged(text.values, boundaries))
        offsets = ids.offsets[np.searchsorted(boundaries, text.offsets)]
        terminated_ids = Ragged(
            np.insert(ids.values, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
        sentence_breaks = np.flatnonzero(_ends_sentence(text.values, boundaries[:-1]))
        rows = text.row_at(boundaries[sentence_breaks])
        return EncodedBatch(
            terminated_ids,
            (ids.offsets[sentence_breaks] + rows)[
                boundaries[sentence_breaks] > text.offsets[rows]
            ],
        )

    def _ids_of(self, words: Ragged) -> Ragged:
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._slots[:], self._ids = 0, array("I")
        prefix, suffix = _pack_word_keys(words)
        hashes = (
            prefix.view(np.uint64) ^ (suffix.view(np.uint64) * GOLDEN >> 7)
        ) * GOLDEN
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        cached_prefix, cached_suffix, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_prefix != prefix)
            | (cached_suffix != suffix)
            | (words.lengths > _MAX_CACHED_WORD_BYTES)
        )

        uncached_words = words.to_bytes().take(misses).dictionary_encode()
        spans[misses] = self._tokenize(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        self._slots[slots[misses]] = np.column_stack(
            (prefix[misses], suffix[misses], spans[misses])
        )
        counts = spans & 0xFFFFFFFF
        return Ragged(
            np.frombuffer(self._ids, np.uint32).take(ranges(spans >> 32, counts)),
            lengths_to_offsets(counts),
        )

    def _tokenize(self, words: pa.Array) -> np.ndarray:
        """Tokenize the words, cache their ids, and return each word's span packed as ``offset << 32 | count``."""
        words = words.cast(pa.string(), safe=False)
        is_plain = np.asarray(
            pc.match_substring_regex(words, f"^{_PLAIN_WORD.pattern}$")
        ) & bool(self._spelling)
        base_offset = len(self._ids)
        counts = self._tokenize_plain(words.filter(is_plain))
        for word in words.filter(~is_plain).cast(pa.binary()).to_pylist():
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
            self._ids.fromlist(ids)
            counts.append(len(ids))
        spans = np.empty(len(words), np.int64)
        counts = np.array(counts, np.int64)
        spans[np.argsort(~is_plain, kind="stable")] = (
            base_offset + lengths_to_offsets(counts)[:-1]
        ) << 32 | counts
        return spans

    def _tokenize_plain(self, words: pa.Array) -> list[int]:
        """Tokenize plain words directly with the model, cache their ids, and return the token count per word."""
        tokenize, words, counts = (
            self._tokenizer.model.tokenize,
            words.to_numpy(zero_copy_only=False),
            [],
        )
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            tokens = [
                tokenize(word.translate(self._spelling))
                for word in words[start : start + _WORD_BATCH_SIZE]
            ]
            self._ids.fromlist(list(map(attrgetter("id"), chain.from_iterable(tokens))))
            counts.extend(map(len, tokens))
        return counts


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], WordEncoder]:
    """Broadcast the tokenizer and return a getter for the worker's encoder. Executors do not need the file.

    The encoder is created lazily and stored in the broadcast value, so its cache is reused across tasks but not jobs.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> WordEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _build_translation_table(tokenizer: Tokenizer) -> list[str] | None:
    """Build a ``str.translate`` table that reproduces the preprocessing of plain words, or return None if none can.

    Normalization and pre-tokenization dominate the tokenizer's runtime, but usually only remap such words' characters.
    """

    def pre_tokenize(word: str) -> list[str]:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
    ):
        return None
    table = ["".join(pre_tokenize(chr(code))) for code in range(256)]
    letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
    is_equivalent = all(
        pre_tokenize(word) == [word.translate(table)]
        for word in (letters, f" {letters[::-1]}")
    )
    return table if is_equivalent else None


def _pack_word_keys(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into a cache key of two int64s: its first eight bytes, and its next seven bytes plus length."""
    padded = np.append(words.values, np.zeros(16, np.uint8))
    int64_windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=1)
    lengths = np.minimum(words.lengths, _MAX_CACHED_WORD_BYTES + 1)
    starts = words.offsets[:-1]
    byte_masks = np.array([(1 << 8 * n) - 1 for n in range(8)] + [-1] * 9)
    prefix = int64_windows[starts] & byte_masks.take(lengths)
    suffix = lengths.copy()
    long_words = np.flatnonzero(lengths > 8)
    suffix[long_words] |= (
        int64_windows[starts[long_words] + 8] & byte_masks.take(lengths[long_words] - 8)
    ) << 8
    return prefix, suffix


def _find_word_boundaries(text: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries, word ends, and the starts of words that begin a line."""
    data = text.values
    candidates = np.flatnonzero(data <= max(_WORD_ENDS))
    candidate_bytes = data.take(candidates)
    whitespace = candidates[is_whitespace(candidate_bytes)]
    punctuation = candidates[_is_in(candidate_bytes, _WORD_ENDS)]
    last_byte = data.take(whitespace - 1, mode="clip")
    penultimate_byte = data.take(whitespace - 2, mode="clip")
    word_ends = whitespace[
        (last_byte > 0x20)
        & (
            (last_byte < 0x80)
            | ~_is_in(penultimate_byte, _WHITESPACE_PENULTIMATE_BYTES)
        )
    ]
    line_starts = word_ends[data[word_ends] == ord("\n")] + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text.offsets] = is_boundary[word_ends] = True
    is_boundary[
        punctuation[
            _is_letter(data, punctuation - 1)
            | _is_accented_letter(data, punctuation - 2)
        ]
    ] = True
    is_boundary[
        line_starts[
            _is_letter(data, line_starts) | _is_accented_letter(data, line_starts)
        ]
    ] = True
    return np.flatnonzero(is_boundary)


def _is_in(data: np.ndarray, wanted: bytes) -> np.ndarray:
    return np.any([data == byte for byte in wanted], axis=0)


def _is_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data.take(positions, mode="clip") | 0x20) - np.uint8(ord("a")) < 26


def _is_accented_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check for accented Latin-1 letters: UTF-8 lead byte 0xC3, excluding the multiplication and division signs."""
    return (data.take(positions, mode="clip") == 0xC3) & ~_is_in(
        data.take(positions + 1, mode="clip"), b"\x97\xb7"
    )


def _ends_sentence(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    last_byte = data.take(boundaries - 1, mode="clip")
    terminator = np.where(
        _is_in(last_byte, _CLOSING_PUNCTUATION),
        data.take(boundaries - 2, mode="clip"),
        last_byte,
    )
    return _is_in(terminator, _SENTENCE_ENDS) | _is_in(data[boundaries], b"\r\n")
