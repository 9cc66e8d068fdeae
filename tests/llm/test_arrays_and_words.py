from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from epispark.llm import tokenizing
from epispark.llm.arrays import rechunk_batches, rebatch_by_key
from epispark.llm.tokenizing import WordEncoder
from epispark.llm.words import hash_normalized_words, hash_plain_words, hash_shingles
from tests.llm.corpora import lower, split

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)

_SPACES = " \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000"
_TEXT_FRAGMENTS = [
    *_SPACES,
    *"\u0301aAzÉéΣà×1.,'!$(\"-🙂",
    "  ",
    "'s",
    "longerword",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def to_record_batches(
    values: list, batch_size: int, column: str
) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({column: values[start : start + batch_size]})
        for start in range(0, len(values), batch_size)
    ]


@hypothesis_settings
@given(texts)
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    words = [split(lower(text)) for text in texts]
    hashed = hash_plain_words(pa.array(texts))
    for expected, actual in (
        (words, hashed),
        ([list(zip(row, row[1:])) for row in words], hash_shingles(hashed, 2)),
    ):
        assert actual.lengths.tolist() == list(map(len, expected))
        flat = sum(expected, [])
        assert (
            len(set(zip(flat, actual.values)))
            == len(set(flat))
            == len(set(actual.values))
        )


def test_normalized_hashes_ignore_case_and_punctuation():
    hashed = hash_normalized_words(
        pa.array(
            ["“Größe”, l’ÉTÉ—2\u00a0ans!", "grösse l été 2 ans", "grosse l ete 2 ans"]
        )
    )
    assert hashed.row(0).tolist() == hashed.row(1).tolist() != hashed.row(2).tolist()


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=40), max_size=30), st.integers(1, 7))
def test_rechunking_is_independent_of_input_batch_size(texts, batch_size):
    actual, expected = (
        [
            chunk["text"].to_pylist()
            for chunk in rechunk_batches(to_record_batches(texts, n, "text"), 70)
        ]
        for n in (batch_size, 100)
    )
    assert actual == expected and sum(actual, []) == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 6), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_never_splits_groups(keys, batch_size):
    batches = rebatch_by_key(to_record_batches(keys, batch_size, "key"), "key")
    groups = [
        group.tolist()
        for rows, offsets in batches
        for group in np.split(rows["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@pytest.fixture(scope="module")
def encoders(byte_bpe, word_bpe) -> dict[str, WordEncoder]:
    return {
        path: WordEncoder(Path(path).read_text("utf-8"))
        for path in (byte_bpe, word_bpe)
    }


@hypothesis_settings
@given(texts)
def test_per_word_encoding_matches_full_text_encoding(encoders, plain_ids, texts):
    for path, encoder in encoders.items():
        ids = encoder.encode(pa.array(texts), 7).ids
        assert [ids.row(row).tolist() for row in range(len(texts))] == [
            [*plain_ids(path, text), 7] for text in texts
        ]


def test_encoder_handles_cache_collisions_and_long_common_prefixes(
    byte_bpe, word_bpe, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 2)
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_IDS", 100)
    similar_words = [
        f" {'abcdefghijklmnopqrs'[:length]}{suffix}"
        for length in range(19)
        for suffix in ("", "x", "\x00", "ÿ")
    ]
    for path in (byte_bpe, word_bpe):
        encoder = WordEncoder(Path(path).read_text("utf-8"))
        for text in (*similar_words, *similar_words[::-1], "".join(similar_words)):
            assert encoder.encode(pa.array([text]), 7).ids.values.tolist() == [
                *plain_ids(path, text),
                7,
            ]


def test_chunk_size_does_not_affect_token_ids_or_sentence_ends(encoders, monkeypatch):
    texts = pa.array(["One. Two!\nThree", "", "café$$ (four.) five?", "six."] * 3)

    def encode_to_lists(encoder: WordEncoder) -> list[list[int]]:
        (values, offsets), sentence_ends = encoder.encode(texts, 7)
        return [values.tolist(), offsets.tolist(), sentence_ends.tolist()]

    expected = [encode_to_lists(encoder) for encoder in encoders.values()]
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 17)
    assert [encode_to_lists(encoder) for encoder in encoders.values()] == expected
    assert all(
        len(encoder.encode(texts[:0], 7).ids.values) == 0
        for encoder in encoders.values()
    )


def test_rejects_tokenizer_with_multi_word_added_token(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.add_tokens(["node.js"])
    with pytest.raises(ValueError, match="more than one word"):
        WordEncoder(tokenizer.to_str())


def test_rejects_tokenizer_that_depends_on_cross_word_context(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="more than one word"):
        WordEncoder(tokenizer.to_str())
