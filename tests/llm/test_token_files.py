from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epispark.llm.grammar import compress
from epispark.llm.token_files import MAGIC, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)

ROWS = [(7 * i % 120, random_text(i % 40, 200)) for i in range(120)] + EDGE_CASE_ROWS

phrases = st.lists(st.integers(0, 3), min_size=1, max_size=4)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.tuples(phrases, st.integers(1, 20)), min_size=1), st.data())
def test_compression_round_trips_any_range(runs, data):
    ids = np.array(
        [token_id for phrase, n_repeats in runs for token_id in phrase * n_repeats],
        np.uint32,
    )
    grammar = compress(ids)
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_nested_rules_compress_repeats_to_few_symbols():
    grammar = compress(np.tile(np.array([70_000, 5, 9], np.uint32), 4_096))
    assert (
        len(grammar.sequence) + 2 * len(grammar.left) < 60
        and grammar.rule_lengths.max() > 1_000
    )


@pytest.mark.parametrize("n_ids", [65_530, 70_000])
def test_compression_round_trips_alphabets_near_16_bit_limit(n_ids):
    ids = np.tile(np.random.default_rng(0).permutation(n_ids).astype(np.uint32), 4)
    grammar = compress(ids)
    assert len(grammar.left) and np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("n_ids", [30_000, 65_530])
def test_long_infrequent_repeat_compresses_to_single_rule(n_ids):
    rng = np.random.default_rng(0)
    filler = np.concatenate([rng.permutation(n_ids) for _ in range(8)])
    ids = np.concatenate(
        [np.append(chunk, np.arange(1_000)) for chunk in np.split(filler, 4)]
    ).astype(np.uint32)
    grammar = compress(ids)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 4
    assert grammar.rule_lengths.max() == 1_000 and np.array_equal(
        grammar.expand(0, len(ids)), ids
    )


def test_token_files_round_trip_in_order_and_support_lookup_by_doc_id(
    spark, word_bpe, plain_ids, out
):
    docs = with_clashing_columns(documents(spark, ROWS))
    index = write_token_files(
        docs, out, word_bpe, end_id=2, shard_bytes=40_000
    ).collect()
    rows = read_token_files(spark, out).orderBy("start").collect()

    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*plain_ids(word_bpe, text), 2]) for doc_id, text in ROWS
    )
    assert [row[:1] for row in actual] == sort_rows(row[:1] for row in ROWS)
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [len(ids) for _, ids in actual]
    ).tolist()
    files = [path.read_bytes() for path in Path(out).glob("*.repair")]
    assert len(files) > 2 and all(content.startswith(MAGIC) for content in files)
    assert (
        sum(map(len, files))
        == sum(shard.n_bytes for shard in index)
        < 1.5 * sum(row.n_tokens for row in rows)
    )

    selected_rows = (
        read_token_files(spark, out, doc_ids=[5, 9008, 123_456])
        .orderBy("start")
        .collect()
    )
    assert len(selected_rows) == 3 and selected_rows == [
        row for row in rows if row.doc_id in (5, 9008)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, out, word_bpe, end_id=2)


def test_empty_input_returns_empty_index(spark, word_bpe, out):
    assert (
        write_token_files(documents(spark, []), out, word_bpe, end_id=2).collect() == []
    )
    assert read_token_files(spark, out).collect() == []
