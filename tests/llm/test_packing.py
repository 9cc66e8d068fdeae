import random
from itertools import combinations

import numpy as np
import pytest

from epispark.llm.packing import find_optimal_cuts, pack_documents, explode_segments
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)

ROWS = [(7 * i % 170, random_text(i, 3 * i)) for i in range(170)] + EDGE_CASE_ROWS


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 9), k=11)])
    costs = dict(zip(positions, rng.choices((0, 2, 7, 30), k=12)))

    def compute_cost(cuts) -> float:
        sizes = np.diff(cuts)
        return (
            (16 - sizes).sum() + sum(map(costs.get, cuts[1:]))
            if sizes.max() <= 16
            else np.inf
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for n in range(11)
        for inner_cuts in combinations(positions[1:-1], n)
    )
    assert compute_cost(
        find_optimal_cuts(positions, np.array(list(costs.values())), 16)
    ) == min(map(compute_cost, candidates))


def test_segments_contain_every_token_once_and_in_order(spark, byte_bpe, plain_ids):
    docs = with_clashing_columns(documents(spark, ROWS))
    sequences = pack_documents(
        docs, byte_bpe, pad_id=9, chunk_bytes=80_000
    ).checkpoint()
    rebuilt_docs, tokens_by_sequence = [], {}
    for segment in (
        explode_segments(sequences).orderBy("sequence_id", "offset").collect()
    ):
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        sequence_tokens, ids = tokens_by_sequence.setdefault(
            segment.sequence_id, []
        ), unpack_token_ids(segment.ids)
        assert (segment.start, segment.offset, segment.length) == (
            len(rebuilt_docs[-1][2]),
            len(sequence_tokens),
            len(ids),
        )
        sequence_tokens += ids
        rebuilt_docs[-1][2].extend(ids)

    expected_docs = [(doc_id, [*plain_ids(byte_bpe, text), 0]) for doc_id, text in ROWS]
    assert sort_rows(rebuilt_docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected_docs
    )
    assert [row[:1] for row in rebuilt_docs] == sort_rows(row[:1] for row in ROWS)
    for sequence in sequences.collect():
        assert unpack_token_ids(sequence.ids) == tokens_by_sequence[
            sequence.sequence_id
        ] + [9] * (1024 - sequence.n_tokens)
    assert len({sequence_id >> 40 for sequence_id in tokens_by_sequence}) > 1
    assert sum(map(len, tokens_by_sequence.values())) > 0.96 * 1024 * len(
        tokens_by_sequence
    )

    repacked = pack_documents(
        docs.repartition(5), byte_bpe, pad_id=9, chunk_bytes=80_000
    )
    assert as_tuples(repacked, "sequence_id", "ids") == as_tuples(
        sequences, "sequence_id", "ids"
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, byte_bpe):
    five_tokens = " one two three four."
    docs = documents(
        spark, [(1, five_tokens * 2), (2, five_tokens * 2), (3, five_tokens * 6)]
    )
    segments = as_tuples(
        explode_segments(pack_documents(docs, byte_bpe, length=16)),
        "sequence_id",
        "doc_id",
        "start",
        "length",
    )
    assert segments == [(0, 1, 0, 11), (1, 2, 0, 11), (2, 3, 0, 15), (3, 3, 15, 16)]


def test_empty_input_returns_no_sequences(spark, byte_bpe):
    assert (
        explode_segments(pack_documents(documents(spark, []), byte_bpe)).collect() == []
    )
