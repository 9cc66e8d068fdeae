import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from epispark.llm.scoring import score_documents
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    random_text,
    split,
    with_clashing_columns,
)


def iter_bit_contexts(text: str | None, depth: int):
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted(events: list[tuple[bytes, str]]) -> Fraction:
    """Compute the context-tree weighting (CTW) probability from its definition, using exact arithmetic."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    children = defaultdict(list)
    for context, bit in events:
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 20), (6, 1_000)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, broadcast_keys
):
    train_texts = ["abab abab Abac", "cab é cabab", "abab abab Abac", None, "b"]
    texts = [*train_texts, "abac zé ab", ""]
    trees = defaultdict(list)
    for bit_prefix, context, bit in (
        event for text in train_texts for event in iter_bit_contexts(text, depth)
    ):
        trees[bit_prefix].append((context, bit))

    def score(text: str | None) -> float:
        events = iter_bit_contexts(text, depth)
        return sum(
            math.log10(
                weighted([*trees[prefix], tuple(event)]) / weighted(trees[prefix])
            )
            for prefix, *event in events
        )

    scored = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") >= 5, depth, broadcast_keys
    )
    assert_same_rows(scored.select("doc_id", "score"), enumerate(map(score, texts)))


def test_unigram_scores_match_reference_and_held_out_prose_compresses_better_than_noise(
    spark,
):
    noise = "".join(random.Random(0).sample(random_text("noise", 300), 1_500))
    rows = (
        [(i, random_text(i, 150)) for i in range(60)] + [(70, noise)] + EDGE_CASE_ROWS
    )
    docs = with_clashing_columns(documents(spark, rows))
    scored = score_documents(
        docs, col("doc_id").between(50, 9_002), broadcast_keys=2_000
    )

    tokenized = [
        (doc_id, 50 <= (doc_id or 0) <= 9_002, [*split(lower(text)), None])
        for doc_id, text in rows
    ]
    train_counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = train_counts.total()
    smoothed_total = train_counts.total() + len(train_counts) + 1

    def compute_unigram_stats(tokens: list) -> tuple:
        n_known = sum(token in train_counts for token in tokens)
        return (
            len(tokens),
            n_known,
            total,
            sum(
                math.log10((train_counts[token] + 1) / smoothed_total)
                for token in tokens
            ),
        )

    assert_same_rows(
        scored.select(scored.columns[:6]),
        [
            (doc_id, held_out, *compute_unigram_stats(tokens))
            for doc_id, held_out, tokens in tokenized
        ],
    )
    code_lengths = {row.doc_id: row.bits_per_byte for row in scored.collect()}
    assert (
        max(code_lengths[doc_id] for doc_id in range(50, 60)) < 2.5
        and code_lengths[70] > 6
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_documents(documents(spark, [(1, "é a")]), lit(True))
    assert_same_rows(
        scored.select("n_known", "train_tokens", "n_bytes", "bits_per_byte"),
        [(0, 0, 5, 8.0)],
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).collect() == []
