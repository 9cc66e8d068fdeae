import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from epispark.llm import hamming
from epispark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    apply_random_edits,
    lower,
    sort_rows,
    random_text,
    split,
    with_clashing_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(rows: list[tuple], shingle_words: int) -> list[tuple]:
    sequences = [split(lower(text)) for _, text in rows]
    sets = [
        {
            tuple(tokens[i : i + shingle_words])
            for i in range(max(len(tokens) - shingle_words + 1, 1))
            if tokens
        }
        for tokens in sequences
    ]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and components[a] is not components[b]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(rows, sets, component_ids)
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return exact duplicates, variants above and below the threshold, a transitive chain, and texts sharing a passage."""
    original = words("original", 120)
    chain = words("chain", 400)
    passage = words("passage", 40)
    texts = [
        " ".join(original),
        *(apply_random_edits(original, seed, seed % 9) for seed in range(90)),
    ]
    texts += [
        random_text("copied", 50),
        random_text("copied", 50).upper().replace("É", "é").replace("SS", "ß"),
    ] * 25
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(passage + words(seed, 15)) for seed in range(40)]
    texts += ["two words", "Two\twords ", "words two"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_components_match_brute_force(spark, corpus):
    components = find_near_duplicates(
        with_clashing_columns(documents(spark, corpus)), shingle_words=4
    )
    assert as_tuples(components, *RESULT_COLUMNS) == brute_force_components(corpus, 4)
    assert components.where("kept != (doc_id <=> component_id)").isEmpty()


def test_small_blocks_and_hot_keys_do_not_affect_components(
    spark, corpus, at_scale, monkeypatch
):
    monkeypatch.setattr(hamming, "_SIGNATURES_PER_SLICE", 4)
    components = find_near_duplicates(documents(spark, corpus), block_shingles=2_000)
    assert as_tuples(components, *RESULT_COLUMNS) == brute_force_components(corpus, 5)


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    nine_words = words("threshold", 9)
    exactly_at_threshold = [(1, " ".join(nine_words)), (2, " ".join(nine_words[:8]))]
    below_threshold = [
        (3, " ".join(words("below", 8))),
        (4, " ".join(words("below", 7))),
    ]
    same_id = [
        (5, apply_random_edits(words("same", 100_000), seed, 1)) for seed in range(2)
    ]
    docs = with_clashing_columns(
        documents(
            spark, exactly_at_threshold + below_threshold + same_id + EDGE_CASE_ROWS
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert as_tuples(deduplicated, "doc_id") == sort_rows(
        [(1,), (3,), (4,), (5,), *((row[0],) for row in set(EDGE_CASE_ROWS))]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_similarity_threshold_too_low_for_signatures(spark):
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), min_percent=60)


def test_signatures_within_hamming_radius_share_an_index_key(spark):
    rng = np.random.default_rng(0)
    variants = np.zeros((30, hamming.CHUNKS, 8), np.uint8)
    variants[:, :, : hamming.SYMBOLS_PER_CHUNK] = rng.integers(
        0, 256, (hamming.CHUNKS, hamming.SYMBOLS_PER_CHUNK)
    )
    for i, variant in enumerate(variants[1:]):
        # Worst case: two mismatched symbols in every chunk but one.
        for chunk, symbols in enumerate(variant):
            positions = rng.choice(
                hamming.SYMBOLS_PER_CHUNK,
                1 if chunk == i % hamming.CHUNKS else 2,
                False,
            )
            symbols[positions] ^= rng.integers(1, 256, len(positions), np.uint8)
    signatures = variants.view("<i8")[:, :, 0].tolist()
    rows = [
        (node, signature, signatures[0]) for node, signature in enumerate(signatures)
    ]
    nodes = spark.createDataFrame(
        rows, "node long, signature array<long>, original array<long>"
    )

    distances = [
        row[0]
        for row in nodes.select(hamming.distance("signature", "original")).collect()
    ]
    assert distances == [0] + [hamming.RADIUS] * 29
    entries = hamming.index_keys(nodes).collect()
    original_keys = {key for node, key in entries if node == 0}
    assert {node for node, key in entries if key in original_keys} == set(range(30))


def test_signature_distance_follows_expected_binomial_distribution():
    texts = [
        " ".join(words(seed, 100)[start : start + 90])
        for seed in range(300)
        for start in (0, 10)
    ]
    sets = shingle_sets(pa.array(texts), 2)
    symbols = (
        hamming.compute_signatures(sets)
        .values.to_numpy()
        .view(np.uint8)
        .reshape(len(texts), -1)
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 20 / 99, abs=1)
    assert distances.std() == pytest.approx(4.8, abs=0.7)
