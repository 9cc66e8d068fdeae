import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from epispark.llm import passages
from epispark.llm.arrays import Ragged, mix_hash, lengths_to_offsets
from epispark.llm.compact_windows import compact_windows, passage_signatures
from epispark.llm.passages import (
    Likeness,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    sort_rows,
    split,
    with_clashing_columns,
    words,
)

SPAN_COLUMNS = ("doc_id", "start_word", "end_word", "source_doc_ids")


def cartesian_nodes(
    values: list[int], left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left < min_width:
        return []
    root = values.index(min(values[left:right]), left)
    left_nodes = cartesian_nodes(values, left, root, min_width)
    right_nodes = cartesian_nodes(values, root + 1, right, min_width)
    return [*left_nodes, (left, root, right), *right_nodes]


@pytest.mark.parametrize("n_values", [1, 5, 1 << 30])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(n_values):
    offsets = lengths_to_offsets(np.array([0, 300, 6, 7, 0, 150]))
    values = np.random.default_rng(0).integers(0, n_values, offsets[-1])
    expected = [
        node
        for bounds in zip(offsets, offsets[1:])
        for node in cartesian_nodes(values.tolist(), *bounds, 7)
    ]
    assert list(zip(*compact_windows(Ragged(values, offsets), 7))) == expected


def test_each_passage_has_one_content_determined_signature_per_band():
    values = mix_hash(np.random.default_rng(0).integers(1, 4, 2_000).astype(np.uint64))
    keys_by_start = defaultdict(list)
    for key, first, last, _ in zip(
        *passage_signatures(Ragged(values, np.array([0, 2_000])), 5, 3, 2)
    ):
        for start in range(first, last + 1):
            keys_by_start[start].append(key)
    assert sorted(keys_by_start) == list(range(1_996)) and {
        len(keys) for keys in keys_by_start.values()
    } == {3}
    keys_by_content = {}
    assert all(
        keys_by_content.setdefault(frozenset(values[pos : pos + 5]), keys) == keys
        for pos, keys in keys_by_start.items()
    )


def test_detects_verbatim_and_edited_passages_without_false_positives(spark):
    passage = words("passage", 120)
    short_passage = words("short", 49)
    texts = {
        1: words(1, 30) + passage + words(-1, 30) + short_passage,
        2: words(2, 10) + passage + words(-2, 40),
        3: passage[:50],
        4: words(4, 20) + passage[:40] + ["changed"] + passage[41:80] + words(-4, 20),
        5: words(5, 20) + passage[:40] + ["inserted"] + passage[40:80] + words(-5, 20),
        6: words(6, 20) + short_passage + words(-6, 20),
        7: random.Random(0).sample(passage, len(passage)),
        8: words(8, 60) * 3,
    }
    docs = documents(
        spark,
        [(doc_id, " ".join(text)) for doc_id, text in texts.items()] + EDGE_CASE_ROWS,
    )
    spans = as_tuples(
        find_repeated_passages(with_clashing_columns(docs)), *SPAN_COLUMNS
    )
    assert [span[:3] for span in spans] == [
        (2, 10, 130),
        (3, 0, 50),
        (4, 20, 100),
        (5, 20, 101),
    ]
    assert all(sources[0] == 1 for *_, sources in spans)


def test_detects_all_verbatim_repeats_despite_signature_collisions_with_earlier_passages(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(passages, "_SHINGLES_PER_REQUEST", 300)
    rng = random.Random(1)
    phrases = [words(seed, 3 + seed % 5) for seed in range(9)]
    texts = [sum(rng.choices(phrases, k=12), []) for _ in range(40)] + [
        ["la"] * 40,
        ["la", "di"] * 20,
    ] * 2
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    config = Likeness(min_words=14, shingle_words=3, min_percent=100)

    def find_repeated_positions(key_fn) -> set[tuple]:
        first_doc_by_key, positions = {}, set()
        for doc_id, text in enumerate(texts):
            for start in range(len(text) - 13):
                if (
                    first_doc_by_key.setdefault(
                        key_fn(text[start : start + 14]), doc_id
                    )
                    < doc_id
                ):
                    positions.update((doc_id, pos) for pos in range(start, start + 14))
        return positions

    verbatim = find_repeated_positions(tuple)
    same_shingles = find_repeated_positions(
        lambda passage: tuple(sorted(zip(passage, passage[1:], passage[2:])))
    )
    spans = as_tuples(
        find_repeated_passages(documents(spark, rows), config), *SPAN_COLUMNS
    )
    assert verbatim
    assert (
        verbatim
        <= {
            (doc_id, pos)
            for doc_id, start, end, _ in spans
            for pos in range(start, end)
        }
        <= same_shingles
    )
    assert all(max(sources) < doc_id for doc_id, *_, sources in spans)


@pytest.mark.parametrize(
    ("n_others", "members_per_block"), [(200, 25), (1_500, 10_000)]
)
def test_detects_edited_passages_among_frequent_lines(
    spark, monkeypatch, n_others, members_per_block
):
    monkeypatch.setattr(
        passages, "_MEMBERS_PER_BLOCK", members_per_block, raising=False
    )
    # Synthetic lines and edits. The lines are so frequent that nearly every signature first occurs in an unrelated text.
    rng = random.Random(2)
    lines = [words(f"line {seed}", 10) for seed in range(16)]
    texts = [sum(rng.sample(lines, 8), []) for _ in range(n_others + 30)]
    for i, original in enumerate(texts[n_others:]):
        edit = [[f"changed{i}"], [f"inserted{i}", original[44]], []][i % 3]
        texts.append(original[:44] + edit + original[45:])

    similar_positions = set()
    edited_copy_positions = set()
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in enumerate(texts):
        shingles = [" ".join(text[pos : pos + 5]) for pos in range(len(text) - 4)]
        windows = [
            frozenset(shingles[pos : pos + 46]) for pos in range(len(shingles) - 45)
        ]
        overlap_counts = Counter(
            candidate_id
            for shingle in shingles
            for candidate_id in doc_ids_by_shingle[shingle]
        )
        for candidate in (
            texts[candidate_id]
            for candidate_id, n_shared in overlap_counts.items()
            if n_shared > 40
        ):
            candidate_shingles = [
                " ".join(candidate[pos : pos + 5]) for pos in range(len(candidate) - 4)
            ]
            for (start, window), candidate_start in product(
                enumerate(windows), range(len(candidate_shingles) - 45)
            ):
                common = window.intersection(
                    candidate_shingles[candidate_start : candidate_start + 46]
                )
                if len(common) / (92 - len(common)) >= 0.8:
                    positions = {(doc_id, pos) for pos in range(start, start + 50)}
                    similar_positions |= positions
                    is_in_order = [s for s in shingles if s in common] == [
                        s for s in candidate_shingles if s in common
                    ]
                    if (
                        is_in_order
                        and {shingles[start], shingles[start + 45]} <= common
                    ):
                        edited_copy_positions |= positions
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)

    spans = as_tuples(
        find_repeated_passages(documents(spark, enumerate(map(" ".join, texts)))),
        *SPAN_COLUMNS,
    )
    covered_positions = {
        (doc_id, pos) for doc_id, start, end, _ in spans for pos in range(start, end)
    }
    matched_to_original = {
        doc_id for doc_id, *_, sources in spans if doc_id - 30 in sources
    }
    assert matched_to_original >= set(range(n_others + 30, len(texts)))
    assert edited_copy_positions <= covered_positions <= similar_positions
    assert all(max(sources) < doc_id for doc_id, *_, sources in spans)


def test_removal_preserves_first_occurrence_and_surrounding_text(spark):
    passage_a, passage_b = (" ".join(words(seed, 60)) for seed in ("one", "other"))
    source_rows = [(None, f"{passage_b}\n\n{passage_a}")]
    repeat_rows = [
        (2, f"\n Head,\t{passage_a}\nmiddle  part {passage_b} tail.\n"),
        (3, f" {passage_a}\n"),
        *[(4, f"{passage_b} Twice")] * 2,
    ]
    docs = with_clashing_columns(
        documents(spark, source_rows + repeat_rows + EDGE_CASE_ROWS)
    )
    deduplicated = remove_repeated_passages(docs)
    assert deduplicated.dtypes == docs.dtypes
    trimmed_rows = [(2, "\n Head,\tmiddle  part tail.\n"), (4, "Twice"), (4, "Twice")]
    assert as_tuples(deduplicated, "doc_id", "text") == sort_rows(
        source_rows + trimmed_rows + EDGE_CASE_ROWS
    )


def test_very_long_duplicate_yields_single_span(spark):
    text = " ".join(words("very long", 150_000))
    spans = find_repeated_passages(documents(spark, [(1, text), (2, text)]))
    assert as_tuples(spans, *SPAN_COLUMNS) == [(2, 0, len(split(text)), [1])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
