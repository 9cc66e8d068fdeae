import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epispark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_tiles,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    sort_rows,
    with_clashing_columns,
    words,
)

tokens = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiles(pattern: list, text: list, min_tile: int) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_tile - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((pattern_start, text_start, length))
                    (
                        pattern[pattern_start : pattern_start + length],
                        text[text_start : text_start + length],
                    ) = [-1] * length, [-2] * length
    return tiles


def make_benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_tile):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_tile
    )
    assert actual == brute_force_tiles(pattern, text, min_tile)


def test_detects_copied_reordered_and_reformatted_items(spark):
    item = words("item", 40)
    short_item = words("brief", 6)
    texts = {
        1: words(1, 20_000) + item,
        2: item[30:] + words(2, 9) + item[15:30] + words(-2, 9) + item[:15],
        3: [f"“{word.upper()}”," for word in item],
        4: item[:20],
        5: item[:19],
        6: item[:10] * 4,
        7: item[::-1],
        8: short_item,
        9: short_item[:5],
        None: item,
    }
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in texts.items()
    ] * 2 + EDGE_CASE_ROWS
    items = [(1, " ".join(item))] * 2 + [
        (None, " ".join(short_item)),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items = with_clashing_columns(make_benchmark(spark, items))

    matches = find_contamination(docs, items)
    expected = [
        (None, 1, 40),
        (1, 1, 40),
        (2, 1, 40),
        (3, 1, 40),
        (4, 1, 20),
        (8, None, 6),
    ]
    assert as_tuples(matches, "doc_id", "item_id", "covered_words") == expected
    assert matches.where("doc_id = 2").first().tiles == [
        (0, 43, 15),
        (15, 19, 15),
        (30, 0, 10),
    ]

    decontaminated = drop_contaminated(docs, items)
    clean_rows = [row for row in rows[:20] if row[0] in (5, 6, 7, 9)] + EDGE_CASE_ROWS
    assert decontaminated.dtypes == docs.dtypes and as_tuples(
        decontaminated, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_shared_item_prefix_causes_no_false_negatives_or_positives(spark, at_scale):
    prefix = words("opening", 8)
    items = [prefix + words(i, 16) for i in range(40)]
    texts = [
        prefix + words(-i, 5) + item[8 : 11 + i % 2] for i, item in enumerate(items)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(
        docs.where("doc_id > 0"), make_benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert as_tuples(matches, "doc_id", "item_id", "coverage") == [
        (n, n, 0.5) for n in range(1, 40, 2)
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, " ".join(words(1, 30)))]
    assert (
        as_tuples(
            drop_contaminated(documents(spark, rows), make_benchmark(spark, [])),
            "doc_id",
            "text",
        )
        == rows
    )
    assert (
        find_contamination(documents(spark, []), make_benchmark(spark, rows)).collect()
        == []
    )
