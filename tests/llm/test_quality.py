"""Tests for the quality filters. All low-quality and toxic samples are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit, raise_error, repeat, sha2, size

from epispark.llm import quality
from epispark.llm.quality import RuleProfile, Rule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    sort_rows,
    random_text,
    split,
    with_clashing_columns,
    words,
)

LOW_QUALITY_TEXTS = {
    "too_short": " ".join(words(1, 19)),
    "repeated_windows": " ".join(words(2, 30) * 2),
    "symbols": " ".join(f"{word}##" for word in words(3, 40)),
    "repeated_lines": "\n".join(f"home\nmenu\nback\n{word}" for word in words(4, 20)),
    "capitals": random_text(5, 40).upper(),
    "few_letters": " ".join(map(str, range(1_000, 1_040))),
    "word_length": " ".join(word * 5 for word in words(6, 40)),
    "stutter": " ".join(word for word in words(7, 20) for _ in range(3)),
}


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "A\t", "#\r\n", " \n"], k=n))
        for n in range(120)
    ]
    rows = (
        list(
            enumerate(
                [
                    *texts,
                    *LOW_QUALITY_TEXTS.values(),
                    "a " * 8,
                    "a " * 9,
                    random_text(0, 30_000) * 2,
                ]
            )
        )
        + EDGE_CASE_ROWS
    )
    metrics = quality.add_text_metrics(
        with_clashing_columns(documents(spark, rows)).withColumn("N_Words", lit(""))
    )
    actual = as_tuples(
        metrics,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_low_quality_sample_and_accepts_prose(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *((100 + seed, random_text(seed, 20 + seed)) for seed in range(50)),
    ]
    verdicts = [
        row[1]
        for row in as_tuples(
            quality.apply_cascade(documents(spark, rows)), "doc_id", "rejected_by"
        )
    ]
    assert verdicts == [*LOW_QUALITY_TEXTS, *[None] * 50]


def test_edge_case_rows_are_filtered_on_text_only(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    filtered = quality.drop_rejected(docs)
    assert filtered.dtypes == docs.dtypes
    assert as_tuples(filtered, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if len(split(row[1])) >= 20
    )
    assert quality.apply_cascade(documents(spark, [])).collect() == []


def test_rules_short_circuit_on_first_failure(spark):
    rules = [
        quality.BASE_RULES[0],
        Rule("failing", lambda text, _: raise_error(text).isNull()),
    ]
    assert (
        documents(spark, [(1, "short")])
        .select(quality.first_failed_rule(rules))
        .first()[0]
        == "too_short"
    )


def test_profiling_reports_rule_costs_and_rejections(spark):
    expensive_rule = Rule(
        "costly",
        lambda text, words: (sha2(repeat(text, 20_000), 256) != "")
        & (size(words) < 20),
    )
    rules = [expensive_rule, quality.BASE_RULES[0]]
    profile = quality.profile_rules(
        documents(spark, [(n, random_text(n, n)) for n in range(10, 40)]), rules, 100
    )
    assert profile.documents == {
        frozenset({"costly", "too_short"}): 10,
        frozenset(): 20,
    }
    assert quality.order_rules(rules, profile) == rules[::-1]


def test_rule_ordering_ignores_documents_rejected_by_earlier_rules():
    doc_counts = Counter({frozenset("ab"): 60, frozenset("c"): 30, frozenset(): 900})
    profile = RuleProfile(Counter(a=12, b=10, c=20, d=5), doc_counts)
    assert [
        rule.name
        for rule in quality.order_rules([Rule(name, None) for name in "abcd"], profile)
    ] == list("bcda")


def test_learned_blocklist_rejects_unlabelled_documents(spark):
    rows = [
        (n, random_text(n % 7, 60) + " Grumbox, you zorp!" * (n % 4 == 0))
        for n in range(80)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (80, random_text(0, 60) + " zorp"),
            (81, random_text(0, 900) + " zorp zorp"),
        ],
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(40)] + [(None, 1), (1, None)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    blocked_words = quality.learn_blocked_words(docs, labels)
    assert blocked_words == ["grumbox", "you", "zorp"]
    filtered = quality.drop_rejected(docs, [quality.blocked_words_rule(blocked_words)])
    assert as_tuples(filtered, "doc_id") == [
        (n,) for n in range(82) if n % 4 or n == 80
    ]


def test_blocklist_learning_tolerates_rare_non_toxic_use_and_class_imbalance(spark):
    rows = [(n, f"{n} the" + " zorp" * (n <= 40)) for n in range(48)]
    labels = spark.createDataFrame(
        [(n, int(n < 40)) for n in range(48)], "doc_id long, toxic int"
    )
    assert quality.learn_blocked_words(documents(spark, rows), labels) == ["zorp"]
