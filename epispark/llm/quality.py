"""Quality filtering with a rule cascade that short-circuits on the first failure. Uses only DataFrame functions."""

import string
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    java_method,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epispark.functions.columns import any_of, counts, alias_columns, row_count
from epispark.llm.frames import (
    bind_once,
    bounded_sample,
    unnest_columns,
    nest_columns,
    text_or_empty,
)
from epispark.llm.words import WHITESPACE_CHARS
from epispark.sources.workspace import checkpoint

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """A named quality rule. ``rejects`` is a predicate on a document's text and its array of words."""

    name: str
    rejects: Callable[[Column, Column], Column]


class RuleProfile(NamedTuple):
    """Profiling results from a sample: runtime per rule and document count per set of failed rules."""

    nanoseconds: Counter[str]
    documents: Counter[frozenset[str]]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(concat_ws("", words)).cast("long")


def count_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup and spam."""
    has_symbols = any_of(text.contains(symbol) for symbol in SYMBOLS)
    return when(has_symbols, _length_without(text, f"^{SYMBOLS}")).otherwise(0)


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind_once(
        values, lambda values: _array_size(values) - _array_size(array_distinct(values))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any sliding window of ``WINDOW_WORDS`` words that occurs more than once."""

    def build_window(start: Column) -> Column:
        return struct(
            *alias_columns(
                text=concat_ws(" ", F.slice(words, start, WINDOW_WORDS)), start=start
            )
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["text"].isin(
                get(windows, index - 1)["text"], get(windows, index + 1)["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    # Most texts have no duplicate windows, so check hashes first and run the exact count only on candidates.
    may_repeat = count_duplicates(_window_hashes(words, WINDOW_WORDS)) > 0
    windows = transform(
        sequence(lit(1), F.size(words) - WINDOW_WORDS + 1), build_window
    )
    exact_count = bind_once(
        bind_once(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return (
        when(F.size(words) <= WINDOW_WORDS, 0)
        .when(may_repeat, exact_count)
        .otherwise(0)
        .cast("long")
    )


def _window_hashes(words: Column, size: int) -> Column:
    """Hash each window of ``size`` words by combining the hashes of its halves. ``size`` must be a power of two."""
    if size == 1:
        return transform(words, lambda word: xxhash64(word))
    half = size // 2

    def combine_hashes(half_hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, F.size(half_hashes) - half)
            for start in (1, half + 1)
        )
        return zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: shiftleft(left, half).bitwiseXOR(right),
        )

    return bind_once(_window_hashes(words, half), combine_hashes)


def is_too_short(n_words: Column) -> Column:
    """Check whether a document has fewer than 20 words."""
    return n_words < 20


def is_repetitive(n_repeated: Column, n_words: Column) -> Column:
    """Check whether more than 30% of the words are in repeated windows."""
    return 100 * n_repeated > 30 * n_words


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _length_without(text: Column, char_class: str) -> Column:
    return F.length(regexp_replace(text, f"[{char_class}]+", "")).cast("long")


def _char_ratio_rule(name: str, allowed_chars: str, max_percent: int) -> Rule:
    """Build a rule that rejects texts with over ``max_percent`` of word characters outside ``[allowed_chars]``."""

    def rejects(text: Column, words: Column) -> Column:
        # The word count is a cheap lower bound on the character count, so most texts pass on the first check.
        return bind_once(
            100 * _length_without(text, allowed_chars),
            lambda scaled: (scaled > max_percent * _array_size(words))
            & (scaled > max_percent * count_word_chars(words)),
        )

    return Rule(name, rejects)


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return bind_once(
        count_word_chars(words),
        lambda n_chars: ~n_chars.between(
            2 * _array_size(words), 15 * _array_size(words)
        ),
    )


def _has_excess_consecutive_repeats(_: Column, words: Column) -> Column:
    return 2 * _array_size(
        F.filter(words, lambda word, index: word == get(words, index - 1))
    ) > _array_size(words)


BASE_RULES = (
    Rule("too_short", lambda _, words: is_too_short(_array_size(words))),
    Rule(
        "repeated_windows",
        lambda _, words: is_repetitive(count_repeated_words(words), _array_size(words)),
    ),
)
STYLE_RULES = (
    Rule("symbols", lambda text, words: 10 * count_symbols(text) > _array_size(words)),
    Rule(
        "repeated_lines",
        lambda text, _: bind_once(
            non_blank_lines(text),
            lambda lines: 2 * count_duplicates(lines) > _array_size(lines),
        ),
    ),
    _char_ratio_rule("capitals", r"^\p{Lu}", 40),
    _char_ratio_rule(
        "few_letters", rf"{string.ascii_letters}{WHITESPACE_CHARS}\p{{L}}\p{{M}}", 60
    ),
    Rule("word_length", _has_abnormal_word_length),
    Rule("stutter", _has_excess_consecutive_repeats),
)


def blocked_words_rule(blocklist: Collection[str]) -> Rule:
    """Build a rule that rejects texts with at least two lowercase ``blocklist`` hits and at least one per 200 words."""

    def rejects(text: Column, words: Column) -> Column:
        n_hits = _array_size(
            F.filter(_letter_runs(text), lambda word: word.isin(*blocklist))
        )
        return n_hits >= greatest(lit(2), _array_size(words) / 200)

    return Rule("blocked_words", rejects)


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    max_words: int = 1_000,
) -> list[str]:
    """Return words that occur in at least four distinct ``toxic`` texts and few others, most frequent first.

    A word's document frequency must be at least four times as high in toxic texts as in others, both as a count and
    as a share of each class, to guard against noise and class imbalance. At most ``sample_rows`` labelled documents
    are sampled. Rows with a null id or label are ignored.
    """
    sample = bounded_sample(
        labels.select("doc_id", "toxic").dropna(), sample_rows, "doc_id"
    )
    labelled_texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    # Add an empty-string sentinel to every text, so its counts give the number of texts in each class.
    distinct_words = array_union(_letter_runs(col("text")), array(lit("")))
    word_labels = labelled_texts.select(explode(distinct_words).alias("word"), "toxic")
    doc_freqs = checkpoint(
        word_labels.groupBy("word").agg(
            *counts(in_toxic="toxic = 1", in_others="toxic != 1")
        )
    )
    _, n_toxic, n_non_toxic = doc_freqs.where("word = ''").first() or ("", 0, 0)
    min_ratio = 4 * max(1, n_toxic / max(n_non_toxic, 1))
    toxic_words = doc_freqs.where("word != '' AND in_toxic >= 4").where(
        col("in_toxic") >= min_ratio * col("in_others")
    )
    return [
        row.word
        for row in toxic_words.orderBy(desc("in_toxic"), "word").take(max_words)
    ]


def _letter_runs(text: Column) -> Column:
    return split(lower(text), r"\P{L}+")


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all 0 for null text)."""
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        return struct(
            *alias_columns(
                n_words=_array_size(words),
                word_chars=count_word_chars(words),
                n_symbols=count_symbols(text),
                n_dup_lines=count_duplicates(non_blank_lines(text)),
                n_repeat_words=count_repeated_words(words),
            )
        )

    with_metrics = nest_columns(
        docs, measures=bind_once(split_words(text), compute_metrics)
    ).select("row", inline(array("measures")))
    return unnest_columns(with_metrics, *with_metrics.columns[1:])


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_rows: int = 500,
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule the document fails, or null if it passes all rules.

    Rules are profiled on at most ``sample_rows`` documents and ordered by rejections per unit cost, so low-quality
    documents are rejected before the expensive rules run. The order can affect which rule is reported, but never
    whether a document is rejected. Applying the rules requires no shuffle.

    Null or empty text has no words, and long text is not truncated. Each row is evaluated on its text alone,
    regardless of its id or any duplicates. Empty input gives empty output. Other columns are preserved, except
    that an existing ``rejected_by`` is overwritten.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))
    return unnest_columns(
        nest_columns(docs, rejected_by=first_failed_rule(ordered_rules)), "rejected_by"
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_rows: int = 500,
) -> DataFrame:
    """Filter out the rows that ``apply_cascade`` would reject, preserving all columns."""
    return docs.where(
        first_failed_rule(
            order_rules(rules, profile_rules(docs, rules, sample_rows))
        ).isNull()
    )


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
    text = text_or_empty()

    def evaluate_rules(words: Column) -> Column:
        return coalesce(
            *(when(rule.rejects(text, words), rule.name) for rule in rules),
            lit(None).cast("string"),
        )

    return bind_once(split_words(text), evaluate_rules)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> RuleProfile:
    """Run every rule on a sample, timing each with ``System.nanoTime`` in the executor JVM."""
    text = col("text")
    now = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, words: Column) -> Column:
        return struct(
            *alias_columns(
                began=now, name=when(rule.rejects(text, words), rule.name), ended=now
            )
        )

    profile = RuleProfile(Counter(), Counter())
    if not rules:
        return profile
    sample = bounded_sample(
        docs.select(text_or_empty().alias("text")), sample_rows, "text"
    )
    trials = bind_once(
        split_words(text),
        lambda words: array(*(time_rule(rule, words) for rule in rules)),
    )
    duration_aggs = (
        expr(f"sum(trials[{index}].ended - trials[{index}].began)")
        for index in range(len(rules))
    )
    by_failed_rules = sample.select(trials.alias("trials")).groupBy(
        array_compact("trials.name")
    )
    for failed_rules, n_documents, *durations in by_failed_rules.agg(
        row_count("n"), *duration_aggs
    ).collect():
        profile.documents[frozenset(failed_rules)] += n_documents
        profile.nanoseconds.update(
            {rule.name: duration for rule, duration in zip(rules, durations)}
        )
    return profile


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Greedily order rules by rejections of the remaining documents per unit cost. Ties keep the input order.

    Rejection counts are smoothed by adding 0.5, so rules with no rejections are ordered by cost.
    """
    ordered_rules, pending_rules, remaining_docs = (
        [],
        list(rules),
        dict(profile.documents),
    )

    def rejections_per_cost(rule: Rule) -> float:
        rejections = sum(
            n for failed_rules, n in remaining_docs.items() if rule.name in failed_rules
        )
        return (rejections + 0.5) / max(profile.nanoseconds[rule.name], 1)

    while pending_rules:
        best = max(pending_rules, key=rejections_per_cost)
        pending_rules.remove(best)
        ordered_rules.append(best)
        remaining_docs = {
            failed_rules: n
            for failed_rules, n in remaining_docs.items()
            if best.name not in failed_rules
        }
    return ordered_rules
