"""Document scoring with a context-tree model trained on the corpus, plus a word unigram model as a baseline."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from epispark.functions.columns import alias_columns, row_count, sum_where
from epispark.llm.arrays import (
    Batches,
    Ragged,
    run_start_mask,
    rechunk_batches,
    count_unique_values,
)
from epispark.llm.context_trees import (
    MAX_DEPTH,
    SPLIT_DEPTH,
    gram_probabilities,
    extract_ngrams,
)
from epispark.llm.frames import scratch_tables, text_or_empty
from epispark.llm.words import hash_plain_words
from epispark.sources.workspace import checkpoint

# Both models share one count table: n-grams are keyed by their non-negative value, and tokens by a negative hash.
_IS_TOKEN = "key < 0"
_END_TOKEN = -1
_MAX_KEYS_PER_TASK = 1_000_000
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes, including the end marker, under context-tree
    weighting with contexts of up to ``depth`` bytes. ``bits_per_byte`` is the corresponding code length per byte.
    ``base_score`` is the log10 probability of its ``n_tokens`` tokens (words plus end marker) under an add-one
    smoothed unigram model trained on ``train_tokens`` tokens. ``n_known`` counts its tokens seen in training.

    Neither model is pruned. At most ``broadcast_keys`` of the most frequent entries are broadcast, and the rest
    are looked up with a join. This limit does not affect the results.

    Null or empty text is scored as just the end marker, and long text is not truncated. Every row is counted and
    scored, even if its id is null or duplicated. A null ``held_out`` is treated as false. With no training data,
    each byte costs eight bits. Empty input gives empty output. Other columns are ignored.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"contexts must have {SPLIT_DEPTH} to {MAX_DEPTH} bytes")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), held_out=held_out, text=text_or_empty()
        )
    )

    with scratch_tables(docs.sparkSession, "scores") as materialize:
        partial_counts = texts.mapInArrow(
            partial(_count_keys, depth=depth), "key long, seen long, trained long"
        )
        counts = materialize(
            partial_counts.groupBy("key").agg(
                *alias_columns(seen=F.sum("seen"), trained=F.sum("trained"))
            )
        )
        token_counts = counts.where(_IS_TOKEN)
        n_train_tokens, vocab_size = token_counts.agg(
            coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
        ).first()
        unigrams = token_counts.withColumn(
            "log10_p", log10((col("trained") + 1) / (n_train_tokens + vocab_size + 1))
        )
        model = unigrams.unionByName(
            materialize(gram_probabilities(counts.where(f"NOT {_IS_TOKEN}"), depth))
        )

        is_common = col("seen") >= _find_frequency_threshold(counts, broadcast_keys)
        common_lookup = _broadcast_lookup(model.where(is_common))
        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_bytes long, "
            "n_known long, base_score double, score double, rare_tokens array<long>, rare_grams array<long>"
        )
        partial_scores = texts.mapInArrow(
            partial(_score_common_keys, common=common_lookup, depth=depth), schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        common_lookup.destroy()

        scores = _add_rare_key_scores(
            partial_scores, model.where(~is_common)
        ).withColumn("train_tokens", lit(n_train_tokens).cast("long"))
        bits_per_byte = (-col("score") / np.log10(2) / col("n_bytes")).alias(
            "bits_per_byte"
        )
        output_columns = (
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
        )
        return checkpoint(scores.select(*output_columns, bits_per_byte))


def _extract_token_keys(texts: pa.Array) -> Ragged:
    hashes = hash_plain_words(texts)
    token_keys = hashes.values.view(np.int64) | np.iinfo(np.int64).min
    return Ragged(
        np.insert(token_keys, hashes.offsets[1:], _END_TOKEN),
        hashes.offsets + np.arange(len(hashes.offsets)),
    )


def _count_keys(batches: Batches, depth: int) -> Batches:
    """Pre-aggregate each key's total (``seen``) and training (``trained``) counts, flushing to bound task memory."""

    def merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
        keys, *count_arrays = np.concatenate(partial_counts, axis=1)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(keys[order]))
        return np.stack(
            [
                keys[order[starts]],
                *(np.add.reduceat(counts[order], starts) for counts in count_arrays),
            ]
        )

    def to_batches(counts: np.ndarray) -> list[pa.RecordBatch]:
        return pa.table(list(counts), ["key", "seen", "trained"]).to_batches(50_000)

    buffer = []
    for chunk in rechunk_batches(batches):
        for train_weight, mask in (
            (0, chunk["held_out"]),
            (1, pc.invert(chunk["held_out"])),
        ):
            texts = chunk["text"].filter(mask)
            keys, key_counts = count_unique_values(
                np.concatenate(
                    (
                        extract_ngrams(texts, depth).values,
                        _extract_token_keys(texts).values,
                    )
                )
            )
            buffer.append(np.stack((keys, key_counts, train_weight * key_counts)))
        if sum(part.shape[1] for part in buffer) > _MAX_KEYS_PER_TASK:
            buffer = [merge_counts(buffer)]
            if buffer[0].shape[1] > _MAX_KEYS_PER_TASK * 2 // 3:
                yield from to_batches(buffer.pop())
    if buffer:
        yield from to_batches(merge_counts(buffer))


def _find_frequency_threshold(counts: DataFrame, max_keys: int) -> int:
    """Return the smallest power of two such that at most ``max_keys`` keys occur at least that often."""
    histogram = counts.groupBy((length(F.bin("seen")) - 1).alias("power")).agg(
        row_count("keys")
    )
    for power, n_keys in sorted(histogram.collect(), reverse=True):
        max_keys -= n_keys
        if max_keys < 0:
            return 2 << power
    return 1


def _broadcast_lookup(entries: DataFrame) -> Broadcast:
    """Broadcast a key index, log probabilities and seen-in-training flags. Misses (-1) map to trailing zeros."""
    table = entries.select("key", "log10_p", col("trained") > 0).toArrow()
    keys, log10_p, is_known = (values.to_numpy() for values in table.columns)
    return entries.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), np.append(log10_p, 0.0), np.append(is_known, False))
    )


def _score_common_keys(batches: Batches, common: Broadcast, depth: int) -> Batches:
    keys, log10_p, is_known = common.value
    for chunk in rechunk_batches(batches):
        tokens = _extract_token_keys(chunk["text"])
        ngrams = extract_ngrams(chunk["text"], depth)
        token_indices = keys.get_indexer(tokens.values)
        ngram_indices = keys.get_indexer(ngrams.values)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": tokens.lengths,
                "n_bytes": ngrams.lengths,
                "n_known": tokens.sums(is_known[token_indices]),
                "base_score": tokens.sums(log10_p[token_indices]),
                "score": ngrams.sums(log10_p[ngram_indices]),
                "rare_tokens": tokens.where(token_indices < 0).to_lists(),
                "rare_grams": ngrams.where(ngram_indices < 0).to_lists(),
            }
        )


def _add_rare_key_scores(
    partial_scores: DataFrame, rare_entries: DataFrame
) -> DataFrame:
    """Add the rare keys' contributions to each row's partial scores. No rare key is frequent enough to skew the join."""
    rare_keys = partial_scores.select(
        "row", explode(concat("rare_tokens", "rare_grams")).alias("key")
    )
    rare_aggs = struct(
        *alias_columns(
            n_known=expr(f"count_if({_IS_TOKEN} AND trained > 0)"),
            base_score=sum_where(_IS_TOKEN, "log10_p"),
            score=sum_where(f"NOT {_IS_TOKEN}", "log10_p"),
        )
    )
    rare_scores = (
        rare_keys.join(rare_entries, "key").groupBy("row").agg(rare_aggs.alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0)) for name in _SUM_COLUMNS
    }
    return partial_scores.join(rare_scores, "row", "left").withColumns(totals)
