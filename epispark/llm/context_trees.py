"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

A byte is decomposed into eight binary decisions, and each of the 255 decisions has a tree that branches on the
preceding bytes. Every node averages its own Krichevsky-Trofimov (KT) estimate of its observed bits with the
product of its children's weighted probabilities. The KT estimate depends only on counts, so the trees can be
built from counts aggregated in any order.

An n-gram is encoded as an integer with the current byte in the lowest eight bits and the preceding bytes above
it, most recent first. A node key replaces the current byte with the decision: a 1 bit, then the bits decided so far.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from epispark.functions.columns import sums
from epispark.llm.arrays import (
    Batches,
    Ragged,
    lengths_to_offsets,
    ranges,
    rebatch_by_key,
)
from epispark.llm.frames import repartition_and_sort
from epispark.llm.words import encode_with_terminator

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads its initial context.
BOUNDARY = b"\xff"
# Subtrees at this depth are weighted independently in parallel tasks. Regardless of corpus size, there are at most
# 65,535 nodes above them, and with four-byte contexts each subtree has at most 2 ** 24 n-grams.
SPLIT_DEPTH = 2
MAX_DEPTH = 6


class Nodes(NamedTuple):
    """Per-node bit counts (``zeros``, ``ones``) and natural log of the weighted probability (``log_weighted``)."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    # Posterior weight of the node's own KT estimate relative to its children's estimate.
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
    ) -> "Nodes":
        """Mix each node's KT estimate with the product over its children. ``log_children`` is None for leaves."""
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(zeros, ones, log_kt, np.ones(len(zeros)))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def predict(
        self, node_idx: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of ``bit`` at a node, given its probability at the child on the context path."""
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        weight = self.own_share[node_idx]
        return (
            weight * (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_prob
        )


def extract_ngrams(texts: pa.Array, depth: int) -> Ragged:
    """Return the n-gram ending at each byte of each ASCII-lowercased text, including its terminator."""
    encoded = encode_with_terminator(pc.ascii_lower(texts), BOUNDARY * depth)
    byte_windows = np.ndarray(
        len(encoded.values), ">i8", BOUNDARY * 7 + encoded.values.tobytes(), strides=1
    )
    padding = np.full(len(texts), depth - 1)
    ngrams = np.delete(
        byte_windows & _mask(depth), ranges(encoded.offsets[1:] - padding, padding)
    )
    return Ragged(ngrams, lengths_to_offsets(encoded.lengths - padding))


def gram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given its context.

    ``counts`` holds the n-gram in ``key`` and its training count in ``trained``. An n-gram not seen in training
    has a count of 0 and does not affect the probability of any other n-gram.
    """
    subtrees = repartition_and_sort(
        counts.withColumn("subtree", shiftright("key", 8).bitwiseAND(0xFFFF)),
        ["subtree"],
    )

    def compute_root_weights(batches: Batches) -> Batches:
        for batch, _ in rebatch_by_key(batches, "subtree"):
            for bit_idx in range(8):
                root_keys, nodes, _ = _compute_subtree_weights(batch, depth, bit_idx)
                yield pa.record_batch(
                    [root_keys & _mask(1), *nodes[:3]], ["parent", *Nodes._fields[:3]]
                )

    roots = subtrees.mapInArrow(
        compute_root_weights,
        "parent long, zeros double, ones double, log_weighted double",
    )
    parent_sums = roots.groupBy("parent").agg(*sums(*Nodes._fields[:3])).toArrow()
    totals = np.zeros((3, 1 << 16))
    totals[:, parent_sums["parent"].to_numpy()] = [
        values.to_numpy() for values in parent_sums.columns[1:]
    ]
    first_level = Nodes.weigh(*totals)
    root_level = Nodes.weigh(
        *(values.reshape(256, 256).sum(axis=0) for values in first_level[:3])
    )

    def predict(batches: Batches) -> Batches:
        for batch, _ in rebatch_by_key(batches, "subtree"):
            log10_p = np.zeros(len(batch))
            for bit_idx in range(8):
                node_keys, bit = _get_bit_decision(batch["key"].to_numpy(), bit_idx)
                _, _, subtree_prob = _compute_subtree_weights(batch, depth, bit_idx)
                first_level_prob = first_level.predict(
                    node_keys & _mask(1), bit, subtree_prob
                )
                log10_p += np.log10(
                    root_level.predict(node_keys & _mask(0), bit, first_level_prob)
                )
            yield batch.drop_columns("subtree").append_column(
                "log10_p", pa.array(log10_p)
            )

    return subtrees.mapInArrow(predict, f"{counts.schema.toDDL()}, log10_p double")


def _compute_subtree_weights(
    batch: pa.RecordBatch, depth: int, bit_idx: int
) -> tuple[np.ndarray, Nodes, np.ndarray]:
    """Return the subtree root keys, their state and their prediction for each n-gram's bit at ``bit_idx`` (0-7)."""
    leaf_keys, bit = _get_bit_decision(batch["key"].to_numpy(), bit_idx)
    train_counts = batch["trained"].to_numpy()
    node_idx, node_keys = pd.factorize(leaf_keys)
    nodes = Nodes.weigh(
        np.bincount(node_idx, train_counts * ~bit),
        np.bincount(node_idx, train_counts * bit),
        None,
    )
    probability = nodes.predict(node_idx, bit, 0.0)
    for level in range(depth - 1, SPLIT_DEPTH - 1, -1):
        parent_idx, node_keys = pd.factorize(node_keys & _mask(level))
        nodes, node_idx = (
            Nodes.weigh(*(np.bincount(parent_idx, values) for values in nodes[:3])),
            parent_idx[node_idx],
        )
        probability = nodes.predict(node_idx, bit, probability)
    return node_keys, nodes, probability


def _get_bit_decision(
    ngrams: np.ndarray, bit_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    byte = ngrams & 0xFF
    return (
        ngrams - byte + ((0x100 | byte) >> (8 - bit_idx)),
        (byte >> (7 - bit_idx)) & 1 == 1,
    )


def _mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, unique_values = pd.factorize(values)
    return np.array([math.lgamma(value) for value in unique_values])[codes]
