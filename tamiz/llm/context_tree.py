"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

A byte is decomposed into eight binary decisions. Each decision, identified by its bit prefix, has a
tree of contexts: empty, the previous byte, the previous two, and so on. Every node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children, which yields a mixture of all depths.

These probabilities depend only on counts, not on order, so the trees can be built from byte n-gram
counts. Each task processes whole subtrees rooted at a two-byte context. The two levels above have at
most 65,536 nodes each and are broadcast. Counts are frozen after training and not updated during scoring.

An n-gram is packed into one integer, with the predicted byte least significant. A node uses the same
encoding, except that its lowest byte identifies the decision: a leading 1 followed by the bit prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.additive import AdditiveModel
from tamiz.llm.texts import to_bytes
from tamiz.session import get_shuffle_partitions

# End-of-text marker. This byte never occurs in valid UTF-8.
END_BYTE = 0xFF
# A subtree must fit in one task. It has at most 256 ** (depth - 1) n-grams regardless of corpus size.
SUBTREE_DEPTH, MAX_DEPTH = 2, 4
GRAMS_PER_GROUP = 200_000


def build_context_tree_model(depth: int = MAX_DEPTH) -> AdditiveModel:
    """Build a model that predicts each byte from `depth` bytes of context.

    The events are the UTF-8 bytes of a text, with A-Z lowercased, plus one end-of-text marker.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH}.")
    return AdditiveModel(
        partial(_extract_ngrams, depth=depth), partial(_estimate_log_probs, depth=depth)
    )


def bits_per_byte(model_scores: Column) -> Column:
    """Return the code length per byte, including the end marker, from this model's `score_documents` struct."""
    return -model_scores["score"] * math.log2(10) / model_scores["n"]


class TreeLevel(NamedTuple):
    """The nodes at one tree depth, with their bit counts and log weighted probabilities.

    `trust` is the posterior weight of each node's own KT estimate. `of_child` maps each entry of the
    level below to its parent's index in this level.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None = None
    trust: np.ndarray | None = None
    of_child: np.ndarray | None = None

    def parents(self, depth: int) -> TreeLevel:
        """Build the parent level at `depth`. Raw counts aggregate into leaves, which use only their own KT estimate."""
        parent_indices, nodes = pd.factorize(self.nodes & _byte_mask(depth + 1))
        zeros = np.bincount(parent_indices, self.zeros)
        ones = np.bincount(parent_indices, self.ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if self.log_weighted is None:
            return TreeLevel(
                nodes, zeros, ones, log_kt, np.ones(len(nodes)), parent_indices
            )
        log_total = np.logaddexp(log_kt, np.bincount(parent_indices, self.log_weighted))
        return TreeLevel(
            nodes,
            zeros,
            ones,
            log_total - math.log(2),
            np.exp(log_kt - log_total),
            parent_indices,
        )

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of `bits` at the nodes in `indices`, mixing their KT estimates with `child_prob`."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.trust[indices]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_prob
        )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed byte n-grams and their count per text. Contexts are left-padded with `END_BYTE`."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    stream = np.concatenate(
        [np.full(7, END_BYTE, np.uint8), np.insert(data, offsets[1:], END_BYTE)]
    )
    ngrams = np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,)) & _byte_mask(
        depth + 1
    )
    starts = offsets[:-1] + np.arange(len(texts))
    lengths = np.diff(offsets) + 1
    for position in range(depth):
        ngrams[starts[lengths > position] + position] |= _byte_mask(
            depth + 1
        ) ^ _byte_mask(position + 1)
    return ngrams, lengths


def _estimate_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    spark = counts.sparkSession
    n_groups = max(get_shuffle_partitions(spark), counts.count() // GRAMS_PER_GROUP)
    subtree_key = F.shiftright("event", 8).bitwiseAND(_byte_mask(SUBTREE_DEPTH))
    groups = counts.withColumn(
        "group", F.pmod(F.xxhash64(subtree_key), F.lit(n_groups))
    ).groupBy("group")

    def compute_subtree_roots(ngrams: pa.Table) -> pa.Table:
        roots = [levels[-1] for _, _, levels in _iter_binary_decisions(ngrams, depth)]
        names = ["nodes", "zeros", "ones", "log_weighted"]
        return pa.table(
            {
                name: np.concatenate([getattr(root, name) for root in roots])
                for name in names
            }
        )

    roots = groups.applyInArrow(
        compute_subtree_roots,
        "nodes long, zeros double, ones double, log_weighted double",
    )
    by_parent = roots.groupBy(F.col("nodes").bitwiseAND(_byte_mask(SUBTREE_DEPTH))).sum(
        "zeros", "ones", "log_weighted"
    )
    order1 = TreeLevel(
        *(column.to_numpy() for column in by_parent.toArrow().columns)
    ).parents(1)
    broadcast_levels = spark.sparkContext.broadcast(
        [tuple(order1), tuple(order1.parents(0))]
    )

    def compute_log_probs(ngrams: pa.Table) -> pa.Table:
        order1, order0 = (TreeLevel(*level) for level in broadcast_levels.value)
        node_index = pd.Index(order1.nodes)
        log_probs = np.zeros(len(ngrams))
        for nodes, bits, levels in _iter_binary_decisions(ngrams, depth):
            indices, prob = np.arange(len(ngrams)), 0.0
            for level in levels:
                indices = level.of_child[indices]
                prob = level.mix(indices, bits, prob)
            indices = node_index.get_indexer(nodes & _byte_mask(SUBTREE_DEPTH))
            log_probs += np.log10(
                order0.mix(
                    order0.of_child[indices], bits, order1.mix(indices, bits, prob)
                )
            )
        return ngrams.select(["event", "n", "uses"]).append_column("value", [log_probs])

    return groups.applyInArrow(
        compute_log_probs, "event long, n long, uses long, value double"
    )


def _iter_binary_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[TreeLevel]]]:
    """For each binary decision, yield every n-gram's leaf node and bit, and the subtree levels from the leaves up."""
    events = ngrams["event"].to_numpy()
    counts = ngrams["n"].to_numpy()
    for remaining_bits in range(8, 0, -1):
        nodes = (events & ~0xFF) | ((0x100 | events & 0xFF) >> remaining_bits)
        bits = (events >> (remaining_bits - 1)) & 1
        levels = [TreeLevel(nodes, counts * (1 - bits), counts * bits)]
        for level_depth in range(depth, SUBTREE_DEPTH - 1, -1):
            levels.append(levels[-1].parents(level_depth))
        yield nodes, bits, levels[1:]


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array(list(map(math.lgamma, uniques.tolist())))[codes]
