"""Shingle sets and MinHash signatures for Arrow arrays of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tamiz.llm.texts import list_offsets, list_sums, list_parent_indices, hash_words

SHINGLE_WORDS = 5


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a well-mixing permutation of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, and the set size per text.

    A-Z are lowercased. A text shorter than `width` words yields a single shingle; a text with no words yields none.
    """
    word_hashes, n_words = hash_words(texts)
    # Zero-pad after each text to complete short shingles and keep windows from crossing into the next text.
    pad_offsets = np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(word_hashes)) + np.repeat(pad_offsets, n_words)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = splitmix64(window_hashes + padded[i : i + len(window_hashes)])

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = list_offsets(n_shingles)
    shingles = window_hashes[
        np.arange(offsets[-1])
        + (list_offsets(n_words)[:-1] + pad_offsets - offsets[:-1])[
            list_parent_indices(n_shingles)
        ]
    ]
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], list_sums(is_first, n_shingles)


def compute_single_minhash(texts: pa.Array) -> pa.Array:
    """Return one MinHash value per text. Two texts collide with probability equal to their Jaccard similarity."""
    shingles, set_sizes = compute_shingle_sets(texts)
    return pa.array(
        np.append(shingles.view(np.int64), 0)[list_offsets(set_sizes)[:-1]],
        mask=set_sizes == 0,
    )


def compute_set_digests(
    shingles: np.ndarray, set_sizes: np.ndarray
) -> list[np.ndarray]:
    """Return a 128-bit digest of each set, as two longs, for detecting identical sets."""
    return [
        list_sums(values, set_sizes, np.uint64).view(np.int64)
        for values in (shingles, splitmix64(shingles))
    ]


def compute_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row per set, with 16 bits per permutation. Empty sets get all zeros."""
    odd_hashes = shingles.astype(np.uint32) | 1
    starts = list_offsets(set_sizes)[:-1][set_sizes > 0]
    multipliers = (
        splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((num_permutations, len(set_sizes)), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for row, multiplier in zip(min_hashes, multipliers):
        row[set_sizes > 0] = np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts
        )
    return (min_hashes.T >> 1).astype(np.uint16, order="C")
