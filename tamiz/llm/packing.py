"""Best-fit decreasing packing of documents into training sequences (Ding et al. 2024).

Only documents longer than the context window are split, into full-length chunks and a remainder.
Remainders and short documents are placed longest first, each in the open sequence with the tightest
fit. Each task packs its own partition in pools of bounded size, so no tokens are shuffled and
adjacent input rows stay close together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.rows import MIN_SPLIT_BYTES, text_or_empty
from tamiz.llm.texts import list_offsets, from_bytes, list_parent_indices, slice_batches
from tamiz.llm.tokenizing import ENCODE_BYTES, ID_TYPE, SharedTokenizer
from tamiz.session import estimate_size_bytes

PIECE_SCHEMA = "doc_id long, position long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
# Number of low bits of `sequence_id` used for the per-task sequence counter; the high bits hold the partition id.
SEQUENCE_BITS = 36


class OpenWindows:
    """Partially filled sequences, indexed by a segment tree that counts them by remaining capacity."""

    def __init__(self, window: int):
        self.first_leaf = 1 << window.bit_length()
        self.counts = [0] * (2 * self.first_leaf)
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, capacity: int, sequence_index: int) -> None:
        """Register a sequence with `capacity` free token slots."""
        self.by_room[capacity].append(sequence_index)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` tokens and return its capacity and index, or None if none fits."""
        node = self.first_leaf + length
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.first_leaf:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.first_leaf
        self._count(capacity, -1)
        return capacity, self.by_room[capacity].pop()

    def _count(self, capacity: int, delta: int) -> None:
        node = self.first_leaf + capacity
        while node:
            self.counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence index and offset. Equal-length chunks are placed in input order."""
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = OpenWindows(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        capacity, sequence_index = open_windows.take_tightest(length) or (
            window,
            num_sequences,
        )
        num_sequences = max(num_sequences, sequence_index + 1)
        sequence_indices[chunk_index], offsets[chunk_index] = (
            sequence_index,
            window - capacity,
        )
        if capacity > length:
            open_windows.add(capacity - length, sequence_index)
    return sequence_indices, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    window: int = 1024,
    pool_size: int = 20_000,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each document with a trailing EOS token, split it into chunks and assign them to sequences.

    Each output row is one chunk: `length` tokens from index `start` of a document with `doc_tokens`
    tokens, stored in `ids` as little-endian 32-bit integers and placed at `offset` in `sequence_id`.
    A pool is packed once it reaches `pool_size` documents. `position` is passed through as a sort key
    for the sequences; it defaults to a unique input row id, which distinguishes duplicate rows.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields one EOS token.
    Sequence assignment depends on the input partitioning; the chunks themselves do not.
    """
    if window < 1:
        raise ValueError("The window must hold at least one id.")

    def iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        remainders = []
        for batch in slice_batches(batches, ENCODE_BYTES):
            chunks = _split_documents(
                batch.drop_columns("text"), *tokenizer.encode(batch["text"]), window
            )
            is_full = chunks["length"].to_numpy() == window
            yield chunks.filter(is_full)
            remainders.append(chunks.filter(~is_full))
            if sum(map(len, remainders)) >= pool_size:
                yield pa.concat_tables(remainders)
                remainders = []
        if remainders:
            yield pa.concat_tables(remainders)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in filter(len, iter_pools(batches)):
            sequence_indices, offsets = best_fit_decreasing(
                pool["length"].to_numpy(), window
            )
            sequence_ids = (
                (pool["task"].to_numpy() << SEQUENCE_BITS)
                + num_sequences
                + sequence_indices
            )
            num_sequences += sequence_indices.max() + 1
            packed = pool.drop_columns("task").append_column(
                "sequence_id", [sequence_ids]
            )
            yield from packed.append_column("offset", [offsets]).to_batches()

    # Coalesce small partitions, since pools with only a few documents would be mostly padding.
    input_df = docs.coalesce(
        min(
            max(1, estimate_size_bytes(docs) // MIN_SPLIT_BYTES),
            1 << (63 - SEQUENCE_BITS),
        )
    ).select(
        F.spark_partition_id().cast("long").alias("task"),
        F.col("doc_id").cast("long"),
        (F.monotonically_increasing_id() if position is None else position)
        .cast("long")
        .alias("position"),
        text_or_empty(),
    )
    return input_df.mapInArrow(pack_partition, PIECE_SCHEMA)


def build_padded_sequences(
    chunks_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into one row per sequence: minimum `position`, `ids` padded to `window`, and chunk `spans`."""
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.min("position").alias("position"),
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start"))
        ).alias("spans"),
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.withColumn(
        "ids", F.rpad("ids", window * ID_TYPE.itemsize, padding)
    )


def _split_documents(
    docs: pa.RecordBatch, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.Table:
    """Split each document into full-length chunks and a remainder, carrying over the document's columns."""
    n_chunks = -(-doc_tokens // window)
    doc_indices = list_parent_indices(n_chunks)
    starts = (
        np.arange(len(doc_indices)) - list_offsets(n_chunks)[doc_indices]
    ) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    chunk_bytes = from_bytes(
        token_ids, list_offsets(lengths) * ID_TYPE.itemsize, pa.binary()
    )
    names = [*docs.column_names, "start", "length", "doc_tokens", "ids"]
    return pa.table(
        [
            *docs.take(doc_indices).columns,
            starts,
            lengths,
            doc_tokens[doc_indices],
            chunk_bytes,
        ],
        names=names,
    )
