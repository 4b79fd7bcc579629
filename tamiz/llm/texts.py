"""Byte and word operations on Arrow batches of texts, using flat arrays with per-text lengths or offsets."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tamiz.functions.arrow_lists import count_per_list, list_lengths

# Intermediate arrays use tens of bytes per byte of text, so tasks process their batches in slices.
SLICE_BYTES = 1 << 20
MAX_BUFFERED_ROWS = 1 << 21
SPACE = ord(" ")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with at most `max_bytes` in the `text` column, not counting each slice's first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def pre_aggregate(
    counts: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by `keys` within a task, as a memory-bounded partial aggregation ahead of Spark's."""

    def sum_by_keys(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        value_columns = [name for name in tables[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_columns])
        )
        return sums.rename_columns([*keys, *value_columns]).to_batches()

    buffer = []
    for table in filter(len, counts):
        buffer.append(table)
        if sum(map(len, buffer)) >= MAX_BUFFERED_ROWS:
            yield from sum_by_keys(buffer)
            buffer = []
    if buffer:
        yield from sum_by_keys(buffer)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(lengths), dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, list_offsets(lengths)[:-1][lengths > 0], dtype=dtype
    )
    return sums


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets of the texts within it."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of `data_type` (string by default) from the bytes of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(pc.binary_length(word_lists.flatten()), 0)
    return word_lists.flatten().filter(is_non_empty), count_per_list(
        is_non_empty, list_lengths(word_lists)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the word count of each text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            dict_encoded.indices.to_numpy()
        ],
        lengths,
    )


def to_letter_bytes(texts: pa.Array, also: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, pad each with a space on both sides, and return bytes and offsets as `to_bytes` does.

    Each character other than a letter, a combining mark or an ASCII character in `also` is replaced with one space.
    """
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[
        [code for code in range(128) if chr(code) not in string.ascii_lowercase + also]
    ] = SPACE
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM\x00-\x7F]", " "
    )
    data, offsets = to_bytes(pc.binary_join_element_wise("", normalized, "", " "))
    return translation_table.take(data), offsets
