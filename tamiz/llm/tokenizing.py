"""Tokenize full texts with a tokenizer file from the `tokenizers` library.

Byte-level BPE never merges across word boundaries, and most words repeat. Texts are therefore split
into fragments at these boundaries, each worker encodes a fragment once and caches it, and the token ids
of a text are concatenated from those of its fragments. The result is identical to encoding the unsplit text.
"""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tamiz.llm.texts import SPACE, list_offsets, from_bytes, to_bytes

ID_TYPE = np.dtype("<u4")
# Each `encode` call scans the whole fragment cache, so pass about this much text per call to amortize the cost.
ENCODE_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 48 << 20
FRAGMENTS_PER_STRING = 64
STRINGS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class SharedTokenizer:
    """A broadcast tokenizer for use inside tasks. Only the driver needs read access to the file at `path`."""

    def __init__(self, spark: SparkSession, path: str, end_id: int = 0):
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` appended to each text, and the token count of each text."""
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the encoder's cache.
        state = self._shared.value
        if "encoder" not in state:
            # Disable the library's multithreading, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cls = (
                FragmentEncoder
                if supports_fragment_encoding(json.loads(state["definition"]))
                else Encoder
            )
            state["encoder"] = encoder_cls(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


def supports_fragment_encoding(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with the standard split pattern, as `FragmentEncoder` requires."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts directly with the `tokenizers` library, without truncation, padding or special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of the texts within them."""
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), STRINGS_PER_CALL):
            batch = texts.slice(start, STRINGS_PER_CALL).to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self.library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), list_offsets(lengths)


class FragmentEncoder(Encoder):
    """Remembers the ids of fragments, up to `MAX_REMEMBERED_BYTES`, and then starts afresh."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.fragments = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        vocabulary = self.library.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Lookup tables by byte pair: `word_ends` marks a word ending between the two bytes,
        # and `word_starts` marks a space followed by the first byte of a word.
        letters = list(string.ascii_letters.encode())
        word_ends, word_starts = np.zeros((2, 256, 256), bool)
        word_ends[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = True
        word_ends[SPACE + 1 : 127, list(string.whitespace.encode())] = True
        word_starts[
            SPACE, np.setdiff1d(np.arange(SPACE + 1, 256), UNICODE_SPACE_LEAD_BYTES)
        ] = True
        for token_id, token in self.library.get_added_tokens_decoder().items():
            content_bytes = list(token.content.encode())
            self.token_bytes[token_id] = len(content_bytes)
            word_ends[content_bytes[:-1], content_bytes[1:]] = word_starts[
                SPACE, content_bytes[0]
            ] = False
        self.pair_kinds = (word_ends + 2 * word_starts).astype(np.uint8).ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        dict_encoded = from_bytes(data, fragment_offsets).dictionary_encode()
        ids, id_offsets = to_bytes(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(fragment_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over positions 0 to `len(data)` that marks split points no token can span."""
        pair_kinds = self.pair_kinds[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pair_kinds)] = pair_kinds == 2
        # A trailing space in one text does not start the first word of the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[1 : len(data)] |= pair_kinds == 1
        return is_boundary

    def _recall(self, distinct_fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment as bytes, encoding and caching any cache misses."""
        if self.fragments.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES:
            self.fragments, self.ids = self.fragments[:0], self.ids[:0]
        input_indices = (
            pc.index_in(self.fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := distinct_fragments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.fragments) + np.arange(
                len(cache_misses)
            )
            self.ids = pa.concat_arrays([self.ids, self._learn(cache_misses)])
            self.fragments = pa.concat_arrays([self.fragments, cache_misses])
        return self.ids.take(cache_indices)

    def _learn(self, fragments: pa.Array) -> pa.Array:
        """Encode uncached fragments, concatenating them where safe because the library is slow on short strings."""
        data, offsets = to_bytes(fragments)
        split_mask = ~self._safe_cuts(data, offsets)[offsets]
        split_mask[::FRAGMENTS_PER_STRING] = True
        ids, _ = super().encode(from_bytes(data, offsets[split_mask]))
        id_offsets = np.searchsorted(list_offsets(self.token_bytes[ids]), offsets)
        return from_bytes(ids, id_offsets * ID_TYPE.itemsize, pa.binary())
