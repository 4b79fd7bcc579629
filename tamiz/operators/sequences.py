"""Encoding of token lists as sequences of vocabulary ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths, to_lists
from tamiz.operators.lookup import (
    lookup_array_elements,
    collect_if_small,
    create_local_df,
)
from tamiz.operators.vocabulary import PADDING_ID, UNKNOWN_ID
from tamiz.session import checkpoint_dataframe

# Maps a batch of token lists and vocabulary keys (0 for a single vocabulary) to one array of id lists per key.
IdLookup = Callable[[pa.Array, Sequence[int]], list[pa.Array]]


class Encoder:
    """Encodes `tokens` as ids using a single vocabulary, or one selected per row by the integer column `by`.

    A small vocabulary is broadcast and looked up within each task; a large one is joined to the tokens.
    Callers that have already collected it with `collect_if_small` can pass the result as `fetched`.
    """

    def __init__(
        self,
        vocabulary_df: DataFrame,
        by: str | None = None,
        fetched: pa.Table | None = None,
    ):
        self._source = vocabulary_df
        self._by = [by] if by else []
        self._fetched = collect_if_small(vocabulary_df) if fetched is None else fetched
        self._shared = None
        if self._fetched is not None:
            self._shared = vocabulary_df.sparkSession.sparkContext.broadcast(
                _collect_vocabulary_arrays(self._fetched, by)
            )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The materialized vocabulary, which can be reused without recomputation."""
        if self._fetched is None:
            return checkpoint_dataframe(self._source)
        return create_local_df(self._source.sparkSession, self._fetched)

    def encode(self, df: DataFrame, seq_len: int | None = None) -> DataFrame:
        """Replace `tokens` with unpadded `token_ids`, truncated to `seq_len` if given."""
        lookup_ids = self.in_task(seq_len)
        if lookup_ids is None:
            return self._encode_by_join(df, seq_len)

        @F.arrow_udf("array<int>")
        def encode(tokens: pa.Array) -> pa.Array:
            return lookup_ids(tokens, [0])[0]

        @F.arrow_udf("array<int>")
        def encode_by(tokens: pa.Array, vocab_keys: pa.Array) -> pa.Array:
            row_keys = vocab_keys.to_numpy()
            chunks = [
                lookup_ids(tokens.filter(row_keys == key), [key])[0]
                for key in np.unique(row_keys)
            ]
            return pa.concat_arrays(chunks).take(
                np.argsort(np.argsort(row_keys, kind="stable"))
            )

        token_ids = encode_by("tokens", *self._by) if self._by else encode("tokens")
        return df.withColumn("token_ids", token_ids).drop("tokens")

    def in_task(self, seq_len: int | None) -> IdLookup | None:
        """Return a lookup function to run on executors, or None if the vocabulary is too large to broadcast."""
        broadcast_vocab = self._shared

        def lookup_ids(tokens: pa.Array, vocab_keys: Sequence[int]) -> list[pa.Array]:
            flat_tokens = tokens.flatten().dictionary_encode()
            lengths = list_lengths(tokens)
            encodings = []
            for vocab_tokens, vocab_ids in map(broadcast_vocab.value.get, vocab_keys):
                distinct_ids = vocab_ids.take(
                    pc.index_in(flat_tokens.dictionary, vocab_tokens)
                ).fill_null(UNKNOWN_ID)
                id_lists = to_lists(distinct_ids.take(flat_tokens.indices), lengths)
                encodings.append(
                    id_lists if seq_len is None else pc.list_slice(id_lists, 0, seq_len)
                )
            return encodings

        return lookup_ids if broadcast_vocab else None

    def _encode_by_join(self, df: DataFrame, seq_len: int | None) -> DataFrame:
        if seq_len is not None:
            df = df.withColumn("tokens", F.slice("tokens", 1, seq_len))
        lookup_df = self.vocabulary.select(*self._by, "token", "token_id")
        joined_df = lookup_array_elements(df, "tokens", lookup_df, [*self._by, "token"])
        token_ids = F.transform(
            "tokens", lambda entry: F.coalesce(entry.token_id, F.lit(UNKNOWN_ID))
        )
        return joined_df.withColumn("token_ids", token_ids).drop("tokens")


def pad_token_ids(seq_len: int) -> Column:
    """Truncate or right-pad `token_ids` to exactly `seq_len` values."""
    padding_expr = f"array_repeat({PADDING_ID}, {seq_len} - size(token_ids))"
    return F.expr(
        f"concat(slice(token_ids, 1, {seq_len}), {padding_expr}) AS token_ids"
    )


def measure_coverage(
    encoded_df: DataFrame,
    vocab_sizes: Sequence[int],
    seq_lens: Sequence[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count out-of-vocabulary and truncated tokens per group for every `vocab_size` and `seq_len`.

    Rows must be encoded with the largest vocabulary and without truncation. A smaller vocabulary is
    a prefix of a larger one, so a single encoding covers all sizes.
    """

    def build_coverage_struct(vocab_size: int, seq_len: int) -> Column:
        return F.expr(f"""struct(
                {vocab_size} AS vocab_size,
                {seq_len} AS seq_len,
                count_if(nvl(position, 0) = 0) AS n_rows,
                count_if(position < {seq_len}) AS n_ids,
                count_if(position < {seq_len} AND (id = {UNKNOWN_ID} OR id >= {vocab_size})) AS n_unknown,
                count_if(position = {seq_len}) AS n_cut_rows,
                count_if(position >= {seq_len}) AS n_cut_tokens)""")

    return (
        encoded_df.selectExpr(
            *group_cols, "posexplode_outer(token_ids) AS (position, id)"
        )
        .groupBy(*group_cols)
        .agg(
            F.array(
                *(
                    build_coverage_struct(vocab_size, seq_len)
                    for vocab_size in vocab_sizes
                    for seq_len in seq_lens
                )
            ).alias("tallies")
        )
        .select(*group_cols, F.inline_outer("tallies"))
        .select(
            "vocab_size",
            "seq_len",
            *group_cols,
            "n_rows",
            "n_ids",
            "n_unknown",
            "n_cut_rows",
            "n_cut_tokens",
        )
        .withColumn("unknown_share", F.expr("n_unknown / greatest(n_ids, 1)"))
    )


def _collect_vocabulary_arrays(
    vocabulary: pa.Table, by: str | None
) -> dict[int, tuple[pa.Array, pa.Array]]:
    """Return the token and id arrays for each vocabulary key."""
    tables_by_key = {0: vocabulary}
    if by:
        tables_by_key = {
            key: vocabulary.filter(pc.equal(vocabulary[by], key))
            for key in vocabulary[by].unique().to_pylist()
        }
    return {
        key: (table["token"].combine_chunks(), table["token_id"].combine_chunks())
        for key, table in tables_by_key.items()
    }
