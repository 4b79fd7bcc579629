"""Text cleaning and tokenization.

Spark lowercases the text, and one Arrow UDF call per batch does the rest. No rule spans whitespace,
so the rules run once per distinct raw token in the batch rather than once per occurrence. Lexicons
that are too large to broadcast are joined to the words extracted by the same UDF.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import count_per_list, list_lengths, to_lists
from tamiz.functions.text import lowercase_text
from tamiz.operators.lookup import lookup_array_elements, collect_if_small
from tamiz.sources.tables import SCHEMAS, read_table

_PUNCTUATION = "[[:punct:]]"
# A URL can start in the middle of a word and extends to the next whitespace.
_LINKS_AND_PUNCTUATION = rf"(?:http|www\.).+|{_PUNCTUATION}"
# Sort key for deduplicating a word's entries; the first is kept. Stopwords have length -1, so they take priority.
_PRECEDENCE = ("length", "token")


class _RawTokens:
    """Dictionary-encoded raw tokens of a batch. Results computed on `distinct` are mapped back to each text."""

    def __init__(self, texts: pa.Array, strip_pattern: str):
        token_lists = pc.utf8_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.distinct = pc.replace_substring_regex(
            encoded.dictionary, strip_pattern, ""
        )
        self._indices = encoded.indices
        self._lengths = list_lengths(token_lists)

    def count(self, mask: pa.Array) -> np.ndarray:
        return count_per_list(mask.take(self._indices), self._lengths)

    def replace(self, tokens: pa.Array) -> pa.Array:
        """Map each text's raw tokens to `tokens`, dropping those that map to null."""
        valid_mask = tokens.is_valid().take(self._indices)
        return to_lists(
            tokens.fill_null("").take(self._indices.filter(valid_mask)),
            count_per_list(valid_mask, self._lengths),
        )


def _lookup_tokens(raw_tokens: pa.Array, lexicon: Broadcast | None) -> pa.Array:
    """Map each raw token using its first lexicon entry, if any. Stopwords and non-alphabetic tokens become null."""
    tokens = raw_tokens
    if lexicon is not None:
        indices = pc.index_in(raw_tokens, lexicon.value["word"])
        tokens = pc.if_else(
            indices.is_valid(),
            lexicon.value["token"].combine_chunks().take(indices),
            raw_tokens,
        )
    return pc.if_else(pc.utf8_is_alpha(raw_tokens), tokens, None)


class Standardiser:
    """Minimal tokenizer that lowercases text and strips ASCII punctuation, keeping digits, emoji and stopwords."""

    def tables(self) -> dict[str, DataFrame]:
        """Return an empty dict, as this tokenizer has no lexicons to save."""
        return {}

    def tokenize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with `tokens`."""

        @F.arrow_udf("array<string>")
        def standardise(texts: pa.Array) -> pa.Array:
            raw_tokens = _RawTokens(texts, _PUNCTUATION)
            return raw_tokens.replace(
                pc.if_else(pc.equal(raw_tokens.distinct, ""), None, raw_tokens.distinct)
            )

        return df.withColumn("tokens", standardise(lowercase_text(text_col))).drop(
            text_col
        )


@dataclass
class Cleaner:
    """Tokenizer that lowercases text, removes URLs, stopwords and non-alphabetic tokens, and lemmatizes.

    `stopwords` has the column `word`, and `lemmas` has `form` and `lemma`. Both are matched exactly as stored
    and may contain nulls and duplicates. If a form has several lemmas, the shortest is used, then the first in sort order.
    """

    stopwords: DataFrame
    lemmas: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Cleaner:
        """Load a cleaner from the `stopwords` and `lemmas` tables in `folder`."""
        return cls(
            read_table(spark, folder, "stopwords"), read_table(spark, folder, "lemmas")
        )

    @classmethod
    def for_language(
        cls,
        spark: SparkSession,
        language: str = "spanish",
        lemmas: DataFrame | None = None,
    ) -> Cleaner:
        """Create a cleaner with Spark's default stopword list for `language`."""
        return cls(
            spark.createDataFrame(
                pa.table({"word": StopWordsRemover.loadDefaultStopWords(language)})
            ),
            lemmas,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that `from_tables` needs to restore this cleaner."""
        lemmas = self.lemmas
        if lemmas is None:
            lemmas = self.stopwords.sparkSession.createDataFrame([], SCHEMAS["lemmas"])
        return {"stopwords": self.stopwords, "lemmas": lemmas}

    @cached_property
    def lexicon(self) -> DataFrame:
        """The deduplicated lexicon: one row per `word` with its `token`, which is null for stopwords."""
        return self._entries.groupBy("word").agg(
            F.min(F.struct(*_PRECEDENCE)).token.alias("token")
        )

    @cached_property
    def _entries(self) -> DataFrame:
        entries = self.stopwords.selectExpr(
            "word", "string(null) AS token", "-1 AS length"
        )
        if self.lemmas is not None:
            entries = entries.union(
                self.lemmas.filter("lemma IS NOT NULL").selectExpr(
                    "form", "lemma", "length(lemma)"
                )
            )
        return entries.filter("word IS NOT NULL")

    @cached_property
    def _shared_lexicon(self) -> Broadcast | None:
        entries = collect_if_small(self._entries)
        if entries is None:
            return None
        sorted_entries = entries.sort_by([(name, "ascending") for name in _PRECEDENCE])
        return self.stopwords.sparkSession.sparkContext.broadcast(
            sorted_entries.select(["word", "token"])
        )

    def tokenize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with `tokens`, which may be empty but is never null."""
        lexicon = self._shared_lexicon

        @F.arrow_udf("array<string>")
        def clean(texts: pa.Array) -> pa.Array:
            raw_tokens = _RawTokens(texts, _LINKS_AND_PUNCTUATION)
            return raw_tokens.replace(_lookup_tokens(raw_tokens.distinct, lexicon))

        cleaned_df = df.withColumn("tokens", clean(lowercase_text(text_col))).drop(
            text_col
        )
        return self._look_up_by_join(cleaned_df) if lexicon is None else cleaned_df

    def measure(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with counts of its raw tokens, alphabetic words and cleaned tokens.

        The new columns are `n_pieces`, `n_words` and `n_tokens`, respectively.
        """
        lexicon = self._shared_lexicon
        other_cols = df.drop(text_col).columns

        @F.arrow_udf("n_pieces int, n_words int, n_tokens int")
        def count_tokens(texts: pa.Array) -> pa.Array:
            raw_tokens = _RawTokens(texts, _LINKS_AND_PUNCTUATION)
            masks = {
                "n_pieces": pc.not_equal(raw_tokens.distinct, ""),
                "n_words": pc.utf8_is_alpha(raw_tokens.distinct),
                "n_tokens": _lookup_tokens(raw_tokens.distinct, lexicon).is_valid(),
            }
            counts = [
                raw_tokens.count(mask).astype(np.int32) for mask in masks.values()
            ]
            return pa.StructArray.from_arrays(counts, list(masks))

        counts_df = df.withColumn(
            "_sizes", count_tokens(lowercase_text(text_col))
        ).select(*other_cols, "_sizes.*", text_col)
        if lexicon is None:
            return (
                self.tokenize(counts_df, text_col)
                .withColumn("n_tokens", F.size("tokens"))
                .drop("tokens")
            )
        return counts_df.drop(text_col)

    def _look_up_by_join(self, df: DataFrame) -> DataFrame:
        lexicon_df = self.lexicon.withColumn("listed", F.lit(True))
        joined_df = lookup_array_elements(df, "tokens", lexicon_df, ["word"])
        tokens_expr = "array_compact(transform(tokens, entry -> if(entry.listed, entry.token, entry.word)))"
        return joined_df.withColumn("tokens", F.expr(tokens_expr))


Tokenizer = Cleaner | Standardiser
