"""Quality filtering with adaptive thresholds per language and source.

Each signal is summarised in a quantile sketch per language and source, and a document is rejected if
it is an outlier by its group's interquartile range (IQR). Unlike a fixed percentile cutoff, this keeps
a clean source intact. Unlike an absolute threshold, it allows for code having more symbols than prose
and for some languages having long words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths
from tamiz.llm.quantiles import merge, estimate_quantiles, build_sketch
from tamiz.llm.rows import group_key, prepare_join_side, select_texts
from tamiz.llm.texts import (
    list_sums,
    list_parent_indices,
    slice_batches,
    split_words,
    to_bytes,
)
from tamiz.session import stage_as_parquet

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
# Rejection rule for all sources: fewer than 10 words, or more than 20% of words in repeated n-grams.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
QUARTILES = {"low": 0.25, "middle": 0.5, "high": 0.75}


class QualitySignal(NamedTuple):
    """A ratio of two `COUNT_COLUMNS`. The IQR is floored at `min_spread` because both quartiles are often 0."""

    count: str
    per: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "digits": QualitySignal("n_digits", "word_chars", 0.05),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
}


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 50
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept` for each row.

    `kept` is true if the row passes the base rule and has no outlier signals. A signal is an outlier
    if it is more than `iqr_multiplier` IQRs outside the quartiles. Ratios are noisy for short texts,
    so below the group's median length the margin is scaled by sqrt(median length / length). Groups with
    fewer than `min_group_size` documents fall back to the quartiles of their language, then of the corpus.

    A null `lang` or `source` forms its own group. Texts with no words fail the base rule and are excluded
    from the sketches. Duplicate rows are each counted and evaluated. Values exactly on a threshold pass.
    """
    metrics_df = stage_as_parquet(measure(docs))
    quartiles_df = prepare_join_side(
        compute_group_quartiles(
            stage_as_parquet(build_signal_sketches(metrics_df)), min_group_size
        )
    )
    joined_df = metrics_df.withColumn("group", _group_hash("lang", "source")).join(
        quartiles_df, "group", "left"
    )
    outliers = F.array_compact(
        F.array(*(F.when(_is_outlier(name, iqr_multiplier), name) for name in SIGNALS))
    )
    results_df = joined_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        F.expr(BASE_RULE).alias("base_failed"),
        outliers.alias("outliers"),
    )
    return results_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the `COUNT_COLUMNS`, computed over each document's full text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines equal
    to an earlier line; `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = (
                _character_counts(batch["text"])
                | _line_counts(batch["text"])
                | _word_counts(batch["text"])
            )
            metadata = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(
                metadata | {name: counts[name] for name in COUNT_COLUMNS}
            )

    texts_df = select_texts(
        docs, F.col("lang").cast("string"), F.col("source").cast("string")
    )
    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    return texts_df.mapInArrow(compute_counts, schema)


def build_signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Sketch each `signal` and the text length per `lang` and `source`. Sketches of separate batches can be merged."""
    signal_cols = {"length": F.col("n_words").cast("double")} | {
        name: _signal_value(name) for name in SIGNALS
    }
    wide_df = metrics_df.where("n_words > 0").withColumns(signal_cols)
    long_df = wide_df.unpivot(["lang", "source"], list(signal_cols), "signal", "value")
    return build_sketch(long_df, "value", ["lang", "source", "signal"])


def compute_group_quartiles(sketches_df: DataFrame, min_group_size: int) -> DataFrame:
    """Return each hashed `group`'s `quartiles` by signal, from its narrowest scope with at least `min_group_size` documents."""
    scopes = F.posexplode(
        F.array(_group_hash("lang", "source"), _group_hash("lang"), _group_hash())
    ).alias("width", "scope")
    scoped_df = sketches_df.select(
        _group_hash("lang", "source").alias("group"), scopes, "signal", "bucket", "n"
    )
    signal_quartiles_df = estimate_quantiles(
        merge(scoped_df, ["scope", "signal"]), ["scope", "signal"], QUARTILES
    )
    scope_quartiles_df = signal_quartiles_df.groupBy("scope").agg(
        F.max("n").alias("n"),
        F.map_from_entries(
            F.collect_list(F.struct("signal", F.struct(*QUARTILES)))
        ).alias("quartiles"),
    )
    eligible_scopes_df = scope_quartiles_df.where(
        (F.col("n") >= min_group_size) | (F.col("scope") == _group_hash())
    )
    candidates_df = (
        scoped_df.select("group", "width", "scope")
        .distinct()
        .join(eligible_scopes_df, "scope")
    )
    return candidates_df.groupBy("group").agg(
        F.min_by("quartiles", "width").alias("quartiles")
    )


def _group_hash(*columns: str) -> Column:
    return F.xxhash64(group_key(*columns))


def _signal_value(name: str) -> Column:
    return F.try_divide(SIGNALS[name].count, SIGNALS[name].per)


def _is_outlier(name: str, iqr_multiplier: float) -> Column:
    signal = SIGNALS[name]
    q1 = F.col(f"quartiles.{name}.low")
    q3 = F.col(f"quartiles.{name}.high")
    noise_factor = F.sqrt(
        F.greatest(F.try_divide("quartiles.length.middle", "n_words"), F.lit(1.0))
    )
    margin = (
        iqr_multiplier * noise_factor * F.greatest(q3 - q1, F.lit(signal.min_spread))
    )
    return (_signal_value(name) > q3 + margin) | (
        F.lit(signal.low_is_bad) & (_signal_value(name) < q1 - margin)
    )


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return list_sums(
            np.isin(np.arange(256), list(byte_values))[data], np.diff(offsets)
        )

    return {
        "word_chars": pc.utf8_length(texts).to_numpy()
        - count_bytes(string.whitespace.encode()),
        "n_symbols": count_bytes(SYMBOLS.encode()),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    doc_indices = list_parent_indices(list_lengths(lines))[is_non_blank]
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": list_sums(
            pd.Index(doc_indices << 32 | line_ids).duplicated(), n_lines
        ),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count all words and those covered by repeated n-grams.

    N-grams are extended one word at a time, pruning those that occur only once in their text.
    """
    words, n_words = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    doc_indices = list_parent_indices(n_words)
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = doc_indices[starts]
    for i in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + i])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {"n_words": n_words, "n_repeat_words": list_sums(in_repeated_ngram, n_words)}
