"""Toxic passage detection using maximal-scoring segment search.

A token's score is the toxic-versus-clean log-odds of the word under a Dirichlet prior, or that of its
stem if higher. Tokens that match no lexicon entry incur a small gap penalty. A single scan finds all
maximal segments of a text, so a passage's score is not diluted by the clean text around it.

A clean text of n tokens is expected to have about K n exp(-S) segments that score S or more by chance
(Karlin and Altschul 1990), so a segment's surprisal is S - ln(1 + K n). A document's evidence is the total
surprisal of its significant segments, or that of its best segment if none is significant. A Gumbel CDF (the
distribution of such maxima), fitted to the labelled documents, calibrates the evidence to a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.minhash import compute_single_minhash
from tamiz.llm.rows import prepare_join_side, select_texts
from tamiz.llm.segments import find_maximal_segments
from tamiz.llm.texts import (
    SPACE,
    list_offsets,
    from_bytes,
    to_letter_bytes,
    list_parent_indices,
    pre_aggregate,
    slice_batches,
)
from tamiz.session import stage_as_parquet

STEM_LENGTH = 4
# Minimum log-odds, and minimum log-likelihood ratio against a neutral term, for inclusion in the lexicon.
MIN_LOG_ODDS, MIN_LOG_LIKELIHOOD = 2.0, 6.0
# A segment is significant if fewer than one in twenty texts would contain such a segment by chance.
MIN_SURPRISAL = math.log(20)
# Evidence assigned to a text with no segments. Its negation is the cap on evidence during calibration.
NO_EVIDENCE_SCORE = -50.0
PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
SCAN_RESULT_SCHEMA = "evidence double, passages array<struct<start: long, stop: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon, the `gap_cost` for unmatched tokens (also used as K), and the Gumbel parameters.

    The lexicon holds words and stems (suffixed with `*`) in `term`, along with their `log_odds`. The columns
    `without_toxic` and `without_clean` are leave-one-out log-odds, excluding one toxic or clean document with the term.
    """

    lexicon: pa.Table
    gap_cost: float
    location: float = MIN_SURPRISAL
    scale: float = 1.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `evidence`, the significant `passages` (code point spans) and a `score` in [0, 1] per row.

        The result depends only on the text. Texts with no toxic terms, including null and empty ones, score 0.
        """
        scanned = self.scan(select_texts(docs), "log_odds")
        return scanned.withColumn(
            "score", F.exp(-F.exp((self.location - F.col("evidence")) / self.scale))
        )

    def scan(self, texts: DataFrame, weight_col: str) -> DataFrame:
        """Return `doc_id`, `evidence` and `passages` per text, scoring tokens with the lexicon column `weight_col`."""
        lexicon = texts.sparkSession.sparkContext.broadcast(
            self.lexicon.select(["term", weight_col])
        )
        gap_cost = self.gap_cost

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                evidence, passages = zip(
                    *_scan_texts(batch["text"], lexicon.value, gap_cost)
                )
                columns = [
                    batch["doc_id"],
                    pa.array(evidence, pa.float64()),
                    pa.array(passages, pa.list_(PASSAGE_TYPE)),
                ]
                yield pa.record_batch(columns, names=["doc_id", "evidence", "passages"])

        return texts.select("doc_id", "text").mapInArrow(
            scan_batches, f"doc_id long, {SCAN_RESULT_SCHEMA}"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 100_000,
    prior: float = 1.0,
    gap_cost: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `doc_id` has a row in `labels` with `toxic` equal to 0 or 1.

    Uses a deterministic sample of at most `max_labelled` ids and keeps the `max_terms` most significant
    terms. `prior` is the concentration of each term's Dirichlet prior, which is centred on the class
    proportions over all terms. Other label values and null ids are ignored, and conflicting labels
    resolve to toxic. If either class is missing, the lexicon is empty and every text scores 0.
    """
    examples = stage_as_parquet(_select_training_examples(docs, labels, max_labelled))
    model = ToxicityModel(
        _build_lexicon(
            stage_as_parquet(_count_words_by_label(examples)), prior, max_terms
        ),
        gap_cost,
    )
    # Scan each example with leave-one-out weights, or the calibration would overfit to memorised words.
    toxic_df = model.scan(examples.where("toxic"), "without_toxic").withColumn(
        "toxic", F.lit(True)
    )
    clean_df = model.scan(examples.where("NOT toxic"), "without_clean").withColumn(
        "toxic", F.lit(False)
    )
    evidence_bin = F.round(F.least("evidence", F.lit(-NO_EVIDENCE_SCORE)), 1)
    histogram = (
        toxic_df.union(clean_df).groupBy(evidence_bin, "toxic").count().collect()
    )
    location, scale = fit_gumbel(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    return replace(model, location=location, scale=scale)


def fit_gumbel(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the MAP Gumbel location and scale for a histogram of labelled evidence, assuming 0.5% label noise.

    A weak prior keeps both near their theoretical values, which matters when the classes are perfectly separable.
    """

    def log_posterior(params: tuple[float, float]) -> float:
        location, scale = params
        toxic_prob = 0.005 + 0.99 * np.exp(
            -np.exp(np.minimum((location - evidence) / scale, 10))
        )
        log_prior = -(((location - MIN_SURPRISAL) / 4) ** 2 + math.log(scale) ** 2) / 2
        return log_prior + counts @ np.log(np.where(toxic, toxic_prob, 1 - toxic_prob))

    return max(
        ((step / 4, 1.5**power) for step in range(-20, 161) for power in range(-1, 6)),
        key=log_posterior,
    )


class _TokenizedTexts(NamedTuple):
    """Lower-cased alphanumeric tokens, with the token count per text and each token's byte span in `data`."""

    words: pa.DictionaryArray
    lengths: np.ndarray
    spans: np.ndarray
    data: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        data, text_offsets = to_letter_bytes(texts, also=string.digits)
        in_token = data != SPACE
        spans = (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2)
        words = from_bytes(
            data[in_token], list_offsets(spans[:, 1] - spans[:, 0])
        ).dictionary_encode()
        return cls(
            words,
            np.diff(np.searchsorted(spans[:, 0], text_offsets)),
            spans,
            data,
            text_offsets,
        )

    def code_point_spans(self, text_index: int, token_slice: slice) -> np.ndarray:
        """Return the spans of the tokens in `token_slice` as code point offsets into their original text."""
        start, stop = self.edges[text_index : text_index + 2]
        char_offsets = np.flatnonzero(self.data[start:stop] & 0xC0 != 0x80)
        return np.searchsorted(char_offsets, self.spans[token_slice] - start) - 1


def _scan_texts(
    texts: pa.Array, lexicon: pa.Table, gap_cost: float
) -> Iterator[tuple[float, list[tuple]]]:
    """Yield the evidence and the significant passages of each text."""
    tokens, (terms, weights) = _TokenizedTexts.of(texts), lexicon.columns
    words = tokens.words.dictionary
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "*", ""
    )
    word_scores, stem_scores = (
        weights.take(pc.index_in(keys, terms)).fill_null(0).to_numpy()
        for keys in (words, stems)
    )
    scores = np.maximum(word_scores, stem_scores)[tokens.words.indices.to_numpy()]
    for text_index, (start, stop) in enumerate(pairwise(list_offsets(tokens.lengths))):
        positions = np.flatnonzero(scores[start:stop])
        segments = find_maximal_segments(
            zip(positions.tolist(), scores[start + positions].tolist()), gap_cost
        )
        surprisals = [
            segment.score - math.log1p(gap_cost * (stop - start))
            for segment in segments
        ]
        significant = [
            (segment, surprisal)
            for segment, surprisal in zip(segments, surprisals)
            if surprisal >= MIN_SURPRISAL
        ]
        if not significant:
            yield max(surprisals, default=NO_EVIDENCE_SCORE), []
            continue
        spans = tokens.code_point_spans(text_index, slice(start, stop))
        passages = [
            (spans[first, 0], spans[last, 1], score, -math.expm1(-math.exp(-surprisal)))
            for (first, last, score), surprisal in significant
        ]
        yield sum(surprisal for _, surprisal in significant), passages


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by MinHash and label.

    Exact and near duplicates would otherwise make every word they contain look significant.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("family", compute_single_minhash(batch["text"]))
            for batch in slice_batches(batches)
        )

    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sample = prepare_join_side(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = select_texts(docs).join(sample, "doc_id")
    hashed_texts = texts.mapInArrow(
        add_minhash, "doc_id long, text string, toxic boolean, family long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy(F.xxhash64("text"))
    )
    return (
        hashed_texts.withColumn("place", row_number)
        .where("place = 1")
        .select("doc_id", "text", "toxic")
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return each word's document frequency in the `toxic` and `clean` examples."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            tokens = _TokenizedTexts.of(batch["text"])
            words, n_words = tokens.words.dictionary, len(tokens.words.dictionary)
            doc_indices, word_ids = np.divmod(
                pd.unique(
                    list_parent_indices(tokens.lengths) * n_words
                    + tokens.words.indices.to_numpy()
                ),
                n_words,
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            class_counts = [
                np.bincount(word_ids[mask], minlength=n_words)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.table([words, *class_counts], names=["term", "toxic", "clean"])

    partial_counts = examples.mapInArrow(
        lambda batches: pre_aggregate(count_batches(batches), ["term"]),
        "term string, toxic long, clean long",
    )
    return _sum_counts_by_term(partial_counts, F.col("term"))


def _sum_counts_by_term(counts: DataFrame, term: Column) -> DataFrame:
    return counts.groupBy(term.alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_lexicon(word_counts: DataFrame, prior: float, limit: int) -> pa.Table:
    base_rate = word_counts.selectExpr(
        "nullif(nullif(try_divide(sum(toxic), sum(toxic + clean)), 0), 1)"
    ).first()[0]
    base_rate, toxic, clean = (
        F.lit(base_rate).cast("double"),
        F.col("toxic"),
        F.col("clean"),
    )

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        parts = (
            n * F.ln(F.try_divide(n, (toxic + clean) * rate))
            for n, rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        return sum(map(F.zeroifnull, parts))

    def significant_log_odds(toxic: Column, clean: Column) -> Column:
        log_odds = F.ln(toxic / base_rate + prior) - F.ln(
            clean / (1 - base_rate) + prior
        )
        return F.when(
            (log_odds >= MIN_LOG_ODDS)
            & (log_likelihood_ratio(toxic, clean) >= MIN_LOG_LIKELIHOOD),
            log_odds,
        )

    stem_counts = _sum_counts_by_term(
        word_counts, F.concat(F.substring("term", 1, STEM_LENGTH), F.lit("*"))
    )
    weight_cols = {
        "log_odds": significant_log_odds(toxic, clean),
        "without_toxic": significant_log_odds(toxic - 1, clean),
        "without_clean": F.when(clean > 0, significant_log_odds(toxic, clean - 1)),
    }
    terms = (
        word_counts.union(stem_counts)
        .where(toxic > 0)
        .withColumns(weight_cols)
        .where(F.isnotnull(F.coalesce(*weight_cols)))
    )
    return (
        terms.orderBy(log_likelihood_ratio(toxic, clean).desc(), "term")
        .limit(limit)
        .select("term", *weight_cols)
        .toArrow()
    )
