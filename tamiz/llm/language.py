"""Language identification that combines a text model with row metadata using Bayes' rule.

    P(language | row)  ~  P(text | language) P(declared language | language) P(language | host)

The first factor is a byte trigram model. The others are estimated from the input table: each row
contributes its text posterior as soft counts (`votes`), which are summed by host and by declared
language. The host prior is smoothed hierarchically: host towards domain, domain towards top-level
domain, and top-level domain towards the corpus. Estimates are leave-one-out, so a row's text counts
only once. A long text therefore overrides an incorrect declared language, while a short one relies
on its declared language and on other rows from the same host.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import matrix_to_lists
from tamiz.functions.seeded import uniform
from tamiz.llm.rows import (
    ROW_KEY_COLUMNS,
    prepare_join_side,
    repartition_if_small,
    row_key,
    unnest_documents,
    text_or_empty,
    nest_documents,
)
from tamiz.llm.texts import (
    SPACE,
    to_letter_bytes,
    list_sums,
    pre_aggregate,
    slice_batches,
)
from tamiz.session import stage_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 16
# Fraction of each language's probability mass that is spread uniformly over all features.
SMOOTHING = 0.01
# Pseudo-count, in rows, given to the parent scope's estimate when smoothing a narrower scope.
PRIOR_VOTES = 10.0
# Prior probability that the declared language is correct.
DECLARED_LANGUAGE_PRIOR = 0.9
# Matches comments, non-content elements, tags and character references.
# Unclosed comments and non-content elements match to the end of the input.
MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]+)"""
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"


class TrigramModel(NamedTuple):
    """Log-likelihood ratios against uniformly random text, per language and hashed trigram."""

    languages: list[str]
    weights: np.ndarray


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Build the `predict_languages` input from documents, mapping `lang` to `declared` and `source` to `host`."""
    metadata_cols = _primary_language_subtag(F.col("lang")).alias("declared"), F.col(
        "source"
    ).cast("string").alias("host")
    return docs.select(
        F.col("doc_id").cast("long"),
        *row_key("text", "lang", "source"),
        text_or_empty(),
        *metadata_cols,
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Build the `predict_languages` input from web pages: visible text, HTML `lang` attribute and host."""
    return pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("html", F.lit("")), MARKUP_PATTERN, " ").alias(
            "text"
        ),
        _primary_language_subtag(F.regexp_extract("html", HTML_LANG_PATTERN, 1)).alias(
            "declared"
        ),
        F.regexp_extract(F.lower("url"), HOST_PATTERN, 1).alias("host"),
    )


def fit_trigram_model(
    features_df: DataFrame, rows_per_language: int = 20_000, min_rows: int = 5
) -> TrigramModel:
    """Fit trigram weights for each language declared by at least `min_rows` rows.

    Languages with more than `rows_per_language` rows are downsampled to about that many with a fixed seed.
    """
    language_counts_df = (
        features_df.filter("declared IS NOT NULL")
        .groupBy("declared")
        .count()
        .filter(F.col("count") >= min_rows)
    )
    row_counts = dict(sorted(language_counts_df.limit(MAX_LANGUAGES + 1).collect()))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages are declared; raise min_rows."
        )
    if not row_counts:
        return TrigramModel(
            [UNDETERMINED], np.zeros((1, 1 << FEATURE_BITS), np.float32)
        )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            features, lengths = _hash_trigrams(batch["text"])
            counts = np.bincount(
                np.repeat(batch["language"].to_numpy() << FEATURE_BITS, lengths)
                + features
            )
            yield pa.table({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    indexed_df = features_df.withColumn(
        "language", F.array_position(F.lit(list(row_counts)), F.col("declared")) - 1
    )
    sample_rate = F.get(
        F.lit([rows_per_language / row_count for row_count in row_counts.values()]),
        F.col("language").cast("int"),
    )
    sample_df = indexed_df.filter(
        uniform(0, "languages", *features_df.columns) < sample_rate
    ).select("language", text_or_empty())
    trigram_counts_df = repartition_if_small(sample_df).mapInArrow(
        lambda batches: pre_aggregate(count_trigrams(batches), ["cell"]),
        "cell long, n long",
    )
    cells, totals = (
        column.to_numpy()
        for column in trigram_counts_df.groupBy("cell").sum("n").toArrow().columns
    )
    count_matrix = np.bincount(cells, totals, len(row_counts) << FEATURE_BITS).reshape(
        len(row_counts), -1
    )
    frequencies = count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    return TrigramModel(
        list(row_counts),
        np.log(
            (1 - SMOOTHING) * frequencies * count_matrix.shape[1] + SMOOTHING
        ).astype(np.float32),
    )


def predict_languages(
    features_df: DataFrame,
    model: TrigramModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Predict each row's language, replacing `text` with `text_language`, `language`, `confidence` and `kept`.

    `kept` is true if the language is in `wanted` (default: all model languages) and the confidence is
    at least `min_confidence`. Texts with no letters, including null and empty ones, and texts that fit
    no language better than random text are labelled "und" with confidence 0. A missing declared
    language has no effect, rows without a host are grouped as one host, and ties are broken
    alphabetically. Every input row gets a result.
    """
    num_languages = len(model.languages)
    scored_df = stage_as_parquet(_with_votes(features_df, model))
    df = scored_df.withColumns(_scope_keys())
    vote_sums_df = stage_as_parquet(
        _sum_votes(df, [*_scope_keys()], num_languages, "votes")
    )
    corpus_votes = _sum_votes(vote_sums_df, [], num_languages, "votes").first()[0]
    for scope in _scope_keys():
        df = df.join(
            prepare_join_side(
                _sum_votes(vote_sums_df, [scope], num_languages, f"{scope}_votes")
            ),
            scope,
            "left",
        )

    languages = F.lit(model.languages)
    votes = F.col("votes")
    joint_probs = F.transform(
        languages,
        lambda language, i: votes[i]
        * _host_prior(i, corpus_votes)
        * _declaration_likelihood(language, i, corpus_votes),
    )
    df = df.withColumn("weight", _array_sum(votes)).withColumns(
        {
            f"{scope}_weight": _array_sum(F.col(f"{scope}_votes"))
            for scope in ("suffix", "domain", "site")
        }
    )

    def argmax_language(scores: Column) -> Column:
        top_language = F.get(
            languages, F.array_position(scores, F.array_max(scores)).cast("int") - 1
        )
        return F.when(F.col("weight") > 0, top_language).otherwise(UNDETERMINED)

    prediction_cols = {
        "text_language": argmax_language(votes),
        "language": argmax_language(F.col("joint")),
        "confidence": F.zeroifnull(
            F.try_divide(F.array_max("joint"), _array_sum(F.col("joint")))
        ),
    }
    allowed_languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    is_kept = F.col("language").isin(allowed_languages) & (
        F.col("confidence") >= min_confidence
    )
    predictions_df = df.withColumn("joint", joint_probs).withColumns(prediction_cols)
    return predictions_df.select(
        *scored_df.drop("votes").columns, *prediction_cols, is_kept.alias("kept")
    )


def filter_by_language(docs: DataFrame, model: TrigramModel, **criteria) -> DataFrame:
    """Return the documents that `predict_languages` keeps under `criteria`, with `lang` set to the prediction.

    Only predictions that drop or relabel a row are joined back, which avoids shuffling the texts when there are few.
    """
    changed_df = predict_languages(
        extract_document_features(docs), model, **criteria
    ).filter("NOT (kept AND language <=> declared)")
    updates_df = prepare_join_side(
        changed_df.groupBy(*ROW_KEY_COLUMNS).agg(
            F.min("language").alias("language"), F.every("kept").alias("kept")
        )
    )
    filtered_df = (
        nest_documents(docs, *row_key("text", "lang", "source"))
        .join(updates_df, ROW_KEY_COLUMNS, "left")
        .filter("kept IS NOT FALSE")
    )
    return unnest_documents(
        filtered_df.withColumn(
            "lang", F.coalesce("language", _primary_language_subtag(F.col("doc.lang")))
        ),
        "lang",
    )


def _primary_language_subtag(language_tag: Column) -> Column:
    """Extract the primary subtag (`en` from `EN-us`), or null if the value does not start with a language code."""
    subtag = F.regexp_extract(F.lower(language_tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~subtag.isin("", UNDETERMINED), subtag)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the trigram count per text."""
    data, offsets = to_letter_bytes(texts)
    is_letter = data != SPACE
    padded = np.pad(data, (1, 2))
    trigrams = np.ndarray(len(data), "<u4", padded, strides=(1,)) << 8
    features = (trigrams[is_letter] * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
    return features.astype(np.intp), list_sums(is_letter, np.diff(offsets))


def _with_votes(features_df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace `text` with `votes`, its posterior over the languages (all zeros if no language fits)."""
    broadcast_weights = features_df.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, lengths = _hash_trigrams(batch["text"])
            # Divide by 3 because each byte appears in three trigrams, so they are far from independent.
            log_ratios = (
                np.stack(
                    [
                        list_sums(weights[features], lengths, np.float64)
                        for weights in broadcast_weights.value
                    ],
                    axis=1,
                )
                / 3
            )
            max_log_ratio = log_ratios.max(axis=1, keepdims=True)
            likelihoods = np.exp(log_ratios - max_log_ratio)
            posteriors = (
                (max_log_ratio > 0)
                * likelihoods
                / likelihoods.sum(axis=1, keepdims=True)
            )
            yield batch.drop_columns("text").append_column(
                "votes", matrix_to_lists(posteriors)
            )

    schema = (
        features_df.drop("text")
        .withColumn("votes", F.lit(None).cast("array<double>"))
        .schema
    )
    return repartition_if_small(
        features_df.withColumn("text", text_or_empty())
    ).mapInArrow(score_batches, schema)


def _scope_keys() -> dict[str, Column]:
    """Return the hashed grouping key for each scope. Hosts without a dot share one domain and one suffix."""
    host = F.coalesce("host", F.lit(""))
    return {
        "site": F.xxhash64(host),
        "domain": F.xxhash64(
            F.when(host.contains("."), F.substring_index(host, ".", -2))
        ),
        "suffix": F.xxhash64(
            F.when(host.contains("."), F.substring_index(host, ".", -1))
        ),
        "declaration": F.xxhash64("declared"),
    }


def _sum_votes(
    df: DataFrame, group_cols: list[str], num_languages: int, output_col: str
) -> DataFrame:
    sums = (F.zeroifnull(F.sum(F.col("votes")[i])) for i in range(num_languages))
    return df.groupBy(*group_cols).agg(F.array(*sums).alias(output_col))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _leave_one_out(group_total: Column, row_value: Column) -> Column:
    return F.greatest(group_total - row_value, F.lit(0.0))


def _host_prior(language_index: Column, corpus_votes: list[float]) -> Column:
    """Estimate P(language | host), smoothing each scope's votes towards its parent scope's estimate."""
    host_scopes = (
        (F.col(f"{scope}_votes"), F.col(f"{scope}_weight"))
        for scope in ("suffix", "domain", "site")
    )
    prior = F.lit(1 / len(corpus_votes))
    for votes, weight in [
        (F.lit(corpus_votes), F.lit(sum(corpus_votes))),
        *host_scopes,
    ]:
        smoothed_count = (
            _leave_one_out(votes[language_index], F.col("votes")[language_index])
            + PRIOR_VOTES * prior
        )
        prior = smoothed_count / (_leave_one_out(weight, F.col("weight")) + PRIOR_VOTES)
    return prior


def _declaration_likelihood(
    language: Column, language_index: Column, corpus_votes: list[float]
) -> Column:
    """Estimate P(declared language | language), the fraction of texts in `language` with this row's `declared` value."""
    row_vote = F.col("votes")[language_index]
    prior = F.when(F.col("declared") == language, DECLARED_LANGUAGE_PRIOR).otherwise(
        (1 - DECLARED_LANGUAGE_PRIOR) / len(corpus_votes)
    )
    smoothed_count = (
        _leave_one_out(F.col("declaration_votes")[language_index], row_vote)
        + PRIOR_VOTES * prior
    )
    likelihood = smoothed_count / (
        _leave_one_out(F.lit(corpus_votes)[language_index], row_vote) + PRIOR_VOTES
    )
    return F.when(F.isnull("declared"), 1.0).otherwise(likelihood)
