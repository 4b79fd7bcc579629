"""Queries that fit vocabularies and encode text as token ID sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import vocabulary
from tamiz.operators.cleaning import Cleaner, Standardiser
from tamiz.operators.ranking import top_n_per_group
from tamiz.operators.sequences import Encoder, measure_coverage, pad_token_ids
from tamiz.operators.sketches import estimate_frequent_tokens
from tamiz.operators.splits import replicate_across_folds
from tamiz.operators.vocabulary import (
    NUM_RESERVED_TOKENS,
    fit_fold_vocabularies,
    vocabulary_order,
)
from tamiz.plans.inputs import (
    FIVE_FOLDS,
    IS_TRAINING,
    load_encoded_tweets,
    load_tokens_with_folds,
    load_tweet_tokens,
)
from tamiz.session import spread
from tamiz.settings import DEFAULTS
from tamiz.sources.tables import read_table


def fit_vocabulary(
    spark: SparkSession, data_dir: str, size: int = DEFAULTS.vocab_size
) -> DataFrame:
    """Fit a vocabulary on the training tweets."""
    return vocabulary.fit_vocabulary(_load_training_tokens(spark, data_dir), size)


def corpus_vocabularies(
    spark: SparkSession, data_dir: str, size: int = DEFAULTS.vocab_size
) -> DataFrame:
    """Fit one vocabulary per corpus on its training tweets."""
    return vocabulary.fit_vocabulary(
        _load_training_tokens(spark, data_dir), size, ["corpus_id"]
    )


def fold_vocabularies(
    spark: SparkSession, data_dir: str, size: int = DEFAULTS.vocab_size
) -> DataFrame:
    """Fit a vocabulary for each of five folds on the tweets in the other four."""
    return fit_fold_vocabularies(
        load_tokens_with_folds(spark, data_dir), size, FIVE_FOLDS
    )


def approx_vocabulary(
    spark: SparkSession, data_dir: str, size: int = DEFAULTS.vocab_size
) -> DataFrame:
    """Estimate the most frequent tokens in the training tweets and their counts using bounded memory."""
    top_tokens = top_n_per_group(
        estimate_frequent_tokens(_load_training_tokens(spark, data_dir)),
        vocabulary_order(),
        size - NUM_RESERVED_TOKENS,
    )
    return top_tokens.selectExpr(
        f"place + {NUM_RESERVED_TOKENS - 1} AS token_id", "token", "n AS n_estimate"
    )


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tweet as a fixed-length sequence of token IDs using the training vocabulary."""
    encoded = load_encoded_tweets(spark, data_dir)
    return encoded.select(
        "row_id", F.size("token_ids").alias("n_tokens"), pad_token_ids(DEFAULTS.seq_len)
    )


def fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and validation sequences for five folds, using a separate vocabulary per fold."""
    tokens = load_tokens_with_folds(spark, data_dir)
    encoder = Encoder(
        fit_fold_vocabularies(tokens, DEFAULTS.vocab_size, FIVE_FOLDS), by="fold"
    )
    encoded = encoder.encode(
        replicate_across_folds(tokens, FIVE_FOLDS), DEFAULTS.seq_len
    )
    split_col = F.expr("if(validation, 'validation', 'train') AS side")
    return encoded.select(
        "fold", "row_id", split_col, "target", pad_token_ids(DEFAULTS.seq_len)
    )


def encode_raw_documents(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Encode all documents, standardised but not cleaned, using a vocabulary fitted on the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    labelled = documents.join(labels.filter("toxic IS NOT NULL"), "doc_id", "left_semi")
    encoder = Encoder(
        vocabulary.fit_vocabulary(Standardiser().tokenize(spread(labelled)), size)
    )
    encoded = encoder.encode(Standardiser().tokenize(spread(documents)))
    truncated_ids = F.slice("token_ids", 1, DEFAULTS.seq_len).alias("token_ids")
    joined = encoded.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), truncated_ids
    ).join(labels, "doc_id", "left")
    return joined.select("doc_id", "toxic", "n_tokens", pad_token_ids(DEFAULTS.seq_len))


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1000, 10_000, 20_000),
    lengths: Sequence[int] = (100, 120, 128),
) -> DataFrame:
    """Count out-of-vocabulary and truncated tokens per split for each vocabulary size and sequence length."""
    encoded = load_encoded_tweets(spark, data_dir, max(sizes))
    with_split_name = encoded.withColumn(
        "split_name", F.expr("coalesce(official_split, 'none')")
    )
    return measure_coverage(with_split_name, sizes, lengths, ["split_name"])


def _load_training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tweet_tokens(
        spark, data_dir, Cleaner.from_tables(spark, data_dir), IS_TRAINING
    )
