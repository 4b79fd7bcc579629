"""Loaders and filters for the standard tables, shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.cleaning import Cleaner, Tokenizer
from tamiz.operators.labels import MISSING_LABEL
from tamiz.operators.sequences import Encoder
from tamiz.operators.splits import assign_ordered_folds
from tamiz.operators.vocabulary import fit_vocabulary
from tamiz.session import spread
from tamiz.settings import DEFAULTS
from tamiz.sources.tables import read_table

ROW_KEY = ["row_id"]
FIVE_FOLDS = range(1, 6)
IS_LABELLED = "hs IS NOT NULL"
# Split filters: train is for fitting, dev for learning rate scheduling and early stopping, and test for evaluation.
IS_TRAINING = f"official_split = 'train' AND {IS_LABELLED}"
IS_DEVELOPMENT = f"official_split = 'dev' AND {IS_LABELLED}"
IS_TEST = f"official_split = 'test' AND {IS_LABELLED}"
IS_NOT_TRAINING = f"({IS_TRAINING}) IS NOT TRUE"


def load_tweets(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Load the tweets matching an SQL condition, with `target` set to `hs`, or `MISSING_LABEL` if `hs` is null."""
    columns = (
        "row_id",
        "corpus_id",
        "official_split",
        "hs",
        f"coalesce(hs, {MISSING_LABEL}) AS target",
        "text",
    )
    return read_table(spark, data_dir, "tweets").filter(condition).selectExpr(*columns)


def load_tweet_tokens(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer, condition: str = "true"
) -> DataFrame:
    """Return the output of `load_tweets` with `text` replaced by `tokens`."""
    return tokenizer.tokenize(spread(load_tweets(spark, data_dir, condition)))


def load_encoded_tweets(
    spark: SparkSession, data_dir: str, vocab_size: int = DEFAULTS.vocab_size
) -> DataFrame:
    """Load all tweets with `token_ids` from the training vocabulary, without truncation or padding."""
    tokens = load_tweet_tokens(spark, data_dir, Cleaner.from_tables(spark, data_dir))
    return Encoder(fit_vocabulary(tokens.filter(IS_TRAINING), vocab_size)).encode(
        tokens
    )


def load_tweet_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `row_id` and `target` for the labelled tweets, assigned round-robin to five folds in ID order."""
    return assign_ordered_folds(
        load_tweets(spark, data_dir, IS_LABELLED).select("row_id", "target"),
        ROW_KEY,
        len(FIVE_FOLDS),
    )


def load_tokens_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `load_tweet_folds` with cleaned `tokens`, which are materialised once."""
    labelled = load_tweets(spark, data_dir, IS_LABELLED).select(
        "row_id", "target", "text"
    )
    return assign_ordered_folds(
        labelled,
        ROW_KEY,
        len(FIVE_FOLDS),
        Cleaner.from_tables(spark, data_dir).tokenize,
    )


def load_score_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the logged logits and the run configurations."""
    return read_table(spark, data_dir, "eval_logits"), read_table(
        spark, data_dir, "cv_runs"
    )
