"""Queries for text cleaning and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.cleaning import Cleaner
from tamiz.operators.ranking import top_n_per_group
from tamiz.operators.sketches import estimate_distinct_tokens
from tamiz.operators.vocabulary import count_tokens, rank_tokens, vocabulary_order
from tamiz.plans.inputs import load_tweet_tokens, load_tweets
from tamiz.session import spread
from tamiz.settings import DEFAULTS
from tamiz.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's cleaned tokens as an array and as a space-separated string."""
    tokens_df = _load_clean_tweets(spark, data_dir)
    return tokens_df.selectExpr(
        "row_id", "tokens", "array_join(tokens, ' ') AS clean_text"
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per corpus, the raw tokens removed by each cleaning rule and the tweets left with no tokens."""
    lengths_df = _load_tweet_lengths(spark, data_dir)
    agg_exprs = (
        "count(*) AS n_rows",
        "sum(n_pieces) AS n_pieces",
        "sum(n_pieces - n_words) AS n_not_letters",
        "sum(n_words - n_tokens) AS n_stopwords",
        "sum(n_tokens) AS n_kept",
        "count_if(n_tokens = 0) AS n_empty_rows",
    )
    return lengths_df.groupBy("corpus_id").agg(*map(F.expr, agg_exprs))


def lemma_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word forms and occurrence counts of each lemma that changes at least one word in the comments."""
    cleaner = Cleaner.from_tables(spark, data_dir)
    word_forms_df = Cleaner(cleaner.stopwords).tokenize(
        spread(read_table(spark, data_dir, "forum_comments")), "mensaje"
    )
    agg_exprs = (
        "sort_array(collect_list(word)) AS forms",
        "sum(n) AS n_tokens",
        "sum(if(token != word, n, 0)) AS n_changed",
    )
    return (
        count_tokens(word_forms_df)
        .filter("token IS NOT NULL")
        .withColumnRenamed("token", "word")
        .join(cleaner.lexicon, "word", "left")
        .groupBy(F.expr("coalesce(token, word) AS lemma"))
        .agg(*map(F.expr, agg_exprs))
        .filter("n_changed > 0")
    )


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned token's count and rank, and the cumulative share of occurrences up to that rank."""
    return rank_tokens(count_tokens(_load_clean_tweets(spark, data_dir)))


def top_tokens_by_class(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent cleaned tokens per class, with their term and document frequencies."""
    tokens_df = _load_clean_tweets(spark, data_dir)
    # Count each token once per tweet: in a sorted array, only its first occurrence differs from the previous element.
    counts_df = (
        tokens_df.selectExpr("target", "sort_array(tokens) AS tokens")
        .selectExpr("*", "posexplode_outer(tokens) AS (i, token)")
        .groupBy("target", "token")
        .agg(
            F.expr("count(token) AS n"),
            F.expr("count_if(NOT token <=> get(tokens, i - 1)) AS n_rows"),
        )
    )
    top_tokens_df = top_n_per_group(
        counts_df.filter("n > 0"), vocabulary_order(), top, ["target"]
    )
    return top_tokens_df.selectExpr(
        "target", "place AS token_rank", "token", "n", "n_rows"
    )


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cleaned tokens per corpus and overall."""
    return estimate_distinct_tokens(_load_clean_tweets(spark, data_dir), ["corpus_id"])


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the cleaned token count per tweet in each corpus, to help choose a sequence length."""
    lengths_df = _load_tweet_lengths(spark, data_dir)
    agg_exprs = (
        "count(*) AS n_rows",
        f"count_if(n_tokens > {DEFAULTS.seq_len}) AS n_over_{DEFAULTS.seq_len}",
        "percentile_approx(n_tokens, array(0.5, 0.9, 0.99), 2000) AS quantiles",
    )
    corpus_stats_df = lengths_df.groupBy("corpus_id").agg(*map(F.expr, agg_exprs))
    quantile_exprs = "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
    return corpus_stats_df.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)


def _load_clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tweet_tokens(spark, data_dir, Cleaner.from_tables(spark, data_dir))


def _load_tweet_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per tweet. Lemmatisation does not affect them, so the lemmas are not loaded."""
    return Cleaner(read_table(spark, data_dir, "stopwords")).measure(
        spread(load_tweets(spark, data_dir))
    )
