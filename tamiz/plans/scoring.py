"""Batch inference queries that apply the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.logits import positive_probability, argmax_class
from tamiz.models.layers import MeanEmbedding
from tamiz.models.text_model import TextModel
from tamiz.plans.inputs import load_tweets
from tamiz.session import spread
from tamiz.sources.tables import read_table


def masked_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the saved token embeddings for each tweet."""
    pooled_df = TextModel.from_tables(spark, data_dir).apply(
        _load_tweet_texts(spark, data_dir), mean_vector=(MeanEmbedding(),)
    )
    return pooled_df.select("row_id", "n_ids", "mean_vector")


def score_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tweet with the saved pooled classifier."""
    scored_df = TextModel.from_tables(spark, data_dir).classify(
        _load_tweet_texts(spark, data_dir), stack="pooled"
    )
    return scored_df.select("row_id", "logits", "p1", "prediction")


def frozen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's backbone features and their bounded projection, scaled to angles between -pi and pi."""
    model = TextModel.from_tables(spark, data_dir)
    feature_layers = model.stack("pooled")[:-1]
    projection_layers = model.stack("head")[: len(feature_layers) + 1]
    features_df = model.apply(
        _load_tweet_texts(spark, data_dir),
        features=feature_layers,
        projection=projection_layers,
    )
    return features_df.selectExpr(
        "row_id", "features", "transform(projection, value -> pi() * value) AS angles"
    )


def score_dense_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment with the saved head and flag predictions that differ from the backbone's."""
    model = TextModel.from_tables(spark, data_dir)
    comments_df = spread(read_table(spark, data_dir, "forum_comments"))
    scored_df = model.apply(
        comments_df,
        "mensaje",
        logits=model.stack("head"),
        backbone_logits=model.stack("pooled"),
    )
    return scored_df.select(
        "row_id",
        "logits",
        positive_probability().alias("p1"),
        argmax_class().alias("prediction"),
        (argmax_class() != argmax_class("backbone_logits")).alias("overrules"),
    )


def score_recurrent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each post revision is hostile, using the saved recurrent classifier."""
    revisions_df = (
        read_table(spark, data_dir, "feed_posts")
        .select("post_id", "revision", "text")
        .distinct()
    )
    scored_df = TextModel.from_tables(spark, data_dir).classify(
        spread(revisions_df), stack="recurrent"
    )
    return scored_df.select("post_id", "revision", "n_ids", "p1")


def _load_tweet_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_tweets(spark, data_dir).select("row_id", "text"))
