"""Queries for label encoding, class counts and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.labels import (
    LabelCodes,
    with_class_weights,
    count_classes,
    with_class_stats,
)
from tamiz.operators.lookup import lookup_join
from tamiz.operators.splits import count_training_classes
from tamiz.plans.inputs import FIVE_FOLDS, IS_TRAINING, load_tweets
from tamiz.sources.tables import read_table


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment's intensity and category labels as class codes."""
    comments = read_table(spark, data_dir, "forum_comments")
    with_intensity_code = LabelCodes(comments, "intensidad").encode(
        comments, "intensity_code"
    )
    encoded = LabelCodes(comments, "categoria").encode(
        with_intensity_code, "category_code"
    )
    return encoded.select("row_id", "intensity_code", "category_code")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's class counts and majority class size, treating unlabelled tweets as a separate class."""
    class_stats = with_class_stats(
        count_classes(load_tweets(spark, data_dir), ["corpus_id"]), ["corpus_id"]
    )
    return class_stats.selectExpr(
        "corpus_id",
        "target",
        "n_rows",
        "n_rows / total_rows AS share",
        "majority_rows",
        "n_rows = majority_rows AS is_majority",
        "num_classes",
    )


def row_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training tweet with its balanced class weight, computed per corpus."""
    train_df = load_tweets(spark, data_dir, IS_TRAINING).select(
        "row_id", "corpus_id", "target"
    )
    weights = with_class_weights(count_classes(train_df, ["corpus_id"]), ["corpus_id"])
    weighted = lookup_join(
        train_df,
        weights.select("corpus_id", "target", "weight"),
        ["corpus_id", "target"],
    )
    return weighted.select(*train_df.columns, "weight")


def fold_class_weights(
    spark: SparkSession, data_dir: str, scale: float = 1.5
) -> DataFrame:
    """Compute balanced comment category weights per training fold, multiplying the rarest class's weight by `scale`."""
    comments = read_table(spark, data_dir, "forum_comments").filter(
        "categoria IS NOT NULL"
    )
    counts = count_training_classes(
        spark, LabelCodes(comments, "categoria").sizes(), len(FIVE_FOLDS)
    )
    weights = with_class_weights(counts, ["fold"], scale)
    return weights.selectExpr(
        "fold", "target", "n_rows AS n_train", "base_weight", "weight"
    )
