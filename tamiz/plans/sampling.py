"""Queries that split, upsample and shuffle datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import resampling
from tamiz.operators.labels import class_sizes, count_classes
from tamiz.operators.resampling import (
    batch_number,
    add_fold_sample_counts,
    add_poisson_sample_counts,
    shuffle_epochs,
    upsample,
)
from tamiz.operators.splits import (
    assign_folds_per_group,
    holdout_split,
    plan_holdout,
    assign_random_folds,
)
from tamiz.plans.inputs import (
    FIVE_FOLDS,
    IS_LABELLED,
    IS_TRAINING,
    ROW_KEY,
    load_tweet_folds,
    load_tweets,
)
from tamiz.settings import DEFAULTS
from tamiz.sources.tables import read_table


def stratified_holdout(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Assign each tweet to the train or test set using a random, stratified 80/20 split."""
    return holdout_split(
        load_tweets(spark, data_dir).select("row_id", "target"),
        ROW_KEY,
        DEFAULTS.test_size,
        seed,
    )


def corpus_holdout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus's hold-out plan: whether it can be split, its train/test sizes and its batches per epoch."""
    counts = count_classes(load_tweets(spark, data_dir, IS_LABELLED), ["corpus_id"])
    corpus_window = "OVER (PARTITION BY corpus_id)"
    size_exprs = {
        "n_train": F.col("n_train"),
        "n_test": F.col("n_test"),
        "n_upsampled": F.expr(f"max(n_train) {corpus_window}"),
        "train_batches": batch_number(
            f"max(n_train) {corpus_window} * count(*) {corpus_window}",
            DEFAULTS.batch_size,
        ),
        "test_batches": batch_number(
            f"sum(n_test) {corpus_window}", DEFAULTS.batch_size
        ),
    }
    size_cols = (
        F.when(F.col("splittable"), expr).alias(name)
        for name, expr in size_exprs.items()
    )
    return plan_holdout(counts, DEFAULTS.test_size, ["corpus_id"]).select(
        *counts.columns, "splittable", *size_cols
    )


def stratified_kfold(
    spark: SparkSession, data_dir: str, n_folds: int = 10, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Randomly assign tweets to stratified folds of equal size."""
    return assign_random_folds(
        load_tweets(spark, data_dir).select("row_id", "target"), ROW_KEY, n_folds, seed
    )


def corpus_kfold(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Assign stratified folds within each corpus, flagging corpora that are too small to split."""
    labelled = load_tweets(spark, data_dir, IS_LABELLED).select(
        "row_id", "corpus_id", "target"
    )
    return assign_folds_per_group(labelled, ROW_KEY, ["corpus_id"], n_folds, seed)


def upsample_training_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Upsample each class of the training tweets to the majority class size."""
    train_df = load_tweets(spark, data_dir, IS_TRAINING).select("row_id", "target")
    return upsample(train_df, ROW_KEY, seed).select("target", "draw_no", "row_id")


def balance_classes(
    spark: SparkSession,
    data_dir: str,
    label: str = "intensidad",
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Balance the classes of all comments on the `label` column and shuffle the result."""
    balanced = resampling.balance_classes(
        read_table(spark, data_dir, "forum_comments"), ROW_KEY, label, seed
    )
    return balanced.select("position", "row_id", "target", "mensaje")


def upsample_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Return how many times each training tweet is sampled when upsampling each fold to balance its classes."""
    sizes = class_sizes(load_tweets(spark, data_dir, IS_LABELLED))
    return (
        add_fold_sample_counts(
            load_tweet_folds(spark, data_dir), sizes, len(FIVE_FOLDS), seed
        )
        .selectExpr(
            "row_id",
            "target",
            "fold AS own_fold",
            "posexplode(copies) AS (place, copies)",
        )
        .filter("place + 1 != own_fold")
        .selectExpr("place + 1 AS fold", "row_id", "target", "copies")
    )


def approx_upsample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Draw a Poisson sample count per training tweet so that each corpus's classes are balanced in expectation."""
    train_df = load_tweets(spark, data_dir, IS_TRAINING).select(
        "row_id", "corpus_id", "target"
    )
    return add_poisson_sample_counts(train_df, ROW_KEY, ["corpus_id"], seed)


def shuffled_batches(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Return each training tweet's shuffled position and mini-batch number for every epoch."""
    shuffled = shuffle_epochs(
        load_tweets(spark, data_dir, IS_TRAINING).select("row_id"),
        ROW_KEY,
        DEFAULTS.epochs,
        seed,
    )
    return shuffled.select(
        "epoch",
        "row_id",
        "position",
        batch_number("position", DEFAULTS.batch_size).alias("batch_no"),
    )
