"""Queries that train and compare the count-based classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.logits import softmax
from tamiz.jobs.reporting import log_fold_summary
from tamiz.models.logistic import Logistic
from tamiz.models.naive_bayes import TIE_TOLERANCE, NaiveBayes
from tamiz.operators.cleaning import Cleaner
from tamiz.operators.labels import LabelCodes, class_sizes, class_sizes_to_df
from tamiz.operators.metrics import class_scores, count_confusion_cells, overall_scores
from tamiz.operators.resampling import add_sample_counts
from tamiz.operators.splits import assign_holdout_splits, compute_holdout_sizes
from tamiz.operators.thresholds import (
    select_best_thresholds,
    count_threshold_levels,
    mark_best,
)
from tamiz.operators.vocabulary import (
    build_vocabulary,
    count_tokens,
    count_training_tokens,
)
from tamiz.plans.inputs import (
    FIVE_FOLDS,
    IS_DEVELOPMENT,
    IS_LABELLED,
    IS_NOT_TRAINING,
    IS_TRAINING,
    ROW_KEY,
    load_encoded_tweets,
    load_tokens_with_folds,
    load_tweet_tokens,
    load_tweets,
)
from tamiz.session import checkpoint_dataframe
from tamiz.settings import DEFAULTS
from tamiz.sources.tables import read_table


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted naive Bayes on the training tweets and score all other tweets."""
    cleaner = Cleaner.from_tables(spark, data_dir)
    classifier, counts_df = _count_training_tweets(spark, data_dir, cleaner)
    model_df = classifier.fit(build_vocabulary(counts_df, DEFAULTS.vocab_size))
    non_train_df = load_tweet_tokens(spark, data_dir, cleaner, IS_NOT_TRAINING).select(
        "row_id", "tokens"
    )
    return classifier.score(non_train_df, model_df).select(
        "row_id", "logits", "prediction"
    )


def naive_bayes_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation metrics for naive Bayes at the default and best thresholds."""
    classifier = NaiveBayes(
        sorted({0, 1, *class_sizes(load_tweets(spark, data_dir, IS_LABELLED))})
    )
    tokens_df = load_tokens_with_folds(spark, data_dir)
    counts_df = count_training_tokens(tokens_df, FIVE_FOLDS, classifier.measures())
    models_df = classifier.fit(
        build_vocabulary(counts_df, DEFAULTS.vocab_size, ["fold"]), ["fold"]
    )
    p1 = F.nanvl(softmax()[classifier.classes.index(1)], F.lit(0.0))
    levels_df = count_threshold_levels(
        classifier.score(tokens_df, models_df, ["fold"]).withColumn("p1", p1),
        ["fold"],
        slack=TIE_TOLERANCE,
    )
    return log_fold_summary(
        select_best_thresholds(levels_df, ["fold"]).selectExpr(
            "fold",
            "n_rows",
            "default_accuracy AS accuracy",
            "default_macro_f1 AS macro_f1",
            "threshold AS best_threshold",
            "accuracy AS tuned_accuracy",
            "macro_f1 AS tuned_macro_f1",
        )
    )


def class_weight_scale_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1000, 10_000),
    scales: Sequence[float] = (0.5, 1.0, 1.5, 2.0),
) -> DataFrame:
    """Evaluate naive Bayes on the development tweets for every vocabulary size and minority class weight scale.

    Training token counts are computed once and reused for all combinations.
    """
    cleaner = Cleaner.from_tables(spark, data_dir)
    param_cols = ["vocab_size", "cw_scale"]
    classifier, counts_df = _count_training_tweets(spark, data_dir, cleaner)
    counts_df = checkpoint_dataframe(counts_df)
    exploded_scales = F.explode(F.lit([float(scale) for scale in scales]))
    vocabulary_dfs = (
        build_vocabulary(counts_df, size).withColumn("vocab_size", F.lit(size))
        for size in sizes
    )
    models_df = classifier.fit(
        reduce(DataFrame.union, vocabulary_dfs).withColumn("cw_scale", exploded_scales),
        param_cols,
        scale="cw_scale",
    )
    dev_df = load_tweet_tokens(spark, data_dir, cleaner, IS_DEVELOPMENT).select(
        "row_id", "target", "tokens"
    )
    eval_df = dev_df.withColumn("vocab_size", F.explode(F.lit(list(sizes)))).withColumn(
        "cw_scale", exploded_scales
    )
    metrics_df = overall_scores(
        count_confusion_cells(
            classifier.score(eval_df, models_df, param_cols), param_cols
        ),
        param_cols,
    )
    return mark_best(
        metrics_df.select(*param_cols, "tn", "fp", "fn", "tp", "macro_f1"),
        [],
        param_cols,
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted logistic regression on the training tweets' token counts and score every tweet."""
    encoded_df = load_encoded_tweets(spark, data_dir).withColumn(
        "token_ids", F.slice("token_ids", 1, DEFAULTS.seq_len)
    )
    return (
        Logistic.fit(encoded_df.filter(IS_TRAINING), DEFAULTS.vocab_size)
        .score(encoded_df)
        .select("row_id", "p1")
    )


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes test F1 per comment category with no balancing, upsampling and class weights."""
    comments_df = read_table(spark, data_dir, "forum_comments").filter(
        "categoria IS NOT NULL"
    )
    label_codes = LabelCodes(comments_df, "categoria")
    train_sizes = compute_holdout_sizes(
        class_sizes_to_df(spark, label_codes.sizes()), DEFAULTS.test_size
    )["train"]
    split_df = assign_holdout_splits(
        label_codes.encode(comments_df).select("row_id", "target", "mensaje"),
        ROW_KEY,
        train_sizes,
        DEFAULTS.seed,
    )
    sample_counts_df = add_sample_counts(split_df, train_sizes, DEFAULTS.seed)
    tokens_df = checkpoint_dataframe(
        Cleaner.from_tables(spark, data_dir).tokenize(sample_counts_df, "mensaje")
    )
    exploded_strategies = F.expr("explode(array('none', 'upsample', 'weights'))")

    classifier = NaiveBayes(list(label_codes.sizes()))
    train_df = tokens_df.filter("side = 'train'").withColumn(
        "strategy", exploded_strategies
    )
    counts_df = count_tokens(
        train_df,
        ["strategy"],
        classifier.measures(copies="if(strategy = 'upsample', copies, 1)"),
    )
    vocabularies_df = build_vocabulary(counts_df, DEFAULTS.vocab_size, ["strategy"])
    models_df = checkpoint_dataframe(
        classifier.fit(vocabularies_df, ["strategy"], balanced="strategy = 'weights'")
    )

    test_df = (
        tokens_df.filter("side = 'test'")
        .select("row_id", "target", "tokens")
        .withColumn("strategy", exploded_strategies)
    )
    metrics_df = class_scores(
        count_confusion_cells(
            classifier.score(test_df, models_df, ["strategy"]), ["strategy"]
        ),
        ["strategy"],
    )
    classes_df = classifier.class_masses(models_df, ["strategy"])
    return classes_df.join(
        metrics_df.drop("precision", "recall"), ["strategy", "target"], "left"
    ).fillna(0)


def corpus_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one naive Bayes model per corpus in a single pass, and score each test tweet with its corpus's model."""
    cleaner = Cleaner.from_tables(spark, data_dir)
    classifier = NaiveBayes([0, 1])
    group_cols = ["corpus_id"]
    counts_df = count_tokens(
        load_tweet_tokens(spark, data_dir, cleaner, IS_TRAINING),
        group_cols,
        classifier.measures(),
    )
    models_df = classifier.fit(
        build_vocabulary(counts_df, DEFAULTS.vocab_size, group_cols), group_cols
    )
    test_df = load_tweet_tokens(spark, data_dir, cleaner, "official_split = 'test'")
    scored_df = classifier.score(
        test_df.select("row_id", "corpus_id", "hs", "tokens"), models_df, group_cols
    )
    return scored_df.selectExpr(
        "row_id", "corpus_id", "hs AS target", "n_train", "prediction"
    )


def _count_training_tweets(
    spark: SparkSession, data_dir: str, cleaner: Cleaner
) -> tuple[NaiveBayes, DataFrame]:
    classifier = NaiveBayes(
        list(class_sizes(load_tweets(spark, data_dir, IS_TRAINING)))
    )
    return classifier, count_tokens(
        load_tweet_tokens(spark, data_dir, cleaner, IS_TRAINING),
        measures=classifier.measures(),
    )
