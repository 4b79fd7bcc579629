"""Evaluation of the logits logged by cross-validation runs.

`scores_df` has the schema of the `eval_logits` table, where retried writes leave exact duplicate rows.
`runs_df` has the schema of `cv_runs`. Spark broadcasts it if it is small and splits skewed joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.logits import cross_entropy, predict_class, positive_probability
from tamiz.functions.windows import over
from tamiz.operators.labels import with_class_weights
from tamiz.operators.ranking import sorted_rank
from tamiz.operators.thresholds import select_best_thresholds, count_thresholds_reached
from tamiz.session import checkpoint_dataframe
from tamiz.settings import DEFAULTS

FOLD_KEYS = ["run_id", "fold"]

_STATUS_EXPR = """
    CASE WHEN num_classes IS NULL THEN 'unknown_run'
         WHEN true_class IS NULL THEN 'no_label'
         WHEN true_class < 0 OR true_class >= num_classes THEN 'bad_label'
         WHEN logits IS NULL OR size(logits) != num_classes THEN 'bad_length'
         WHEN exists(logits, logit -> logit IS NULL OR isnan(logit) OR abs(logit) = double('inf')) THEN 'not_finite'
         ELSE 'usable' END AS status"""
_MODE_EXPR = "CASE WHEN cv_use_hybrid THEN 'hybrid' WHEN cv_use_dense_ablation THEN 'dense_ablation' ELSE 'classic' END"


def validate_scores(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the run's settings and a `status`: 'usable', or the first validation check that the row fails."""
    return scores_df.join(runs_df, "run_id", "left").selectExpr("*", _STATUS_EXPR)


def get_valid_scores(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, with `target`, untuned `prediction`, `loss` and `p1` (binary runs)."""
    valid_df = validate_scores(scores_df, runs_df).filter("status = 'usable'")
    typed_df = valid_df.withColumns(
        {
            "logits": F.expr("cast(logits AS array<double>)"),
            "target": F.col("true_class"),
        }
    )
    return typed_df.withColumns(
        {
            "prediction": predict_class(),
            "loss": cross_entropy(),
            "p1": positive_probability(),
        }
    )


def get_deduplicated_scores(
    scores_df: DataFrame, runs_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select `columns` from `get_valid_scores`, with one row per `score_id`.

    Projecting before deduplicating keeps the logits out of the shuffle.
    """
    return get_valid_scores(scores_df, runs_df).select("score_id", *columns).distinct()


def count_default_confusion_cells(
    scores_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return confusion matrix counts per run and fold under the default decision rule."""
    return _count(scores_df, runs_df, "prediction")


def count_fold_threshold_levels(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the input counts for a threshold sweep over every fold of the binary classification runs."""
    return _count(
        scores_df, runs_df.filter("num_classes = 2"), count_thresholds_reached()
    )


def count_tuned_confusion_cells(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return confusion matrix counts per run and fold under each run's configured decision rule.

    Includes the `threshold` applied, which is null for multiclass runs.
    """
    is_tuned = F.expr("num_classes = 2 AND coalesce(tune_threshold, false)")
    outcomes_df = checkpoint_dataframe(
        _count(
            scores_df,
            runs_df,
            F.when(is_tuned, count_thresholds_reached()).alias("cleared"),
            F.when(~is_tuned, F.col("prediction")).alias("untuned"),
            F.expr("if(num_classes = 2, 0.5D, null) AS default_threshold"),
        )
    )
    best_df = select_best_thresholds(
        outcomes_df.filter("cleared IS NOT NULL"), FOLD_KEYS
    ).select(*FOLD_KEYS, "step", "threshold")
    decision_exprs = (
        "coalesce(threshold, default_threshold) AS threshold",
        "coalesce(untuned, int(cleared > step)) AS prediction",
    )
    return (
        outcomes_df.join(best_df, FOLD_KEYS, "left")
        .groupBy(*FOLD_KEYS, "target", *map(F.expr, decision_exprs))
        .agg(F.expr("sum(n) AS n"))
    )


def with_label_names(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the `label_names` of each row's run."""
    return df.join(runs_df.select("run_id", "label_names"), "run_id", "left")


def compute_fold_losses(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute each fold's `n_rows`, mean `loss` and `weighted_loss`, with class weights from the run's other folds."""
    per_class_df = (
        get_deduplicated_scores(scores_df, runs_df, *FOLD_KEYS, "target", "loss")
        .groupBy(*FOLD_KEYS, "target")
        .agg(F.expr("struct(count(*) AS n, sum(loss) AS loss) AS own"))
        .repartition("run_id")
    )
    # A class missing from a fold still counts in its training set, so expand each fold to all of its run's classes.
    all_classes_df = (
        per_class_df.groupBy(*FOLD_KEYS)
        .agg(F.expr("map_from_entries(collect_list(struct(target, own))) AS own"))
        .join(runs_df, "run_id", "left")
        .selectExpr(
            *FOLD_KEYS,
            "own",
            "coalesce(cw_scale, 1) AS scale",
            "explode(sequence(0, num_classes - 1)) AS target",
        )
        .selectExpr(
            *FOLD_KEYS,
            "scale",
            "target",
            "nvl(own[target].n, 0) AS n",
            "nvl(own[target].loss, 0) AS loss",
        )
    )
    train_counts_df = all_classes_df.selectExpr(
        "*", f"sum(n) {over(['run_id', 'target'])} - n AS n_rows"
    )
    agg_exprs = (
        "sum(n) AS n_rows",
        "sum(loss) / sum(n) AS loss",
        "sum(loss * weight) / sum(n) AS weighted_loss",
    )
    return (
        with_class_weights(train_counts_df, FOLD_KEYS, "scale")
        .groupBy(*FOLD_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )


def compute_batch_losses(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Average the mean mini-batch losses for every configured fold. Folds without valid rows get zeros."""
    runs_df = runs_df.fillna(DEFAULTS.batch_size, "batch_size")
    losses_df = checkpoint_dataframe(
        get_deduplicated_scores(
            scores_df, runs_df, *FOLD_KEYS, "example_id", "batch_size", "loss"
        )
    )
    agg_exprs = (
        "count(*) AS n_batches",
        "int(max_by(n, batch)) AS last_batch_rows",
        "avg(loss) AS mean_batch_loss",
    )
    fold_losses_df = (
        sorted_rank(losses_df, ["example_id", "score_id"], FOLD_KEYS)
        .groupBy(*FOLD_KEYS, F.expr("rank div batch_size AS batch"))
        .agg(F.expr("count(*) AS n"), F.expr("avg(loss) AS loss"))
        .groupBy(*FOLD_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )
    expected_folds_df = runs_df.filter("n_folds > 0").selectExpr(
        "run_id", "explode(sequence(1, n_folds)) AS fold"
    )
    return expected_folds_df.join(fold_losses_df, FOLD_KEYS, "left").fillna(0)


def compare_with_baselines(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Count each run's wins and losses against the first classic run of its study, on their shared examples."""
    baseline_expr = f"min(if(model_mode = 'classic', run_id, null)) {over(['study'])} AS baseline_run_id"
    runs_df = (
        runs_df.selectExpr("*", f"{_MODE_EXPR} AS model_mode")
        .selectExpr("*", baseline_expr)
        .filter("baseline_run_id IS NOT NULL")
    )
    example_keys = ["baseline_run_id", "fold", "example_id"]
    # Use the prediction with the lowest score_id; aggregating with min also removes duplicates.
    is_correct_expr = (
        "min(score_id) <=> min(if(prediction = target, score_id, null)) AS is_right"
    )
    outcomes_df = (
        get_valid_scores(scores_df, runs_df)
        .groupBy(*example_keys, "run_id")
        .agg(F.expr(is_correct_expr))
    )
    baseline_correct_expr = f"max(if(run_id = baseline_run_id, is_right, null)) {over(example_keys)} AS baseline_is_right"
    agg_exprs = (
        "count(baseline_is_right) AS n_pairs",
        "count_if(is_right AND NOT baseline_is_right) AS n_won",
        "count_if(baseline_is_right AND NOT is_right) AS n_lost",
    )
    counts_df = (
        outcomes_df.selectExpr("run_id", "is_right", baseline_correct_expr)
        .groupBy("run_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return (
        runs_df.filter("run_id != baseline_run_id")
        .select("run_id", "model_mode", "baseline_run_id")
        .join(counts_df, "run_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(n_won - n_lost, n_pairs) AS accuracy_gain")
    )


def _count(
    scores_df: DataFrame, runs_df: DataFrame, *outcome_cols: str | Column
) -> DataFrame:
    deduplicated_df = get_deduplicated_scores(
        scores_df, runs_df, *FOLD_KEYS, "target", *outcome_cols
    )
    return deduplicated_df.groupBy(*deduplicated_df.columns[1:]).agg(
        F.expr("count(*) AS n")
    )
