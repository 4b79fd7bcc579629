"""Queries that evaluate the logged outputs of earlier cross-validation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.logits import predict_class, softmax, argmax_class
from tamiz.jobs.reporting import (
    quarantine_scores,
    write_logged_reports,
    write_logged_summaries,
)
from tamiz.operators import score_logs, thresholds
from tamiz.operators.metrics import (
    classification_report,
    confusion_matrix,
    display_name,
    overall_scores,
    summarise_folds,
)
from tamiz.operators.reports import FOLD_METRIC_NAMES, SUMMARY_FILE
from tamiz.operators.score_logs import FOLD_KEYS
from tamiz.plans.inputs import load_score_log
from tamiz.session import new_scratch_dir


def logit_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count log entries and duplicates by run and validation status, quarantining invalid entries in `output`."""
    return quarantine_scores(
        *load_score_log(spark, data_dir), output or new_scratch_dir(spark, "scores")
    )


def softmax_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's class probabilities and its hold-out (argmax) and cross-validation predictions."""
    return score_logs.get_deduplicated_scores(
        *load_score_log(spark, data_dir), "logits"
    ).select(
        "score_id",
        softmax().alias("probabilities"),
        argmax_class().alias("top_class"),
        predict_class().alias("prediction"),
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square confusion matrix for each run and fold, including class names."""
    scores, runs = load_score_log(spark, data_dir)
    matrices = confusion_matrix(
        score_logs.count_default_confusion_cells(scores, runs), FOLD_KEYS
    )
    return score_logs.with_label_names(matrices, runs).select(
        *FOLD_KEYS,
        F.col("target").alias("true_class"),
        F.col("prediction").alias("predicted_class"),
        display_name("target").alias("true_name"),
        display_name("prediction").alias("predicted_name"),
        "n",
    )


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall, F1 and support for each run and fold."""
    scores, runs = load_score_log(spark, data_dir)
    reports = score_logs.with_label_names(
        classification_report(
            score_logs.count_default_confusion_cells(scores, runs), FOLD_KEYS
        ),
        runs,
    )
    display_name_col = F.coalesce(display_name("target"), "row_name").alias(
        "display_name"
    )
    return reports.select(
        *FOLD_KEYS, "row_name", display_name_col, "precision", "recall", "f1", "support"
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-F1 per fold, using the tuned threshold if the run enables threshold tuning."""
    metrics = overall_scores(
        score_logs.count_tuned_confusion_cells(*load_score_log(spark, data_dir)),
        [*FOLD_KEYS, "threshold"],
    )
    return metrics.select(*FOLD_KEYS, "n_rows", "threshold", "accuracy", "macro_f1")


def crossval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each run's fold metrics, and whether all its folds were scored."""
    _, runs = load_score_log(spark, data_dir)
    summaries = runs.join(
        summarise_folds(fold_metrics(spark, data_dir), ["run_id"]), "run_id", "left"
    )
    return summaries.fillna(0, "folds_scored").selectExpr(
        "run_id",
        "folds_scored",
        "folds_scored = n_folds AS complete",
        *("cv_accuracy_mean", "cv_accuracy_std", "cv_macro_f1_mean", "cv_macro_f1_std"),
    )


def fold_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's cross-entropy, both unweighted and weighted by the class weights of its training rows."""
    return score_logs.compute_fold_losses(*load_score_log(spark, data_dir))


def batch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's loss as reported in training logs: averaged per mini-batch, then across batches."""
    return score_logs.compute_batch_losses(*load_score_log(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and macro-F1 at all 81 thresholds for each fold of the binary classification runs."""
    sweep = thresholds.sweep_thresholds(
        score_logs.count_fold_threshold_levels(*load_score_log(spark, data_dir)),
        FOLD_KEYS,
    )
    return sweep.select(
        *FOLD_KEYS, "step", "threshold", "tn", "fp", "fn", "tp", "macro_f1"
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises macro-F1, and the macro-F1 at 0.5, for each fold of the binary runs."""
    best = thresholds.select_best_thresholds(
        score_logs.count_fold_threshold_levels(*load_score_log(spark, data_dir)),
        FOLD_KEYS,
    )
    return best.select(
        *FOLD_KEYS, "step", "threshold", "macro_f1", "accuracy", "default_macro_f1"
    )


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its study's classic baseline on the same examples and folds."""
    return score_logs.compare_with_baselines(*load_score_log(spark, data_dir))


def fold_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each fold's report and confusion matrix to `output`, then read the reports back."""
    output = output or new_scratch_dir(spark, "reports")
    names = write_logged_reports(*load_score_log(spark, data_dir), output)
    return _read_matching_files(names, output, "fold_*_report.txt").selectExpr(
        "run_id",
        "int(split_part(file_name, '_', 2)) AS fold",
        "file_name",
        r"bigint(regexp_extract(content, r'(\d+)\n\z')) AS support",
        "content AS report",
    )


def summary_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's `summary.csv` to `output`, then read the data rows back."""
    output = output or new_scratch_dir(spark, "summaries")
    names = write_logged_summaries(*load_score_log(spark, data_dir), output)
    field_exprs = (
        f"split_part(line, ',', {position}) AS {name}"
        for position, name in enumerate(("fold", *FOLD_METRIC_NAMES), 1)
    )
    return (
        _read_matching_files(names, output, SUMMARY_FILE)
        .selectExpr("run_id", r"posexplode(split(content, '\n')) AS (line_no, line)")
        .filter("line_no > 0 AND line != ''")
        .selectExpr("run_id", "line_no", *field_exprs)
    )


def _read_matching_files(names: DataFrame, output: str, glob_pattern: str) -> DataFrame:
    """Read the files under `output` that are listed in `names` and match `glob_pattern`."""
    files = names.sparkSession.read.text(
        output, wholetext=True, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    files_with_names = files.selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS name",
        "_metadata.file_name",
        "value",
    )
    run_id_expr = r"bigint(regexp_extract(name, r'run_id=(-?\d+)')) AS run_id"
    return files_with_names.join(names, "name", "semi").selectExpr(
        run_id_expr, "file_name", "value AS content"
    )
