"""Confusion matrices, classification reports and cross-validation summaries.

All metrics derive from confusion matrix cells: the row count `n` per group, `target` and `prediction`.
Counting these is the only pass over the predictions; later steps work on a classes-by-classes table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_ROWS = ("accuracy", "macro avg", "weighted avg")
# Score differences and standard deviations below this tolerance are treated as zero.
SCORE_TOLERANCE = 1e-12


def count_confusion_cells(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero confusion matrix cells for each group."""
    return predictions_df.groupBy(*group_cols, "target", "prediction").agg(
        F.expr("count(*) AS n")
    )


def display_name(code_col: str, names_col: str = "label_names") -> Column:
    """Look up a class code in the array column `names_col`, falling back to the code as a string."""
    return F.expr(f"coalesce(get({names_col}, {code_col}), string({code_col}))")


def confusion_matrix(cells_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build each group's dense, square confusion matrix over all classes that occur as target or prediction."""
    classes_expr = (
        "array_union(collect_set(target), collect_set(prediction)) AS classes"
    )
    zero_row_expr = (
        "transform(classes, prediction -> struct(target, prediction, 0L AS n))"
    )
    zero_matrix_expr = f"flatten(transform(classes, target -> {zero_row_expr}))"
    return (
        cells_df.groupBy(*group_cols)
        .agg(
            F.expr(classes_expr),
            F.expr("collect_list(struct(target, prediction, n)) AS filled"),
        )
        .selectExpr(*group_cols, f"inline(concat(filled, {zero_matrix_expr}))")
        .groupBy(*group_cols, "target", "prediction")
        .agg(F.expr("sum(n) AS n"))
    )


def class_scores(cells_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts and scores for each class (`target`) seen as target or prediction. Undefined scores are 0."""
    class_counts_expr = """inline(array(
        named_struct('target', target, 'support', n, 'n_predicted', 0L, 'n_correct', if(target = prediction, n, 0L)),
        named_struct('target', prediction, 'support', 0L, 'n_predicted', n, 'n_correct', 0L)))"""
    return (
        cells_df.selectExpr(*group_cols, class_counts_expr)
        .groupBy(*group_cols, "target")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("support", "n_predicted", "n_correct")
            )
        )
        .selectExpr(
            "*",
            "n_correct / greatest(n_predicted, 1) AS precision",
            "n_correct / greatest(support, 1) AS recall",
            "2 * n_correct / greatest(support + n_predicted, 1) AS f1",
        )
    )


def overall_scores(cells_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's `n_rows`, `accuracy`, `macro_f1`, `tn`, `fp`, `fn` and `tp`, with 1 as the positive class."""
    agg_exprs = (
        "sum(support) AS n_rows",
        "sum(n_correct) / sum(support) AS accuracy",
        "avg(f1) AS macro_f1",
        "sum(if(target = 1, n_correct - n_predicted, support)) AS tn",
        "sum(if(target = 1, n_predicted - n_correct, 0)) AS fp",
        "sum(if(target = 1, support - n_correct, 0)) AS fn",
        "sum(if(target = 1, n_correct, 0)) AS tp",
    )
    return (
        class_scores(cells_df, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def classification_report(
    cells_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per `row_name`: one row per class code, plus the `SUMMARY_ROWS`.

    `target` is null in the summary rows, and accuracy is reported in the `f1` column.
    """
    score_cols = ("precision", "recall", "f1")
    # Each class contributes to its own row and to every summary row, using that row's weighting.
    contributions_expr = """inline(array(
        named_struct('row_name', string(target), 'code', target, 'weight', 1L),
        named_struct('row_name', 'accuracy', 'code', null, 'weight', support),
        named_struct('row_name', 'macro avg', 'code', null, 'weight', 1L),
        named_struct('row_name', 'weighted avg', 'code', null, 'weight', support)))"""
    mean_exprs = [
        f"sum({score} * weight) / sum(weight) AS {score}" for score in score_cols
    ]
    return (
        class_scores(cells_df, group_cols)
        .selectExpr("*", contributions_expr)
        .groupBy(*group_cols, "row_name", "code")
        .agg(
            *map(
                F.expr,
                [*mean_exprs, "sum(support) AS support", "sum(n_correct) AS n_correct"],
            )
        )
        .selectExpr(
            *group_cols,
            "row_name",
            "code AS target",
            "if(row_name = 'accuracy', null, precision) AS precision",
            "if(row_name = 'accuracy', null, recall) AS recall",
            "if(row_name = 'accuracy', n_correct / support, f1) AS f1",
            "support",
        )
    )


def summarise_folds(
    fold_scores_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the sorted `folds` and the mean, population standard deviation and per-fold values of `accuracy` and `macro_f1`."""
    stat_exprs = ["int(count(*)) AS folds_scored"]
    list_exprs = ["sort_array(collect_list(fold)) AS folds"]
    for score in ("accuracy", "macro_f1"):
        stat_exprs.append(f"avg({score}) AS cv_{score}_mean")
        stat_exprs.append(
            f"if(stddev_pop({score}) < {SCORE_TOLERANCE}, 0D, stddev_pop({score})) AS cv_{score}_std"
        )
        list_exprs.append(
            f"sort_array(collect_list(struct(fold, {score}))).{score} AS fold_{score}"
        )
    return fold_scores_df.groupBy(*group_cols).agg(
        *map(F.expr, stat_exprs + list_exprs)
    )
