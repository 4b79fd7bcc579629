"""Decision threshold tuning for binary classification.

The sweep only needs to know how many thresholds each row's probability reaches. Rows are aggregated
by that number once, and cumulative sums give the confusion matrix at every threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.windows import over
from tamiz.operators.metrics import SCORE_TOLERANCE, overall_scores

# The threshold grid 0.300, 0.305, ..., 0.700 in ticks of 1/200. Step 40 is the default, 0.5.
TICKS = 200
FIRST_TICK = 60
N_STEPS = 81
DEFAULT_STEP = 40


def count_thresholds_reached(p1: str = "p1", slack: float = 0.0) -> Column:
    """Count the thresholds that the probability meets or exceeds, after lowering each by `slack`."""
    nearest_tick = f"rint({p1} * {TICKS})"
    count_expr = f"int({nearest_tick}) - {FIRST_TICK} + int({p1} >= {nearest_tick} / {TICKS} - {slack}D)"
    return F.expr(f"greatest(0, least({N_STEPS}, {count_expr})) AS cleared")


def count_threshold_levels(
    scored_df: DataFrame, group_cols: Sequence[str], slack: float = 0.0
) -> DataFrame:
    """Return the row count `n` per group, `target` and number of thresholds `cleared` by `p1`."""
    levels_df = scored_df.select(
        *group_cols, "target", count_thresholds_reached("p1", slack)
    )
    return levels_df.groupBy(*group_cols, "target", "cleared").agg(
        F.expr("count(*) AS n")
    )


def sweep_thresholds(levels_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `overall_scores` for each group at every `step` and its corresponding `threshold`."""
    class_keys = [*group_cols, "target"]
    confusion_df = (
        levels_df.repartition(*group_cols)
        .groupBy(*class_keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(cleared, n))) AS levels"),
            F.expr("sum(n) AS support"),
        )
        .selectExpr("*", f"explode(sequence(0, {N_STEPS - 1})) AS step")
        .selectExpr(
            *class_keys,
            "step",
            "support",
            f"sum(nvl(levels[step], 0)) {over(class_keys, ['step'])} AS below",
        )
        .selectExpr(
            *class_keys,
            "step",
            "posexplode(array(below, support - below)) AS (prediction, n)",
        )
        .filter("n > 0")
    )
    return overall_scores(confusion_df, [*group_cols, "step"]).selectExpr(
        "*", f"(step + {FIRST_TICK}) / {TICKS} AS threshold"
    )


def mark_best(
    scores_df: DataFrame, group_cols: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `is_best`, true for the one row per group with the highest `macro_f1`, then the lowest `tie_breakers`."""
    flagged_df = scores_df.selectExpr(
        "*", f"macro_f1 >= max(macro_f1) {over(group_cols)} - {SCORE_TOLERANCE} AS _top"
    )
    return flagged_df.selectExpr(
        *scores_df.columns,
        f"row_number() {over(group_cols, ['_top DESC', *tie_breakers])} = 1 AS is_best",
    )


def select_best_thresholds(
    levels_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's sweep result at the lowest threshold that maximizes macro-F1.

    `default_accuracy` and `default_macro_f1` are the scores at the default threshold of 0.5.
    """
    default_metric_exprs = (
        f"max(if(step = {DEFAULT_STEP}, {metric}, null)) {over(group_cols)} AS default_{metric}"
        for metric in ("accuracy", "macro_f1")
    )
    sweep_df = sweep_thresholds(levels_df, group_cols).selectExpr(
        "*", *default_metric_exprs
    )
    return mark_best(sweep_df, group_cols, ["step"]).filter("is_best").drop("is_best")
