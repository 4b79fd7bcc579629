"""Stratified hold-out splits and cross-validation folds with exact sizes.

Rows need a non-null `target`, and `key_cols` that uniquely identify them. Results depend only on
the seed and the keys, not on input order or partitioning.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.seeded import random_int64
from tamiz.functions.windows import over
from tamiz.operators.labels import (
    ClassSizes,
    class_sizes,
    count_classes,
    with_class_stats,
    class_sizes_to_df,
)
from tamiz.operators.lookup import lookup_join, collect_summary, create_local_df
from tamiz.operators.ranking import RowWiseTransform, random_rank, sorted_rank


def plan_holdout(
    counts_df: DataFrame, test_size: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Allocate each group's training rows to the classes from `count_classes` by the largest remainder method.

    The test split gets a `test_size` fraction of the rows, rounded up. Adds `n_train`, `n_test` and
    `splittable`, which is false if a class has a single row or a split would have fewer rows than classes.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_size}.")
    train_fraction = 1 - Fraction(str(test_size))
    # Use decimals because the product of two row counts can overflow 64 bits.
    train_size_expr = f"cast(total_rows AS decimal(19)) * {train_fraction.numerator} div {train_fraction.denominator}"
    quota_numerator_expr = "cast(places AS decimal(19)) * n_rows"
    unallocated_expr = f"places - sum(sure) {over(group_cols)}"
    return (
        with_class_stats(counts_df, group_cols)
        .selectExpr("*", f"{train_size_expr} AS places")
        .selectExpr(
            "*",
            f"{quota_numerator_expr} div total_rows AS sure",
            f"{quota_numerator_expr} % total_rows AS remainder",
        )
        .selectExpr(
            *counts_df.columns,
            f"min(n_rows) {over(group_cols)} > 1 AND least(places, total_rows - places) >= num_classes AS splittable",
            f"sure + int(row_number() {over(group_cols, ['remainder DESC', 'target'])} <= {unallocated_expr}) AS n_train",
        )
        .selectExpr("*", "n_rows - n_train AS n_test")
    )


def compute_holdout_sizes(
    counts_df: DataFrame, test_size: float
) -> dict[str, ClassSizes]:
    """Return the 'train' and 'test' class sizes from `plan_holdout`. Raises ValueError if no valid split exists."""
    plan = (
        collect_summary(plan_holdout(counts_df, test_size), "classes")
        .sort_by("target")
        .to_pydict()
    )
    if not all(plan["splittable"]):
        raise ValueError(
            f"Cannot split with class sizes {dict(zip(plan['target'], plan['n_rows']))}: every class needs "
            "at least 2 rows, and each side at least as many rows as there are classes."
        )
    return {
        split: {
            target: size
            for target, size in zip(plan["target"], plan[f"n_{split}"])
            if size
        }
        for split in ("train", "test")
    }


def assign_holdout_splits(
    df: DataFrame, key_cols: Sequence[str], train_sizes: ClassSizes, seed: int
) -> DataFrame:
    """Add a random `rank` within each class, and `side`: 'train' for its first `train_sizes` rows, else 'test'."""
    train_sizes_df = F.broadcast(
        class_sizes_to_df(df.sparkSession, train_sizes).withColumnRenamed(
            "n_rows", "_places"
        )
    )
    ranked_df = random_rank(
        df, key_cols, random_int64(seed, "holdout", *key_cols), ["target"]
    )
    split_expr = "if(rank < _places, 'train', 'test') AS side"
    return ranked_df.join(train_sizes_df, "target", "left").selectExpr(
        *ranked_df.columns, split_expr
    )


def holdout_split(
    df: DataFrame, key_cols: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `side` ('train' or 'test') using a stratified random split with the sizes from `plan_holdout`."""
    split_sizes = compute_holdout_sizes(count_classes(df), test_size)
    return assign_holdout_splits(df, key_cols, split_sizes["train"], seed).drop("rank")


def validate_fold_sizes(sizes: ClassSizes, n_folds: int) -> None:
    """Raise ValueError if every class has fewer than `n_folds` rows, and warn if only some do."""
    small_classes = [target for target, size in sizes.items() if size < n_folds]
    if small_classes and len(small_classes) == len(sizes):
        raise ValueError(
            f"Cannot make {n_folds} folds: every class has fewer rows than that ({sizes})."
        )
    if small_classes:
        warnings.warn(
            f"Classes {small_classes} have fewer than {n_folds} rows and are missing from some folds.",
            stacklevel=3,
        )


def assign_ranked_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    n_folds: int,
    seed: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `rank`, ordered by class and randomly within each class, and a 1-based `fold` assigned round-robin."""
    return _assign_folds_round_robin(
        random_rank(
            df, key_cols, random_int64(seed, "folds", *key_cols), group_cols, ["target"]
        ),
        n_folds,
    )


def assign_ordered_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    n_folds: int,
    convert: RowWiseTransform | None = None,
) -> DataFrame:
    """Like `assign_ranked_folds`, but rank each class's rows by key instead of randomly; see `sorted_rank`."""
    return _assign_folds_round_robin(
        sorted_rank(df, ["target", *key_cols], convert=convert), n_folds
    )


def assign_random_folds(
    df: DataFrame, key_cols: Sequence[str], n_folds: int, seed: int = 42
) -> DataFrame:
    """Add a random 1-based `fold`. Fold sizes differ by at most 1, overall and within each class."""
    validate_fold_sizes(class_sizes(df), n_folds)
    return assign_ranked_folds(df, key_cols, n_folds, seed).drop("rank")


def assign_folds_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
    n_folds: int,
    seed: int = 42,
) -> DataFrame:
    """Like `assign_random_folds`, but per group and with a `status` column instead of errors and warnings.

    The status is 'too_small' (with a null fold) if all of the group's classes have fewer than
    `n_folds` rows, 'thin' if only some do, and 'ok' otherwise.
    """
    status = (
        F.when(F.max("n_rows") < n_folds, "too_small")
        .when(F.min("n_rows") < n_folds, "thin")
        .otherwise("ok")
    )
    status_df = (
        count_classes(df, group_cols).groupBy(*group_cols).agg(status.alias("status"))
    )
    folds_df = lookup_join(
        assign_ranked_folds(df, key_cols, n_folds, seed, group_cols),
        status_df,
        group_cols,
    )
    return folds_df.selectExpr(
        *df.columns, "status", "if(status = 'too_small', null, fold) AS fold"
    )


def compute_fold_training_sizes(
    sizes: ClassSizes, n_folds: int, fold: int
) -> ClassSizes:
    """Return the class sizes of a fold's training set, derived from `sizes` since assignment is round-robin."""
    ranks = range(sum(sizes.values()))
    train_sizes = {}
    for target, size in sorted(sizes.items()):
        class_ranks, ranks = ranks[:size], ranks[size:]
        if n_train := size - len(
            class_ranks[(fold - 1 - class_ranks.start) % n_folds :: n_folds]
        ):
            train_sizes[target] = n_train
    return train_sizes


def replicate_across_folds(df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate every row for each of `folds`, with `validation` true for the row's assigned fold."""
    replicated_df = df.withColumnRenamed("fold", "_own").withColumn(
        "fold", F.explode(F.lit(list(folds)))
    )
    return replicated_df.selectExpr(*df.columns, "fold = _own AS validation")


def count_training_classes(
    spark: SparkSession, sizes: ClassSizes, n_folds: int
) -> DataFrame:
    """Return `compute_fold_training_sizes` for all folds, as rows of `fold`, `target` and `n_rows`."""
    counts = [
        {"fold": fold, "target": target, "n_rows": size}
        for fold in range(1, n_folds + 1)
        for target, size in compute_fold_training_sizes(sizes, n_folds, fold).items()
    ]
    schema = pa.schema({"fold": pa.int32(), "target": pa.int32(), "n_rows": pa.int64()})
    return create_local_df(spark, pa.Table.from_pylist(counts, schema))


def _validate_fold_count(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}.")


def _assign_folds_round_robin(ranked_df: DataFrame, n_folds: int) -> DataFrame:
    _validate_fold_count(n_folds)
    return ranked_df.withColumn("fold", F.expr(f"int(rank % {n_folds}) + 1"))
