"""Upsampling with replacement, shuffling and mini-batches.

Upsampling resamples every class, including the majority class, to the majority class size. Each draw
is a hash-based choice of a rank within its class, so draws are generated in parallel without scanning
the input and are matched to rows in a single join. Ranks already assigned by a split are reused.

Rows need a non-null `target`, and `key_cols` that uniquely identify them within their group. Results
depend only on the seed and the keys, not on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.seeded import random_int64, poisson, uniform
from tamiz.operators.labels import (
    ClassSizes,
    LabelCodes,
    class_sizes,
    count_classes,
    with_class_stats,
    lookup_by_class,
)
from tamiz.operators.lookup import lookup_join, broadcast_local
from tamiz.operators.ranking import random_rank
from tamiz.operators.splits import compute_fold_training_sizes
from tamiz.session import get_shuffle_partitions

# Target number of draws per partition when generating them, and per salted key when joining them.
DRAWS_PER_BLOCK = 1 << 14

# One stratum per fold and class: its row offset within the fold, its row count and its number of draws.
_SAMPLING_STRATUM_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "target": pa.int32(),
        "n_before": pa.int64(),
        "n_rows": pa.int64(),
        "n_draws": pa.int64(),
    }
)


def upsample(
    df: DataFrame, key_cols: Sequence[str], seed: int = 42, shuffled: bool = False
) -> DataFrame:
    """Upsample every class to the majority class size, returning one row per draw; see `upsample_ranked`."""
    return upsample_ranked(
        rank_within_classes(df, key_cols, seed), class_sizes(df), seed, shuffled
    )


def balance_classes(
    df: DataFrame, key_cols: Sequence[str], label_col: str, seed: int = 42
) -> DataFrame:
    """Encode `label_col` as `target`, upsample every class to the majority class size and shuffle.

    Do not apply this to a table that will be split later: duplicates would leak across the splits.
    """
    label_codes = LabelCodes(df, label_col)
    ranked_df = rank_within_classes(label_codes.encode(df), key_cols, seed)
    return upsample_ranked(ranked_df, label_codes.sizes(), seed, shuffled=True).drop(
        "draw_no"
    )


def rank_within_classes(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Add a random 0-based `rank` within each class, used as the join key between draws and rows."""
    return random_rank(df, key_cols, random_int64(seed, "urn", *key_cols), ["target"])


def upsample_ranked(
    ranked_df: DataFrame, sizes: ClassSizes, seed: int, shuffled: bool = False
) -> DataFrame:
    """Upsample the rows whose `rank` within their class is below that class's entry in `sizes`.

    Returns one row per draw, with a 1-based `draw_no` within its class. If `shuffled`, also adds the
    row's `position` in a random permutation of all draws.
    """
    # Rows of very small classes are drawn many times, so salt the join key to avoid skew.
    majority_size = max(sizes.values(), default=0)
    extra_salts = {
        target: extra
        for target, size in sizes.items()
        if (extra := majority_size // size // DRAWS_PER_BLOCK)
    }
    n_salts = F.coalesce(lookup_by_class(extra_salts, "bigint"), F.lit(0)) + 1
    salted_df = ranked_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    draws_df = _generate_draws(ranked_df.sparkSession, {0: sizes}, seed)
    draws_df = draws_df.select(
        "target", "draw_no", "rank", (F.col("draw_no") % n_salts).alias("_lane")
    )
    if shuffled:
        draws_df = shuffle_rows(draws_df, ["target", "draw_no"], seed)
    return draws_df.join(salted_df.hint("merge"), ["rank", "target", "_lane"]).drop(
        "rank", "_lane"
    )


def add_sample_counts(ranked_df: DataFrame, sizes: ClassSizes, seed: int) -> DataFrame:
    """Add `copies`, how often `upsample_ranked` would sample each row (possibly 0), without duplicating rows."""
    draw_counts_df = (
        _generate_draws(ranked_df.sparkSession, {0: sizes}, seed)
        .groupBy("rank", "target")
        .count()
    )
    joined_df = ranked_df.join(draw_counts_df.hint("merge"), ["rank", "target"], "left")
    return joined_df.selectExpr(*ranked_df.columns, "coalesce(count, 0) AS copies")


def add_fold_sample_counts(
    folds_df: DataFrame, sizes: ClassSizes, n_folds: int, seed: int
) -> DataFrame:
    """Add `copies`, an array of each row's sample count in every fold's upsampled training set, in fold order.

    `folds_df` must have the `rank` used to assign its folds, and `sizes` must be its class sizes. Each
    fold samples with the seed plus its fold number, and never samples its own validation rows.
    """
    folds = range(1, n_folds + 1)
    draws_df = _generate_draws(
        folds_df.sparkSession,
        {fold: compute_fold_training_sizes(sizes, n_folds, fold) for fold in folds},
        seed,
    )
    # Convert an index into the fold's training rows to an overall rank by skipping its validation rows.
    overall_rank = F.expr(
        f"n_before + rank + (n_before + rank + {n_folds} - fold) div {n_folds - 1} AS rank"
    )
    fold_counts_sql = ", ".join(f"count_if(fold = {fold})" for fold in folds)
    draw_counts_df = (
        draws_df.select("fold", overall_rank)
        .groupBy("rank")
        .agg(F.expr(f"array({fold_counts_sql}) AS copies"))
    )
    joined_df = folds_df.join(draw_counts_df.hint("merge"), "rank", "left")
    return joined_df.selectExpr(
        *folds_df.columns, f"coalesce(copies, array_repeat(0L, {n_folds})) AS copies"
    )


def add_poisson_sample_counts(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Add Poisson-distributed `copies` that balance each group's classes in expectation, without ranking rows."""
    class_stats_df = with_class_stats(count_classes(df, group_cols), group_cols)
    means_df = class_stats_df.selectExpr(
        *group_cols, "target", "majority_rows / n_rows AS _mean"
    )
    uniform_cols = {
        "_first": uniform(seed, "copies", *key_cols),
        "_second": uniform(seed, "copies again", *key_cols),
    }
    joined_df = lookup_join(df, means_df, [*group_cols, "target"]).withColumns(
        uniform_cols
    )
    return joined_df.select(
        *df.columns, poisson("_mean", *uniform_cols).alias("copies")
    )


def shuffle_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = 42,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive 1-based `position` in a random order, shuffling each group independently."""
    ranked_df = random_rank(
        df,
        key_cols,
        random_int64(seed, "shuffle", *group_cols, *key_cols),
        group_cols,
        name="position",
    )
    return ranked_df.withColumn("position", F.col("position") + 1)


def shuffle_epochs(
    df: DataFrame, key_cols: Sequence[str], epochs: int, seed: int = 42
) -> DataFrame:
    """Return one row per `epoch` and input row, with its `position` in that epoch's random order."""
    return shuffle_rows(
        df.withColumn("epoch", F.expr(f"explode(sequence(1, {epochs}))")),
        key_cols,
        seed,
        ["epoch"],
    )


def batch_number(position: str, batch_size: int | str) -> Column:
    """Return the 1-based mini-batch number for a 1-based position. Both arguments are SQL expressions."""
    return F.expr(f"({position} + {batch_size} - 1) div {batch_size}")


def _generate_draws(
    spark: SparkSession, sizes_by_fold: Mapping[int, ClassSizes], seed: int
) -> DataFrame:
    """Return one row per draw, with its stratum columns, `draw_no` and the sampled `rank` within the class."""
    strata = [
        {
            "fold": fold,
            "target": target,
            "n_before": offset,
            "n_rows": size,
            "n_draws": majority_size,
        }
        for fold, sizes in sizes_by_fold.items()
        if (majority_size := max(sizes.values(), default=0))
        for (target, size), offset in zip(
            sizes.items(), accumulate(sizes.values(), initial=0)
        )
    ]
    strata_table = pa.Table.from_pylist(strata, _SAMPLING_STRATUM_SCHEMA).append_column(
        "urn", pa.array(range(len(strata)), pa.int64())
    )
    n_candidates = len(strata) * max(
        (stratum["n_draws"] for stratum in strata), default=0
    )
    return (
        spark.range(
            0,
            n_candidates,
            numPartitions=min(
                get_shuffle_partitions(spark), 1 + n_candidates // DRAWS_PER_BLOCK
            ),
        )
        .selectExpr(
            f"id % {len(strata)} AS urn", f"id div {len(strata)} + 1 AS draw_no"
        )
        .join(broadcast_local(spark, strata_table), "urn")
        .filter("draw_no <= n_draws")
        .withColumn(
            "rank",
            F.pmod(
                random_int64(F.col("fold") + seed, "draw", "target", "draw_no"),
                "n_rows",
            ),
        )
    )
