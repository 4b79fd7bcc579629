"""Mergeable quantile sketches stored as DataFrames: DDSketch (Masson, Rim and Lee 2019).

A sketch counts values in buckets of geometrically increasing width. It estimates quantiles to within
1% relative error, has at most a few thousand rows, and merges exactly by summing bucket counts.
Sketches can therefore be rolled up, for example from sources to languages or across days.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Bucket for values below about 2e-9, which are treated as 0.
ZERO_BUCKET = -1000


def build_sketch(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count `n` per group and `bucket`. Values must be non-negative; nulls are ignored."""
    bucket = F.greatest(
        F.ceil(F.ln(value_col) / math.log(BUCKET_GROWTH_FACTOR)), F.lit(ZERO_BUCKET)
    ).alias("bucket")
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial sketches into one sketch per group by summing their bucket counts."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's row count `n` and one quantile column per key of `probabilities`.

    Each estimate is the smallest bucket value whose cumulative fraction reaches the given probability.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("n").over(group_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(group_window)
    bucket_value = F.when(
        F.col("bucket") > ZERO_BUCKET,
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    quantile_cols = (
        F.min(F.when(F.col("covered") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches_df.withColumn("covered", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
