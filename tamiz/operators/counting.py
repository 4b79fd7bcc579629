"""Aggregation of partial counts, which can be merged in any order and grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    sums = (F.sum(name).alias(name) for name in counts_df.columns if name not in keys)
    return counts_df.groupBy(*keys).agg(*sums)
