"""Approximate token statistics whose memory use and shuffle size do not grow with token cardinality."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.session import checkpoint_dataframe

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def estimate_frequent_tokens(df: DataFrame, capacity: int = 50_000) -> DataFrame:
    """Estimate the counts `n` of frequent `tokens`, undercounting by at most total occurrences / `capacity`.

    Each task keeps a Misra-Gries summary of at most `capacity` tokens. Summing these summaries
    preserves the error bound (Agarwal et al., "Mergeable Summaries", 2012).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            batch_counts = pa.table(
                batch["tokens"].flatten().value_counts().flatten(), ["token", "n"]
            )
            merged = (
                pa.concat_tables([*summary, batch_counts])
                .group_by("token", use_threads=False)
                .aggregate([("n", "sum")])
            )
            decrement = 0
            if len(merged) > capacity:
                merged = merged.sort_by([("n_sum", "descending")])
                merged, decrement = merged[:capacity], merged["n_sum"][capacity]
            summary = [
                pa.table(
                    {
                        "token": merged["token"],
                        "n": pc.subtract(merged["n_sum"], decrement),
                    }
                )
            ]
        for table in summary:
            yield from table.to_batches()

    summaries_df = df.select("tokens").mapInArrow(
        summarise_partition, "token string, n bigint"
    )
    return summaries_df.groupBy("token").agg(F.expr("sum(n) AS n"))


def estimate_distinct_tokens(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's exact `n_tokens` and its `distinct_estimate`, plus the overall `total_distinct_estimate`."""
    sketches_df = checkpoint_dataframe(
        df.selectExpr(*group_cols, "explode_outer(tokens) AS token")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(token) AS n_tokens"),
            F.expr(f"hll_sketch_agg(token, {DISTINCT_SKETCH_BITS}) AS sketch"),
        )
    )
    total_estimate = sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).scalar()
    group_estimate = F.expr("hll_sketch_estimate(sketch) AS distinct_estimate")
    return sketches_df.select(
        *group_cols,
        "n_tokens",
        group_estimate,
        total_estimate.alias("total_distinct_estimate"),
    )
