"""Exact ranking within groups of any size.

A plain window function sorts a whole group in one task. Here the sort order is split into buckets:
a small table of bucket sizes gives each bucket's offset, and rows are numbered only within their bucket.
The ranks do not depend on the bucketing. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.windows import over
from tamiz.operators.lookup import lookup_join
from tamiz.session import checkpoint_dataframe, get_shuffle_partitions

BUCKETS_PER_TASK = 8
MAX_SALT_BUCKETS = 256
# Config key for the largest window row-number limit that Spark pushes down before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

RowWiseTransform = Callable[[DataFrame], DataFrame]


def random_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    random_key: Column,
    group_cols: Sequence[str] = (),
    strata_cols: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a zero-based rank within each group as column `name`, ordered by stratum and then by `random_key`.

    `random_key` is uniformly distributed, so its leading bits give evenly sized buckets. `key_cols` uniquely
    identify a row. The input is read twice, once with its other columns pruned, so it must be deterministic.
    """
    bucket_bits = (
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    bucketed_df = df.withColumns(
        {"_lot": random_key, "_bucket": F.shiftright(random_key, 64 - bucket_bits)}
    )
    # Put the bucket first: Spark sorts fastest on the leading column, and the bucket varies even within one huge group.
    partition_cols = ["_bucket", *group_cols, *strata_cols]
    offset_expr = (
        f"sum(count) {over(group_cols, [*strata_cols, '_bucket'])} - count AS _start"
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .count()
        .selectExpr(*partition_cols, offset_expr)
    )
    rank = F.expr(
        f"_start + row_number() {over(partition_cols, ['_lot', *key_cols])} - 1 AS {name}"
    )
    return bucketed_df.join(offsets_df, partition_cols, "left").select(
        *df.columns, rank
    )


def sorted_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    convert: RowWiseTransform | None = None,
) -> DataFrame:
    """Add a zero-based `rank` within each group, sorted by `order_by`, which must have no ties.

    The buckets are the range partitions of one distributed sort. The result is checkpointed because
    Spark would sample different partition boundaries on recomputation. `convert` is applied before
    the checkpoint, so rows are stored only in the form in which they are needed.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    position_exprs = (
        "spark_partition_id() AS _bucket",
        "monotonically_increasing_id() AS _seat",
    )
    indexed_df = partitioned_df.sortWithinPartitions(*group_cols, *order_by).selectExpr(
        "*", *position_exprs
    )
    indexed_df = checkpoint_dataframe(convert(indexed_df) if convert else indexed_df)
    bucket_keys = [*group_cols, "_bucket"]
    bucket_sizes_df = indexed_df.groupBy(*bucket_keys).agg(
        F.expr("count(*) AS n"), F.expr("min(_seat) AS first_seat")
    )
    offsets_df = bucket_sizes_df.selectExpr(
        *bucket_keys,
        f"sum(n) {over(group_cols, ['_bucket'])} - n - first_seat AS _shift",
    )
    output_cols = indexed_df.drop("_bucket", "_seat").columns
    return lookup_join(indexed_df, offsets_df, bucket_keys).select(
        *output_cols, F.expr("_seat + _shift AS rank")
    )


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[str | Column],
    limit: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first `limit` rows with a one-based `place`. `order_by` must have no ties.

    Each task emits only its local top rows, so a large group is never shuffled in full to one task.
    If the limit is too high for Spark to push down, the top rows are first selected per salt bucket.
    """

    def take_top_n(
        candidates_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    spark = df.sparkSession
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    elif limit > int(spark.conf.get(GROUP_LIMIT_SETTING)):
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(min(MAX_SALT_BUCKETS, get_shuffle_partitions(spark))),
        )
        df = take_top_n(df, salt, *group_cols)
    return take_top_n(df, *group_cols)
