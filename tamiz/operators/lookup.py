"""Joins to lookup tables of unknown size: a broadcast join if the table is small enough, otherwise a salted join."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.session import checkpoint_dataframe, checkpoint_if_expensive

ROW_LIMIT_SETTING = "spark.tamiz.broadcastRows"
DEFAULT_ROW_LIMIT = 250_000
MAX_BROADCAST_BYTES = 128 << 20
MAX_TEXT_BYTES_PER_ROW = 1024
# A key outside the 10,000 most frequent cannot account for more than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(ROW_LIMIT_SETTING, str(DEFAULT_ROW_LIMIT)))


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect `df` as an Arrow table if it is small enough to broadcast, otherwise return None.

    The check itself is bounded: it collects at most one row over the limit, and no oversized strings.
    """
    limit = get_broadcast_row_limit(df.sparkSession)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    is_oversized = f"{' + '.join(f'nvl(octet_length({name}), 0L)' for name in string_cols) or 0} > {MAX_TEXT_BYTES_PER_ROW}"
    select_exprs = (
        f"if({is_oversized}, '', {name}) AS {name}" if name in string_cols else name
        for name in df.columns
    )
    table = (
        df.selectExpr(*select_exprs, f"{is_oversized} AS _wide")
        .limit(limit + 1)
        .toArrow()
    )
    if (
        len(table) > limit
        or pc.any(table["_wide"]).as_py()
        or table.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return table.drop_columns("_wide")


def collect_summary(
    df: DataFrame, description: str, limit: int = DEFAULT_ROW_LIMIT
) -> pa.Table:
    """Collect a DataFrame that must be small, such as one row per class or layer. Raise if it exceeds `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return table


def create_local_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a small, collected table to a single-partition DataFrame, which can be grouped without a shuffle."""
    return spark.createDataFrame(table).coalesce(1)


def broadcast_local(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a collected table to a DataFrame with a broadcast join hint."""
    return F.broadcast(create_local_df(spark, table))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique per join key. Handles large lookup tables and skew in `df`."""
    lookup_df = checkpoint_if_expensive(lookup_df)
    local_table = collect_if_small(lookup_df)
    if local_table is None:
        return salted_join(df, lookup_df, join_keys)
    return df.join(
        broadcast_local(df.sparkSession, local_table), list(join_keys), "left"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Like `lookup_join`, for tables too large to broadcast: use a shuffle join with salted hot keys.

    Each hot key gets salt buckets in proportion to its share of the rows, and its lookup row is
    replicated to each bucket. Only the hashes of the `MAX_HOT_KEYS` most frequent keys are broadcast.
    """
    df = checkpoint_if_expensive(df).withColumn("_key", F.xxhash64(*join_keys))
    hot_keys_df = checkpoint_dataframe(
        df.groupBy("_key")
        .count()
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key",
            f"least(count, ceil(count / sum(count) OVER () * {MAX_HOT_KEYS})) AS _lanes",
        )
    )

    def with_salt_count(keyed_df: DataFrame) -> DataFrame:
        return (
            keyed_df.join(F.broadcast(hot_keys_df), "_key", "left")
            .fillna(1, "_lanes")
            .drop("_key")
        )

    salted_df = with_salt_count(df).withColumn(
        "_lane", F.pmod(F.xxhash64(*df.drop("_key").columns), "_lanes")
    )
    replicated_df = with_salt_count(
        lookup_df.withColumn("_key", F.xxhash64(*join_keys))
    )
    replicated_df = replicated_df.withColumn(
        "_lane", F.expr("explode(sequence(0, _lanes - 1))")
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_lane"], "left"
    ).drop("_lane", "_lanes")


def lookup_array_elements(
    df: DataFrame, array_col: str, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each element of an array column to a lookup table that is too large to broadcast.

    The last join key is matched against the elements, and any others against columns of `df`. Array order
    is preserved. Each element becomes a struct of that last key and the lookup columns, which are null if unmatched.
    """
    *group_cols, element_col = join_keys
    struct_fields = ", ".join(
        name for name in lookup_df.columns if name not in group_cols
    )
    df = checkpoint_dataframe(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded_df = df.select(
        "_row",
        *group_cols,
        F.posexplode_outer(array_col).alias("_position", element_col),
    )
    collect_expr = f"collect_list(struct(_position, struct({struct_fields}) AS found)) FILTER (WHERE _position IS NOT NULL)"
    arrays_df = (
        salted_join(exploded_df, lookup_df, join_keys)
        .groupBy("_row")
        .agg(F.expr(f"sort_array({collect_expr}).found").alias(array_col))
    )
    return df.drop(array_col).join(arrays_df.hint("merge"), "_row").drop("_row")
