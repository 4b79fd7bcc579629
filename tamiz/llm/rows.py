"""Column expressions and join helpers that tolerate null or duplicate document ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.lookup import get_broadcast_row_limit
from tamiz.session import estimate_size_bytes, spread, stage_as_parquet

NULL_ID_SENTINEL = (1 << 63) - 1
# Names of the columns returned by `row_key`.
ROW_KEY_COLUMNS = ["id", "content"]
# Spark's minimum file split size. A table with less data than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key(*content_columns: str) -> list[Column]:
    """Build a key of two non-null longs from `doc_id` and `content_columns`. Null ids sort last."""
    values = F.struct(
        *(F.struct(F.isnull(name), name) for name in ("doc_id", *content_columns))
    )
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(values).alias("content"),
    ]


def group_key(*columns: str) -> Column:
    """Serialize `columns` into a single null-safe string join key."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if it is too small to have one split per core; otherwise return it unchanged."""
    is_small = (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * MIN_SPLIT_BYTES
    )
    return spread(df) if is_small else df


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, the full text and `extra_columns`, repartitioning small inputs for expensive text processing."""
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)
    )


def nest_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a `doc` struct alongside `columns`, avoiding collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unnest_documents(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `doc` struct from `nest_documents` and add `result_columns`, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if their count is within the broadcast limit.

    Otherwise both sides of the join are shuffled, which Spark requires to split skewed keys on the other side.
    """
    staged_df = stage_as_parquet(df)
    return (
        F.broadcast(staged_df)
        if staged_df.count() <= get_broadcast_row_limit(df.sparkSession)
        else staged_df
    )


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add `position`, the zero-based row index within a Parquet table whose files are ordered by part number.

    Spark reads the splits of a sorted table in any order and recomputes them when executors are added or removed.
    Row indexes within files depend on neither. Input without Parquet file metadata is staged as Parquet first.
    """
    try:
        indexed_df = _with_file_row_index(docs)
    except AnalysisException:
        indexed_df = _with_file_row_index(stage_as_parquet(docs))
    file_counts = indexed_df.groupBy("file").agg((F.max("seat") + 1).alias("n"))
    # Spark zero-pads part numbers to only five digits, so longer file names must sort later.
    file_offset = F.sum("n").over(Window.orderBy(F.length("file"), "file")) - F.col("n")
    offsets_df = prepare_join_side(
        file_counts.select(
            F.xxhash64("file").alias("file_hash"), file_offset.alias("shift")
        )
    )
    joined_df = indexed_df.withColumn("file_hash", F.xxhash64("file")).join(
        offsets_df, "file_hash", "left"
    )
    return unnest_documents(
        joined_df.withColumn("position", F.col("seat") + F.col("shift")), "position"
    )


def _with_file_row_index(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return nest_documents(
        docs, metadata["file_path"].alias("file"), metadata["row_index"].alias("seat")
    )
