"""Exact deduplication that keeps large duplicate groups out of the shuffle.

Misra-Gries sketches identify candidate heavy-hitter digests, which are then counted exactly. The row
to keep for each confirmed frequent digest is broadcast, so its duplicates are resolved map-side. The
remaining groups are too small to cause skew and are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.rows import unnest_documents, text_or_empty, nest_documents
from tamiz.session import stage_as_parquet

# Digests are hash-partitioned across this many sketches so that no single task has to merge all partial results.
NUM_SKETCHES = 16
MAX_COUNTERS = 1 << 20


def find_copies(
    docs: DataFrame, counters: int = 16_384, min_copies: int = 100
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Exactly one row is kept per distinct text, even if entire rows are duplicated: one with the largest
    `doc_id`, with null ids ranked last. Null and empty texts are treated as equal. `counters` and
    `min_copies` (see `find_frequent_digests`) affect the query plan but never the result.
    """
    rows = stage_as_parquet(
        docs.select(
            "doc_id", _text_digest(), F.monotonically_increasing_id().alias("row")
        )
    )
    digests = rows.select("text_sha256", F.struct("doc_id", "row").alias("claim"))
    frequent = F.broadcast(find_frequent_digests(digests, counters, min_copies))
    digest_window = Window.partitionBy("text_sha256")
    infrequent = digests.join(frequent, "text_sha256", "anti").withColumns(
        {
            "winner": F.max("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved = digests.join(frequent, "text_sha256").unionByName(infrequent)
    return resolved.selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim.row = winner.row AS kept",
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, counters: int = 16_384, min_copies: int = 100
) -> DataFrame:
    """Return the full rows that `find_copies` keeps. Duplicates of frequent texts are dropped before the shuffle."""
    rows = nest_documents(docs, _text_digest(), F.struct("doc_id").alias("claim"))
    frequent = F.broadcast(
        find_frequent_digests(stage_as_parquet(rows.drop("doc")), counters, min_copies)
    )
    prefiltered = rows.join(frequent, "text_sha256", "left").filter(
        "winner IS NULL OR claim = winner"
    )
    row_number = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(F.desc("claim"))
    )
    return unnest_documents(
        prefiltered.withColumn("place", row_number).filter("place = 1")
    )


def find_frequent_digests(
    digests: DataFrame, counters: int, min_copies: int
) -> DataFrame:
    """Return up to `counters` digests with at least `min_copies` rows, with their exact `group_size` and largest `claim`.

    Spark's `approx_top_k` is a mergeable Misra-Gries sketch (Anderson et al. 2017). It finds every digest
    that accounts for more than about 8 / `counters` of all rows.
    """
    if not NUM_SKETCHES <= counters <= MAX_COUNTERS:
        raise ValueError(
            f"The number of counters must lie between {NUM_SKETCHES} and {MAX_COUNTERS}."
        )
    counters_per_sketch = counters // NUM_SKETCHES
    sketches = digests.groupBy(F.pmod(F.hash("text_sha256"), F.lit(NUM_SKETCHES))).agg(
        F.expr(
            f"approx_top_k(text_sha256, {counters_per_sketch}, {counters_per_sketch})"
        ).alias("found")
    )
    candidates = sketches.select(F.explode("found.item").alias("text_sha256"))
    exact_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.max("claim").alias("winner"), F.count("*").alias("group_size"))
    )
    return stage_as_parquet(exact_counts.filter(F.col("group_size") >= min_copies))


def _text_digest() -> Column:
    return F.sha2(text_or_empty(), 256).alias("text_sha256")
