"""Near-duplicate detection: MinHash candidates from an LSH forest, verified against the full shingle sets.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
Neighbours in the forest are compared, and the verified edges are grouped into connected components.
Dense regions, where neighbours do not cover all pairs, then get an exact search. Shingle sets are
recomputed and stored only for documents that share a region with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import matrix_to_lists, to_lists
from tamiz.llm.components import connected_components, relabel_nodes
from tamiz.llm.crowds import find_dense_region_edges
from tamiz.llm.lsh_forest import (
    find_candidate_pairs,
    assign_regions,
    compute_tree_labels,
    required_num_trees,
)
from tamiz.llm.minhash import SHINGLE_WORDS, compute_set_digests, compute_shingle_sets
from tamiz.llm.rows import (
    ROW_KEY_COLUMNS,
    prepare_join_side,
    row_key,
    select_texts,
    unnest_documents,
    nest_documents,
)
from tamiz.llm.texts import slice_batches
from tamiz.session import stage_as_parquet

DIGEST_COLUMNS = ["digest_high", "digest_low"]
FINGERPRINT_SCHEMA = (
    "doc_id long, id long, content long, row long, n_shingles long, digest_high long, digest_low long, "
    "labels array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true if it
    equals the row's `doc_id`. Two documents match if their `width`-word shingle sets have a Jaccard
    similarity of at least `percent`. There are no false positives. A pair exactly at the threshold is
    missed with probability `miss_rate`.

    Texts with no words, including null ones, match nothing. Matching depends only on the text, not
    the id, and duplicate rows get identical results. Null ids sort last.
    """
    clustered_df = _cluster_documents(docs, percent, width, miss_rate)
    return clustered_df.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_copies(
    docs: DataFrame,
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` per `find_near_duplicates` component, and drop exact duplicate rows."""
    clustered_df = _cluster_documents(docs, percent, width, miss_rate)
    key_counts_df = clustered_df.groupBy(
        *ROW_KEY_COLUMNS, F.expr("id = first.id AND content = first.content AS stays")
    ).count()
    duplicate_keys_df = prepare_join_side(
        key_counts_df.filter("NOT stays OR count > 1")
    )
    keyed_df = nest_documents(docs, *row_key("text"))
    deduplicated_df = keyed_df.join(
        duplicate_keys_df.filter("stays"), ROW_KEY_COLUMNS, "semi"
    ).dropDuplicates(ROW_KEY_COLUMNS)
    return unnest_documents(
        keyed_df.join(duplicate_keys_df, ROW_KEY_COLUMNS, "anti").unionByName(
            deduplicated_df
        )
    )


def _cluster_documents(
    docs: DataFrame, percent: int, width: int, miss_rate: float
) -> DataFrame:
    """Return each row's fingerprint, with the row key and `doc_id` of its component's representative in `first`."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    num_trees = required_num_trees(percent / 100, miss_rate)
    fingerprints_df = stage_as_parquet(
        _compute_fingerprints(docs, width, num_trees)
    ).withColumn("own", F.struct(*ROW_KEY_COLUMNS, "doc_id"))
    digest_groups = fingerprints_df.filter("n_shingles > 0").groupBy(*DIGEST_COLUMNS)
    nodes_df = stage_as_parquet(
        digest_groups.agg(F.min("row").alias("node"), F.min("own").alias("first"))
    )
    labelled_nodes_df = fingerprints_df.withColumnRenamed("row", "node").join(
        nodes_df, "node", "semi"
    )
    members_df = stage_as_parquet(assign_regions(labelled_nodes_df, num_trees))
    shingle_sets_df = stage_as_parquet(
        _build_shingle_sets(docs, nodes_df.join(members_df, "node", "semi"), width)
    )

    initial_components_df = connected_components(
        _verify_pairs(
            find_candidate_pairs(members_df, percent), shingle_sets_df, percent
        )
    )
    dense_members_df = relabel_nodes(
        members_df.filter("crowded").withColumn("component", F.col("node")),
        "component",
        initial_components_df,
    )
    merged_components_df = connected_components(
        find_dense_region_edges(dense_members_df, shingle_sets_df, percent)
    )

    nodes_df = relabel_nodes(
        nodes_df.withColumn("component", F.col("node")),
        "component",
        initial_components_df,
    )
    nodes_df = relabel_nodes(nodes_df, "component", merged_components_df)
    representatives_df = stage_as_parquet(
        nodes_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    digest_lookup_df = nodes_df.drop("first").join(representatives_df, "component")
    return fingerprints_df.join(digest_lookup_df, DIGEST_COLUMNS, "left").withColumn(
        "first", F.coalesce("first", "own")
    )


def _compute_fingerprints(docs: DataFrame, width: int, num_trees: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, set_sizes = compute_shingle_sets(batch["text"], width)
            keys = batch.drop_columns("text")
            labels = matrix_to_lists(
                compute_tree_labels(shingles, set_sizes, num_trees)
            )
            columns = [
                *keys.columns,
                set_sizes,
                *compute_set_digests(shingles, set_sizes),
                labels,
            ]
            yield pa.record_batch(
                columns,
                names=[*keys.column_names, "n_shingles", *DIGEST_COLUMNS, "labels"],
            )

    texts_df = select_texts(docs, *row_key("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return texts_df.mapInArrow(fingerprint_batches, FINGERPRINT_SCHEMA)


def _build_shingle_sets(docs: DataFrame, nodes_df: DataFrame, width: int) -> DataFrame:
    """Compute each node's `shingles` from the text of its representative row."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, set_sizes = compute_shingle_sets(batch["text"], width)
            shingle_sets = to_lists(shingles.view(np.int64), set_sizes)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": set_sizes,
                    "shingles": shingle_sets,
                }
            )

    texts_df = select_texts(docs, *row_key("text")).join(
        prepare_join_side(nodes_df.select("first.id", "first.content", "node")),
        ROW_KEY_COLUMNS,
    )
    return texts_df.mapInArrow(
        shingle_batches, "node long, n_shingles long, shingles array<long>"
    ).dropDuplicates(["node"])


def _verify_pairs(
    pairs_df: DataFrame, shingle_sets_df: DataFrame, percent: int
) -> DataFrame:
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            shingle_sets_df.selectExpr(f"node AS {side}", f"shingles AS set_{side}"),
            side,
        )
    # Equivalent to 100 * intersection >= percent * union, rearranged to compute the intersection only once.
    jaccard_condition = f"{100 + percent}L * size(array_intersect(set_a, set_b)) >= {percent}L * (size(set_a) + size(set_b))"
    return pairs_df.filter(jaccard_condition).select("a", "b")
