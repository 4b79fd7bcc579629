"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan 2005).

Each set has a label of eight MinHash digits per tree, and a tree is represented by its sorted labels.
Sets with the same first four digits (the `root`) form a region, i.e. an LSH bucket. Dense regions are
split on the remaining digits (the `branch`) until few sets share a prefix. Candidates are neighbours
in sort order under that prefix, that is, the sets with the longest common prefix.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.minhash import compute_signatures
from tamiz.llm.rows import prepare_join_side

DIGIT_BITS = 16
ROOT_DIGITS = BRANCH_DIGITS = 4
# Each set is compared with this many successors, so regions of up to NUM_NEIGHBOURS + 1 sets are searched exhaustively.
NUM_NEIGHBOURS = 4
# Sets with identical labels are salted into partitions of about this size, so that no single task sorts them all.
LANE_SIZE = 256


def required_num_trees(similarity: float, miss_rate: float) -> int:
    """Return the number of trees needed to miss a pair of this similarity with probability at most `miss_rate`."""
    return math.ceil(
        math.log(miss_rate) / math.log(max(1 - similarity**ROOT_DIGITS, miss_rate))
    )


def compute_tree_labels(
    shingles: np.ndarray, set_sizes: np.ndarray, num_trees: int
) -> np.ndarray:
    """Return one row per set with its root and branch in each tree, as longs with the first digits in the high bits."""
    return compute_signatures(
        shingles, set_sizes, num_trees * (ROOT_DIGITS + BRANCH_DIGITS)
    ).view(np.int64)


def assign_regions(nodes_df: DataFrame, num_trees: int) -> DataFrame:
    """Return one row per node and tree, excluding singleton regions and flagging dense ones as `crowded`.

    `nodes_df` must have the columns `node`, `n_shingles` and `labels`.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree")
    leaves_df = nodes_df.select("node", "n_shingles", "labels", tree).selectExpr(
        "labels[2 * tree] AS root",
        "tree",
        "labels[2 * tree + 1] AS branch",
        "node",
        "n_shingles",
    )
    shared_regions_df = prepare_join_side(
        leaves_df.groupBy("root", "tree").count().filter("count > 1")
    )
    return leaves_df.join(shared_regions_df, ["root", "tree"]).select(
        *leaves_df.columns, F.expr(f"count > {NUM_NEIGHBOURS + 1} AS crowded")
    )


def find_candidate_pairs(members_df: DataFrame, percent: int) -> DataFrame:
    """Return distinct neighbour pairs `a` < `b` whose set sizes allow a similarity of `percent`.

    Sparse regions yield all their pairs. In dense regions, each node keeps the `NUM_NEIGHBOURS` neighbours
    with the longest common prefixes across trees, which connects most of the region at linear cost.
    """
    subtree_cols = ["root", "tree", "depth", "prefix"]
    depths_df = members_df.withColumn(
        "depth", F.expr(f"explode(sequence(0, if(crowded, {BRANCH_DIGITS}, 0)))")
    )
    prefix_expr = f"if(depth = 0, 0, shiftrightunsigned(branch, {DIGIT_BITS} * ({BRANCH_DIGITS} - depth)))"
    prefixes_df = depths_df.withColumn("prefix", F.expr(prefix_expr))
    shared_prefixes_df = prefixes_df.join(
        prepare_join_side(
            prefixes_df.groupBy(*subtree_cols).count().filter("count > 1")
        ),
        subtree_cols,
    )
    # Prefer the shallowest subtree that is small enough, falling back to the deepest with more than one node.
    subtree_priority = F.expr(
        f"if(count <= {NUM_NEIGHBOURS + 1}, depth, {2 * BRANCH_DIGITS + 1} - depth)"
    )
    subtree_rank = F.row_number().over(
        Window.partitionBy("node", "tree").orderBy(subtree_priority)
    )
    assigned_df = shared_prefixes_df.withColumn("choice", subtree_rank).filter(
        "choice = 1"
    )

    salt = F.pmod(F.xxhash64("node", "tree"), F.ceil(F.col("count") / LANE_SIZE))
    neighbour_window = Window.partitionBy(*subtree_cols, salt).orderBy(
        "branch", F.xxhash64("node", "tree")
    )
    successors = (
        F.lead(F.struct("node", "n_shingles"), i + 1).over(neighbour_window)
        for i in range(NUM_NEIGHBOURS)
    )
    pairs_df = (
        assigned_df.withColumn("others", F.array_compact(F.array(*successors)))
        .withColumn("other", F.explode("others"))
        .filter(
            f"100 * least(n_shingles, other.n_shingles) >= {percent:d} * greatest(n_shingles, other.n_shingles)"
        )
        .groupBy("node", F.col("other.node").alias("other"), "crowded")
        .agg(F.sum(F.col("depth") + ROOT_DIGITS).alias("digits"))
    )
    pair_rank = F.row_number().over(
        Window.partitionBy("node", "crowded").orderBy(F.desc("digits"), "other")
    )
    candidates_df = pairs_df.withColumn("rank", pair_rank).filter(
        f"NOT crowded OR rank <= {NUM_NEIGHBOURS}"
    )
    return candidates_df.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()
