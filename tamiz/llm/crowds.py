"""Exact similarity join for the edges that the neighbour search misses in dense regions of the LSH forest.

A dense region is skipped if its sets are already in one component. The remaining regions are merged
into dense groups (`crowd`) where they overlap, so that a pair is not compared again for every tree.

A set's outlier score (`oddness`) is the ratio of its unique to its shared shingles within the group.
The scores of two sets with Jaccard similarity t sum to at most 1/t - 1. In linear time, this bound
prunes documents that only share boilerplate. It also means that every matching pair has a member in the
`core`, the sets that score at most half the bound. The core is then compared with all candidates in
tiles of bounded size, skipping pairs within the group's largest component. A tile returns only the
edges that merge components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths
from tamiz.llm.components import (
    connected_components,
    find_local_components,
    relabel_nodes,
)
from tamiz.llm.rows import prepare_join_side
from tamiz.llm.texts import list_parent_indices
from tamiz.session import stage_as_parquet

# Approximate size limits for one side of a tile, in sets and in shingles. The first one reached applies.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
# Number of distinct shingles per matrix multiplication when computing intersection sizes.
MATRIX_COLUMNS = 4096
# Floating-point tolerance, so that a set exactly on the bound is not pruned.
ROUNDING_MARGIN = 1e-9


def find_dense_region_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_percent: int,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return enough edges (`a`, `b`) between components to connect all similar sets within each region.

    Two sets are similar if their Jaccard similarity is at least `threshold_percent`. `members` has the `node`
    and `component` of each set in each dense region (`root`, `tree`), and `shingle_sets` has their `shingles`.
    """
    max_score = 100 / threshold_percent - 1 + ROUNDING_MARGIN
    candidates = stage_as_parquet(
        _with_outlier_score(_find_dense_groups(members), shingle_sets).where(
            F.col("oddness") <= max_score
        )
    )
    component_sizes = candidates.groupBy("crowd", "component").count()
    group_stats = component_sizes.groupBy("crowd").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("n")
    )
    candidate_sides = candidates.join(
        prepare_join_side(group_stats.where("n > 1")), "crowd"
    ).select(
        "crowd",
        "node",
        "component",
        F.expr("component = largest.component").alias("settled"),
        F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_sets)).alias(
            "load"
        ),
        F.explode(
            F.when(F.col("oddness") <= max_score / 2, F.lit([True, False])).otherwise(
                F.lit([False])
            )
        ).alias("core"),
    )
    tiles = _assign_tiles(stage_as_parquet(candidate_sides), shingle_sets).groupBy(
        "crowd", "core_block", "block"
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_percent), "a long, b long"
    )


def _find_dense_groups(members: DataFrame) -> DataFrame:
    """Return `node`, `component` and group id (`crowd`) for the sets in regions that span multiple components."""
    regions = members.groupBy("root", "tree").agg(
        F.min("component").alias("a"), F.max("component").alias("last")
    )
    unresolved = members.join(
        prepare_join_side(regions.where("a < last")), ["root", "tree"]
    )
    region_edges = stage_as_parquet(
        unresolved.select("node", "component", "a").distinct()
    )
    groups = connected_components(region_edges.selectExpr("a", "component AS b"))
    return relabel_nodes(
        region_edges.selectExpr("node", "component", "component AS crowd").distinct(),
        "crowd",
        groups,
    )


def _with_outlier_score(group_members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    member_sets = shingle_sets.join(prepare_join_side(group_members), "node")
    by_shingle = member_sets.select(
        "crowd", "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle", "crowd")
    unique_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .count()
    )
    outlier_score = F.try_divide(
        F.zeroifnull("count"), F.col("n_shingles") - F.zeroifnull("count")
    )
    return (
        member_sets.drop("shingles")
        .join(unique_counts, "node", "left")
        .withColumn("oddness", outlier_score)
        .drop("count")
    )


def _assign_tiles(candidate_sides: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Replicate each set once per block on the opposite side that it must be compared with.

    Blocks of the largest component have negative ids.
    """

    def count_blocks(is_core: bool) -> Column:
        load_exprs = (
            f"sum(load) FILTER (WHERE core = {is_core} AND settled = {in_largest})"
            for in_largest in (True, False)
        )
        return F.struct(
            *(
                F.expr(f"nvl(ceil({load}), 0) AS {name}")
                for load, name in zip(load_exprs, ("settled", "open"))
            )
        )

    block_counts = candidate_sides.groupBy("crowd").agg(
        count_blocks(True).alias("of_core"), count_blocks(False).alias("of_all")
    )
    with_block_counts = candidate_sides.join(
        prepare_join_side(block_counts), "crowd"
    ).selectExpr(
        "*", "if(core, of_core, of_all) AS own", "if(core, of_all, of_core) AS other"
    )
    assignments = with_block_counts.selectExpr(
        "crowd",
        "node",
        "component",
        "core",
        "if(settled, -1 - pmod(xxhash64(node), own.settled), pmod(xxhash64(node), own.open)) AS own_block",
        "if(settled, 0, -other.settled) AS first",
        "other.open - 1 AS last",
    )
    assigned_sets = shingle_sets.join(
        prepare_join_side(assignments.where("first <= last")), "node"
    )
    return assigned_sets.withColumn(
        "met", F.expr("explode(sequence(first, last))")
    ).selectExpr(
        "crowd",
        "if(core, own_block, met) AS core_block",
        "if(core, met, own_block) AS block",
        "core",
        "component",
        "shingles",
    )


def _find_tile_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    core = tile.filter(tile["core"])
    candidates = tile.filter(pc.invert(tile["core"]))
    left = core["shingles"].combine_chunks()
    right = candidates["shingles"].combine_chunks()
    overlap = _intersection_sizes(left, right)
    rows, columns = np.nonzero(
        100 * overlap
        >= threshold_percent
        * (list_lengths(left)[:, None] + list_lengths(right) - overlap)
    )
    nodes, roots = find_local_components(
        core["component"].to_numpy()[rows], candidates["component"].to_numpy()[columns]
    )
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `left` and `right`."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    shared_values = pd.Index(np.intersect1d(*values))
    coordinates = [
        (list_parent_indices(list_lengths(side)), shared_values.get_indexer(flat))
        for side, flat in zip((left, right), values)
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_values), MATRIX_COLUMNS):
        width = min(MATRIX_COLUMNS, len(shared_values) - start)
        matrices = [np.zeros((height, width), np.float32) for height in overlap.shape]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap
