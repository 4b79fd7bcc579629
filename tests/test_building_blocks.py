"""Tests for ranking, lookup joins, label encoding, stored tables and session helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.seeded import random_int64
from tamiz.operators.counting import sum_counts
from tamiz.operators.labels import (
    LabelCodes,
    with_class_weights,
    row_weight,
    class_sizes_to_df,
)
from tamiz.operators.lookup import lookup_join, collect_if_small, collect_summary
from tamiz.operators.ranking import random_rank, sorted_rank, top_n_per_group
from tamiz.session import clone_session, get_shared_dir
from tamiz.sources.stored_table import StoredTable
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with half of its rows in one group."""
    return spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 97) AS g", "string(hash(id) % 50) AS word"
    )


def largest_partition_share(df, column):
    partition_sizes = [
        row.n
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count(column).alias("n"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable AQE and auto-broadcast joins so that Spark does not coalesce or broadcast the tiny test tables."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_sorted_rank_matches_window_row_number(skewed, direction, any_lookup):
    order_by = [direction("word"), direction("id")]
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy(*order_by)) - 1
    )
    assert_rows_equal(
        rows_of(sorted_rank(skewed, order_by, ["g"])), rows_of(expected_df)
    )


def test_random_rank_matches_window_row_number(skewed):
    random_key = random_int64(1, "test", "id")
    expected_df = skewed.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("g").orderBy("word", random_key)) - 1,
    )
    assert_rows_equal(
        rows_of(random_rank(skewed, ["id"], random_key, ["g"], ["word"])),
        rows_of(expected_df),
    )


def test_sorted_rank_handles_empty_input(skewed):
    assert sorted_rank(skewed.filter("id < 0"), ["id"]).count() == 0


def test_ranking_spreads_skewed_group_across_partitions(skewed, as_on_a_cluster):
    assert largest_partition_share(sorted_rank(skewed, ["id"], ["g"]), "rank") < 0.3
    assert (
        largest_partition_share(
            random_rank(skewed, ["id"], random_int64(1, "test", "id"), ["g"]), "rank"
        )
        < 0.3
    )


@pytest.mark.parametrize("groups", [[], ["g"]])
@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_per_group_matches_window_row_number(skewed, groups, limit):
    order_by = [F.desc("word"), "id"]
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert_rows_equal(
        rows_of(top_n_per_group(skewed, order_by, limit, groups)),
        rows_of(ranked_df.filter(f"place <= {limit}")),
    )


def test_lookup_join_matches_left_join_and_spreads_hot_key(
    spark, skewed, any_lookup, as_on_a_cluster
):
    lookup_df = spark.range(50).selectExpr("id AS g", "id * 2 AS fact")
    joined_df = lookup_join(skewed, lookup_df, ["g"])
    assert_rows_equal(rows_of(joined_df), rows_of(skewed.join(lookup_df, "g", "left")))
    assert (
        largest_partition_share(joined_df, "fact") < 0.3
        or spark.sparkContext.defaultParallelism < 4
    )


def test_large_tables_are_not_collected_to_driver(spark):
    assert len(collect_if_small(spark.range(10))) == 10
    assert len(collect_if_small(spark.range(0))) == 0
    assert collect_if_small(spark.range(10**12)) is None
    assert (
        collect_if_small(spark.range(1).selectExpr("repeat('x', 5000) AS label"))
        is None
    )
    with pytest.raises(ValueError, match="More than 3 classes"):
        collect_summary(spark.range(4), "classes", 3)


def test_label_encoding_uses_numeric_order_only_if_all_labels_are_numeric(
    spark, any_lookup
):
    expected = {
        1: {"10": 2, "1e1": 2, " 2": 1, "+2.0": 1, "-0": 0, "0": 0, None: -1},
        2: {"10": 1, "2": 2, "": 0, "Odio": 3, "odio": 4, "odio ": 5, "ódio": 6},
        3: {"1": 0, "1\n": 1},
        4: {"9": 0, "NaN": 1, "٣": 2},
        5: {None: -1},
    }
    rows = [
        (group, label, code)
        for group, codes in expected.items()
        for label, code in codes.items()
    ]
    df = spark.createDataFrame(rows, "g int, label string, code int")
    assert all(
        row.target == row.code
        for row in LabelCodes(df, "label", ["g"]).encode(df).collect()
    )
    assert LabelCodes(df.filter("g = 1"), "label").sizes() == {-1: 1, 0: 2, 1: 2, 2: 2}


@pytest.mark.parametrize("sizes", [{0: 5}, {0: 7, 1: 2, 4: 2}, {-1: 1, 0: 10**12}])
def test_row_weights_match_class_weights(spark, sizes):
    rows = (
        with_class_weights(class_sizes_to_df(spark, sizes), scale=1.5)
        .withColumn("own", row_weight(sizes, 1.5))
        .collect()
    )
    assert [row.own for row in rows] == pytest.approx([row.weight for row in rows])


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/new folder/table")
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        stored_table.replace(
            spark.range(5).selectExpr("if(id = 4, raise_error('on purpose'), id) AS id")
        )
    stored_table.add(spark.range(1))
    assert sorted(row.id for row in stored_table.read().collect()) == [0, 0, 1, 2]
    stored_table.replace(spark.range(0))
    assert stored_table.read().count() == 0


def test_stored_table_merges_and_compacts_deltas(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), merge=lambda df: sum_counts(df, ["id"])
    )
    for batch_id in range(9):
        stored_table.add(
            spark.range(0, 2, numPartitions=1).selectExpr("id", "1L AS n"),
            batch_id=batch_id,
        )
    assert dict(stored_table.read().collect()) == {0: 9, 1: 9}
    assert [metadata["batch_id"] for metadata in stored_table.notes()] == [8, 7]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    # The builder can set a config on a running session that spark.conf.set would reject.
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    cloned_session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "1m"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert cloned_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != "1m"
