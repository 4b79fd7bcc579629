"""Tests for splits, upsampling and shuffling: exact sizes, no data leakage, randomness and reproducibility."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tamiz.operators.resampling import (
    DRAWS_PER_BLOCK,
    add_sample_counts,
    add_fold_sample_counts,
    upsample_ranked,
    add_poisson_sample_counts,
    rank_within_classes,
    shuffle_epochs,
    upsample,
)
from tamiz.operators.splits import (
    assign_ranked_folds,
    assign_folds_per_group,
    holdout_split,
    plan_holdout,
    assign_random_folds,
    compute_fold_training_sizes,
)
from tamiz.plans import sampling
from tests import by_hand
from tests.compare import rows_of, table


def classes(spark, *sizes):
    targets = [target for target, size in enumerate(sizes) for _ in range(size)]
    return spark.createDataFrame(list(enumerate(targets)), "id bigint, target int")


def are_uncorrelated(x, y):
    return abs(np.corrcoef(x, y)[0, 1]) < 4 / math.sqrt(len(x))


@pytest.fixture(scope="module")
def tweets(data_dir):
    return {row["row_id"]: row for row in table(data_dir, "tweets")}


@pytest.fixture(scope="module")
def training(tweets):
    return {
        row_id: row["hs"]
        for row_id, row in tweets.items()
        if row["official_split"] == "train" and row["hs"] is not None
    }


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: holdout_split(df, ["id"], 0.2, seed),
        lambda df, seed: assign_random_folds(df, ["id"], 3, seed),
        lambda df, seed: assign_folds_per_group(
            df.withColumn("g", F.col("id") % 2), ["id"], ["g"], 3, seed
        ),
        lambda df, seed: upsample(df, ["id"], seed, shuffled=True),
        lambda df, seed: add_poisson_sample_counts(df, ["id"], seed=seed),
        lambda df, seed: shuffle_epochs(df, ["id"], 2, seed),
    ],
)
def test_result_depends_on_seed_not_partitioning_or_row_order(spark, operator):
    df = classes(spark, 70, 30)
    baseline = sorted(operator(df, 42).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert (
            sorted(operator(df.orderBy(F.desc("id")).repartition(5), 42).collect())
            == baseline
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(operator(df, 43).collect()) != baseline


def test_holdout_preserves_class_proportions(spark, data_dir, tweets):
    rows = rows_of(sampling.stratified_holdout(spark, data_dir))
    assert sorted(row["row_id"] for row in rows) == sorted(tweets)
    train_sizes = by_hand.allocate_training_sizes(
        Counter(-1 if row["hs"] is None else row["hs"] for row in tweets.values())
    )
    assert (
        Counter(row["target"] for row in rows if row["side"] == "train") == train_sizes
    )
    assert are_uncorrelated(
        [row["row_id"] for row in rows], [row["side"] == "test" for row in rows]
    )


def test_holdout_sizes_are_exact_for_trillions_of_rows(spark):
    sizes = {0: 7 * 10**12 + 1, 1: 3 * 10**12 + 3, 2: 11}
    plan_df = plan_holdout(
        spark.createDataFrame(list(sizes.items()), "target int, n_rows bigint"), 0.2
    )
    assert {
        row.target: row.n_train for row in plan_df.collect()
    } == by_hand.allocate_training_sizes(sizes)


@pytest.mark.parametrize("sizes", [(20, 1), (2, 2)])
def test_infeasible_holdout_raises(spark, sizes):
    with pytest.raises(ValueError, match="Cannot split"):
        holdout_split(classes(spark, *sizes), ["id"])


def test_folds_are_balanced(spark, data_dir, tweets):
    rows = rows_of(
        sampling.stratified_kfold(spark, data_dir).orderBy("target", "row_id")
    )
    assert sorted(row["row_id"] for row in rows) == sorted(tweets)
    assert by_hand.has_balanced_folds(rows, 10)
    assert are_uncorrelated(
        [row["fold"] for row in rows[1:]], [row["fold"] for row in rows[:-1]]
    )


def test_fold_assignment_validates_fold_count_and_class_sizes(spark):
    with pytest.raises(ValueError, match="at least 2 folds"):
        assign_random_folds(classes(spark, 9, 9), ["id"], 1)
    with pytest.raises(ValueError, match="every class has fewer"):
        assign_random_folds(classes(spark, 4, 4), ["id"], 5)
    with pytest.warns(UserWarning, match=r"Classes \[1\]"):
        assign_random_folds(classes(spark, 5, 4), ["id"], 5)


def test_folds_are_assigned_per_corpus(spark, data_dir, tweets):
    rows_by_corpus = defaultdict(list)
    for row in rows_of(sampling.corpus_kfold(spark, data_dir)):
        rows_by_corpus[row["corpus_id"]].append(row)
    assert sum(map(len, rows_by_corpus.values())) == sum(
        row["hs"] is not None for row in tweets.values()
    )
    for rows in rows_by_corpus.values():
        sizes = Counter(row["target"] for row in rows).values()
        status = "too_small" if max(sizes) < 5 else "thin" if min(sizes) < 5 else "ok"
        assert {row["status"] for row in rows} == {status}
        assert (
            {row["fold"] for row in rows} == {None}
            if status == "too_small"
            else by_hand.has_balanced_folds(rows, 5)
        )


def test_every_class_is_sampled_with_replacement(spark, data_dir, training):
    rows = rows_of(sampling.upsample_training_split(spark, data_dir))
    sizes = Counter(training.values())
    majority_size = max(sizes.values())
    assert all(training[row["row_id"]] == row["target"] for row in rows)
    for target, size in sizes.items():
        samples = [row for row in rows if row["target"] == target]
        assert sorted(row["draw_no"] for row in samples) == list(
            range(1, majority_size + 1)
        )
        assert len({row["row_id"] for row in samples}) / size == pytest.approx(
            1 - math.exp(-majority_size / size), abs=0.03
        )


def test_two_row_class_is_upsampled_across_multiple_blocks(spark):
    majority_size = 4 * DRAWS_PER_BLOCK + 1
    df = spark.range(majority_size + 2).selectExpr("id", "int(id < 2) AS target")
    sizes = {0: majority_size, 1: 2}
    ranked_df = rank_within_classes(df, ["id"], 42)
    sample_counts = Counter(
        row["id"] for row in rows_of(upsample_ranked(ranked_df, sizes, 42))
    )
    assert (
        sample_counts.total() == 2 * majority_size
        and sample_counts[0] + sample_counts[1] == majority_size
    )
    assert sample_counts == Counter(
        {
            row["id"]: row["copies"]
            for row in rows_of(add_sample_counts(ranked_df, sizes, 42))
        }
    )


def test_upsample_returns_no_rows_for_empty_input(spark):
    assert upsample(classes(spark), ["id"], shuffled=True).count() == 0


@settings(database=None)
@given(st.lists(st.integers(1, 12), max_size=5), st.integers(2, 7))
def test_fold_training_sizes_match_round_robin_assignment(sizes, n_folds):
    targets = [target for target, size in enumerate(sizes) for _ in range(size)]
    for fold in range(1, n_folds + 1):
        train_sizes = Counter(
            target for rank, target in enumerate(targets) if rank % n_folds + 1 != fold
        )
        assert compute_fold_training_sizes(
            dict(enumerate(sizes)), n_folds, fold
        ) == dict(train_sizes)


@pytest.mark.parametrize("n_folds", [2, 3])
def test_fold_sampling_excludes_held_out_rows_even_for_small_classes(spark, n_folds):
    sizes = {0: 1, 1: 100, 2: 2, 3: 4}
    folds_df = assign_ranked_folds(classes(spark, *sizes.values()), ["id"], n_folds, 42)
    rows = rows_of(add_fold_sample_counts(folds_df, sizes, n_folds, 42))
    for fold in range(1, n_folds + 1):
        train_sizes = Counter(row["target"] for row in rows if row["fold"] != fold)
        samples = [row for row in rows for _ in range(row["copies"][fold - 1])]
        assert all(row["fold"] != fold for row in samples)
        assert Counter(row["target"] for row in samples) == dict.fromkeys(
            train_sizes, max(train_sizes.values())
        )
        assert (
            len({row["id"] for row in samples if row["target"] == 3}) == train_sizes[3]
        )


def test_balance_classes_equalizes_class_sizes_and_shuffles_rows(spark, data_dir):
    comments = {row["row_id"]: row for row in table(data_dir, "forum_comments")}
    label_codes = by_hand.codes(row["intensidad"] for row in comments.values())
    sizes = Counter(label_codes[row["intensidad"]] for row in comments.values())
    rows = rows_of(sampling.balance_classes(spark, data_dir))
    assert sorted(row["position"] for row in rows) == list(range(1, len(rows) + 1))
    assert Counter(row["target"] for row in rows) == dict.fromkeys(
        sizes, max(sizes.values())
    )
    for row in rows:
        source = comments[row["row_id"]]
        assert (row["target"], row["mensaje"]) == (
            label_codes[source["intensidad"]],
            source["mensaje"],
        )
    assert are_uncorrelated(
        [row["position"] for row in rows], [row["target"] for row in rows]
    )


def test_folds_upsample_only_training_rows(spark, data_dir, tweets):
    labelled = sorted(
        (row["hs"], row_id) for row_id, row in tweets.items() if row["hs"] is not None
    )
    copies = {
        (row["fold"], row["row_id"]): row["copies"]
        for row in rows_of(sampling.upsample_folds(spark, data_dir))
    }
    assert len(copies) == 4 * len(labelled)
    for fold in range(1, 6):
        counts_by_class = defaultdict(list)
        for index, (target, row_id) in enumerate(labelled):
            if index % 5 + 1 != fold:
                counts_by_class[target].append(copies[fold, row_id])
        majority_counts = max(counts_by_class.values(), key=len)
        assert {sum(counts) for counts in counts_by_class.values()} == {
            len(majority_counts)
        }
        assert majority_counts.count(0) / len(majority_counts) == pytest.approx(
            math.exp(-1), abs=0.03
        )
    assert are_uncorrelated(
        *(
            [copies[fold, row_id] for target, row_id in labelled[4::5] if target == 0]
            for fold in (1, 2)
        )
    )


@pytest.mark.parametrize("mean", [3, 90, 250])
def test_sample_counts_follow_poisson_distribution(spark, mean):
    df = spark.range(2000 * (mean + 1)).selectExpr("id", "int(id < 2000) AS target")
    copies = np.array(
        [
            row.copies
            for row in add_poisson_sample_counts(df, ["id"])
            .filter("target = 1")
            .collect()
        ]
    )
    assert copies.mean() == pytest.approx(mean, abs=4 * math.sqrt(mean / 2000))
    assert copies.var() == pytest.approx(mean, rel=0.15)
    assert (copies == 0).mean() == pytest.approx(math.exp(-mean), abs=0.02)


def test_approx_upsample_balances_every_corpus(spark, data_dir, training):
    rows = rows_of(sampling.approx_upsample(spark, data_dir))
    counts_by_corpus = defaultdict(lambda: defaultdict(list))
    assert sorted(row["row_id"] for row in rows) == sorted(training)
    for row in rows:
        counts_by_corpus[row["corpus_id"]][row["target"]].append(row["copies"])
    for counts_by_class in counts_by_corpus.values():
        majority_size = max(map(len, counts_by_class.values()))
        assert all(
            abs(sum(counts) - majority_size) <= 6 * math.sqrt(majority_size) + 6
            for counts in counts_by_class.values()
        )


def test_epochs_are_shuffled_independently(spark, data_dir, training):
    rows = rows_of(
        sampling.shuffled_batches(spark, data_dir).orderBy("epoch", "row_id")
    )
    expected = [
        (epoch, row_id) for epoch in range(1, 11) for row_id in sorted(training)
    ]
    assert [(row["epoch"], row["row_id"]) for row in rows] == expected
    assert all(row["batch_no"] == math.ceil(row["position"] / 32) for row in rows)
    permutations = np.array([row["position"] for row in rows]).reshape(10, -1)
    assert (np.sort(permutations) == np.arange(1, len(training) + 1)).all()
    assert are_uncorrelated(permutations[0], permutations[1]) and are_uncorrelated(
        permutations[0], sorted(training)
    )
