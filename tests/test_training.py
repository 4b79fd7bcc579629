"""Tests for trained models: held-out quality and invariants that do not depend on the learned weights."""

import logging
import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tamiz.models.examples import (
    MAX_SHARD_ROWS,
    MIN_SHARD_ROWS,
    ExampleBlocks,
    plan_shards,
)
from tamiz.models.layers import Dense
from tamiz.models.logistic import Logistic
from tamiz.models.network import build_backbone_layers, build_head_layers
from tamiz.models.training import get_best_networks, train
from tamiz.operators.labels import class_sizes, row_weight
from tamiz.plans import baselines, encoding_sql
from tamiz.settings import Settings
from tests import by_hand
from tests.compare import rows_of, run_sql, table

FAST_SETTINGS = Settings(vocab_size=6, embedding_dim=4, epochs=2, learning_rate=0.05)


@pytest.fixture(scope="module")
def tweets(data_dir):
    sequences = {
        row["row_id"]: row["token_ids"]
        for row in run_sql(encoding_sql.ENCODE_SEQUENCES, data_dir)
    }
    rows = table(data_dir, "tweets")
    return {
        row["row_id"]: {**row, "ids": tuple(filter(None, sequences[row["row_id"]]))}
        for row in rows
    }


def filter_labelled(tweets, split):
    return {
        row_id: row
        for row_id, row in tweets.items()
        if row["official_split"] == split and row["hs"] is not None
    }


def held_out_f1(rows, tweets):
    test_tweets = filter_labelled(tweets, "test")
    return by_hand.macro_f1([row for row in rows if row["row_id"] in test_tweets])


def assert_covers_held_out_rows(rows, tweets):
    assert sorted(row["row_id"] for row in rows) == sorted(
        tweets.keys() - filter_labelled(tweets, "train").keys()
    )
    assert all(row["target"] == tweets[row["row_id"]]["hs"] for row in rows)


@pytest.fixture
def examples(spark, monkeypatch):
    """Build two folds of several shards each, with opposite token-to-class mappings."""
    monkeypatch.setitem(MIN_SHARD_ROWS, "pooled", 50)
    columns = (
        "int(id % 2 + 1) AS fold",
        "int(id % 3 = 0) AS target",
        "id % 5 = 0 AS validation",
    )
    df = (
        spark.range(1200)
        .selectExpr("id", *columns)
        .selectExpr("*", "array(2 + (target + fold) % 2, 4) AS inputs")
    )
    weight = F.when(
        ~F.col("validation"), row_weight(class_sizes(df.filter("NOT validation")))
    )
    fold_weights = {
        fold: F.when(F.col("fold") == fold, weight).otherwise(0) for fold in (1, 2)
    }
    return ExampleBlocks.prepare(df, ["id"], fold_weights, 480, FAST_SETTINGS)


def test_folds_train_independently_and_backbone_stays_frozen_during_head_training(
    examples,
):
    layers = build_backbone_layers(FAST_SETTINGS, 2)
    backbones = get_best_networks(train(examples, layers, FAST_SETTINGS))
    weights_before = {
        name: values.copy() for name, values in backbones[1].weights.items()
    }
    features = examples.as_features(backbones)
    heads = get_best_networks(train(features, build_head_layers(layers), FAST_SETTINGS))
    for rows in map(
        rows_of,
        [examples.validation_logits(backbones), features.validation_logits(heads)],
    ):
        assert len(rows) == 240 and all(
            np.argmax(row["logits"]) == row["target"] for row in rows
        )
    np.testing.assert_equal(backbones[1].weights, weights_before)


def test_executor_side_aggregation_matches_driver_side_aggregation(
    examples, monkeypatch
):
    driver_fits = train(
        examples, build_backbone_layers(FAST_SETTINGS, 2), FAST_SETTINGS
    )
    monkeypatch.setattr("tamiz.models.examples.MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr("tamiz.models.examples.FAN_IN", 2)
    for fold, fit in train(
        examples, build_backbone_layers(FAST_SETTINGS, 2), FAST_SETTINGS
    ).items():
        for name, values in fit.network.weights.items():
            np.testing.assert_allclose(
                values, driver_fits[fold].network.weights[name], atol=1e-3
            )


def test_task_retries_do_not_change_weights(examples):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    flaky_examples = replace(
        examples,
        blocks=examples.blocks.mapInArrow(fail_first_attempt, examples.blocks.schema),
    )
    baseline_fits, retried_fits = (
        train(dataset, build_backbone_layers(FAST_SETTINGS, 2), FAST_SETTINGS)
        for dataset in (examples, flaky_examples)
    )
    for fold, fit in retried_fits.items():
        np.testing.assert_equal(
            fit.network.weights, baseline_fits[fold].network.weights
        )


@pytest.mark.parametrize("announced_rows", [1000, 10**9])
def test_batch_size_and_early_stopping_are_independent_of_dataset_size(
    spark, announced_rows
):
    class ZeroOutputLayer(Dense):
        """Never learns, and fails on a mini-batch of another size."""

        def __call__(self, weights, x, batch):
            if batch.rng is not None and len(batch.lengths) != 32:
                raise ValueError(f"a mini-batch of {len(batch.lengths)} rows")
            return np.zeros((len(batch.lengths), 2)), lambda gradient: None

    settings = Settings(shards=1)
    df = spark.range(8000).selectExpr(
        "id", "int(id % 2) AS target", "array(1F) AS inputs"
    )
    examples = ExampleBlocks.prepare(
        df, ["id"], {0: F.expr("if(id < 6400, 1, null)")}, announced_rows, settings
    )
    (fit,) = train(examples, (ZeroOutputLayer("stuck", 1, 2),), settings).values()
    assert [epoch.confusion for epoch in fit.history] == [[[800, 0], [800, 0]]] * (
        1 + settings.patience
    )


def test_select_prunes_partitions_by_fold_and_split(examples, capsys):
    examples.select([2], "validation").explain("formatted")
    (filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert re.search(r"fold#\w+ = 2", filters) and "validation" in filters


@pytest.mark.parametrize("n_rows", [1, 30_000, 10**6, 10**11])
@pytest.mark.parametrize(("n_folds", "cores"), [(1, 8), (10, 8), (5, 4000)])
def test_shard_sizes_stay_within_bounds(n_rows, n_folds, cores):
    n_shards, n_packing_tasks = plan_shards(n_rows, n_folds, cores, 2500)
    assert (
        min(n_rows, 2500) <= n_rows / n_shards <= MAX_SHARD_ROWS
        and n_packing_tasks % n_shards == 0
    )


def test_logistic_regression_matches_newton_method_solution(spark, data_dir, tweets):
    def build_features(rows):
        return np.array(
            [np.bincount((0, *row["ids"]), minlength=1000) for row in rows], np.float32
        )

    train_rows = filter_labelled(tweets, "train").values()
    x = build_features(train_rows)
    y = np.array([row["hs"] for row in train_rows])
    sample_weight = 1 / (2 * np.bincount(y)[y])
    penalty = np.array([0] + [0.01] * 999)
    w = np.zeros(1000)
    for _ in range(9):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x.T * (sample_weight * p * (1 - p))) @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (sample_weight * (p - y)) + penalty * w)
    actual = dict(baselines.logistic_regression_scores(spark, data_dir).collect())
    expected = 1 / (1 + np.exp(-build_features(tweets.values()) @ w))
    np.testing.assert_allclose(
        [actual[row_id] for row_id in tweets], expected, rtol=0.002
    )


def test_logistic_regression_requires_both_classes(spark):
    with pytest.raises(ValueError, match="classes 0 and 1"):
        Logistic.fit(
            spark.range(3).select(
                F.lit(1).alias("target"), F.lit([2]).alias("token_ids")
            ),
            5,
        )


def test_balancing_strategies(spark, data_dir):
    labels = [
        row["categoria"]
        for row in table(data_dir, "forum_comments")
        if row["categoria"] is not None
    ]
    class_counts = Counter(map(by_hand.codes(labels).get, labels))
    train_counts = by_hand.allocate_training_sizes(class_counts)
    expected_weights = {
        "none": train_counts,
        "upsample": dict.fromkeys(train_counts, max(train_counts.values())),
        "weights": dict.fromkeys(
            train_counts, sum(train_counts.values()) / len(train_counts)
        ),
    }
    actual = rows_of(baselines.balancing_comparison(spark, data_dir))
    for strategy, expected in expected_weights.items():
        rows = [row for row in actual if row["strategy"] == strategy]
        assert {row["target"]: row["train_weight"] for row in rows} == pytest.approx(
            expected
        )
        assert {
            row["target"]: row["support"] for row in rows
        } == class_counts - Counter(train_counts)
        assert sum(row["n_predicted"] - row["support"] for row in rows) == 0
        assert mean(row["f1"] for row in rows) >= 0.50


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_trains_one_classifier_per_corpus(spark, request, tables, any_lookup):
    input_dir = request.getfixturevalue(tables)
    tweets = {row["row_id"]: row for row in table(input_dir, "tweets")}
    labels_by_corpus = defaultdict(list)
    for row in filter_labelled(tweets, "train").values():
        labels_by_corpus[row["corpus_id"]].append(row["hs"])
    rows = rows_of(baselines.corpus_classifiers(spark, input_dir))
    assert len(rows) == sum(row["official_split"] == "test" for row in tweets.values())
    for row in rows:
        assert row["n_train"] == len(labels_by_corpus[row["corpus_id"]])
        assert row["prediction"] in (labels_by_corpus[row["corpus_id"]] or [None])
    large_corpus_rows = [
        row for row in rows if row["n_train"] >= 400 and row["target"] is not None
    ]
    assert tables == "awkward_dir" or by_hand.macro_f1(large_corpus_rows) >= 0.65
