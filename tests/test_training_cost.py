"""Tests for training cost (operations, memory and tasks), with results checked against reference implementations."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import take_lists
from tamiz.models.descent import LocalOptimizer, loss_and_gradients
from tamiz.models.examples import ExampleBlocks
from tamiz.models.layers import BatchContext, Dense, MeanEmbedding, BidirectionalGru
from tamiz.models.network import (
    Network,
    build_backbone_layers,
    build_head_layers,
    compute_outputs,
)
from tamiz.models.training import train
from tamiz.session import overridden
from tamiz.settings import Settings


def test_bidirectional_gru_processes_both_directions_in_one_pass():
    layer = BidirectionalGru("gru", 4, 3)
    lengths = np.array([7, 0, 3])
    with patch("numpy.exp", wraps=np.exp) as exp_spy:
        layer(
            Network.random((layer,), 0).weights,
            np.ones((10, 4), np.float32),
            BatchContext(lengths),
        )
    assert exp_spy.call_count == 2 * lengths.max()


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_optimizer_matches_reference_adam_with_bounded_memory():
    layers = (Dense("wide", 600, 500, "tanh"), Dense("logits", 500, 2))
    rng = np.random.default_rng(0)
    expected = {
        name: values.astype(float)
        for name, values in Network.random(layers, 0).weights.items()
    }
    optimizer = LocalOptimizer(layers, expected, 1e-4, 32, rng)
    moments = dict.fromkeys(expected, (0, 0))
    x = rng.normal(size=600)
    lengths = np.array([600])
    targets = np.array([1])
    row_weights = np.ones(1)
    for step in (1, 2, 3):
        assert (
            measure_peak_memory(
                lambda: optimizer.learn(x, lengths, targets, row_weights)
            )
            < 3 * expected["wide/kernel"].nbytes
        )
        batch = BatchContext(lengths, rng)
        step_size = 1e-4 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        loss_and_gradients(layers, expected, x, batch, targets, row_weights)
        for name, gradient in batch.gradients.items():
            m, v = moments[name]
            m, v = moments[name] = (
                0.9 * m + 0.1 * gradient,
                0.999 * v + 0.001 * gradient**2,
            )
            expected[name] = expected[name] - step_size * m / (np.sqrt(v) + 1e-7)
            np.testing.assert_allclose(
                optimizer.weights[name], expected[name], atol=1e-12
            )


def test_inference_pooling_avoids_dense_document_term_matrix():
    rng = np.random.default_rng(0)
    layers = (MeanEmbedding(),)
    weights = {"embedding": rng.normal(size=(20_000, 2))}
    lengths = rng.choice([0, 1, 60, 120], 128)
    ids = rng.permutation(20_000)[: lengths.sum()]
    expected = [
        weights["embedding"][seq].sum(axis=0) / max(1, len(seq))
        for seq in np.split(ids, lengths.cumsum())
    ]
    np.testing.assert_allclose(
        compute_outputs([layers], weights, ids, lengths)[0], expected[:-1], atol=1e-12
    )
    assert measure_peak_memory(
        lambda: compute_outputs([layers], weights, ids, lengths)
    ) < 100 * len(ids)


SMALL_SETTINGS = Settings(vocab_size=20, embedding_dim=4, epochs=2, shards=1)
POOLED_LAYERS = build_backbone_layers(SMALL_SETTINGS, 2)


@pytest.mark.parametrize(
    "layers",
    [
        POOLED_LAYERS,
        build_head_layers(POOLED_LAYERS),
        build_head_layers(POOLED_LAYERS, hybrid=True),
    ],
)
def test_grouped_training_shares_steps_and_matches_individual_training(layers):
    def make_buffer(n_rows):
        rng = np.random.default_rng(n_rows)
        lengths = (
            rng.integers(0, 6, n_rows)
            if layers == POOLED_LAYERS
            else np.full(n_rows, 64)
        )
        values = (
            rng.integers(1, 20, lengths.sum())
            if layers == POOLED_LAYERS
            else rng.random(lengths.sum(), np.float32)
        )
        return (
            values,
            lengths,
            rng.integers(0, 2, n_rows),
            rng.random(n_rows, np.float32),
        )

    def make_optimizer(seed):
        return LocalOptimizer(
            layers,
            Network.random(layers, seed).weights,
            0.01 / seed,
            32,
            np.random.default_rng(seed),
        )

    buffers = {
        make_optimizer(seed): make_buffer(n_rows)
        for seed, n_rows in enumerate((320, 317, 416, 400), 1)
    }
    with patch(
        "tamiz.models.descent.loss_and_gradients", wraps=loss_and_gradients
    ) as loss_spy:
        LocalOptimizer.learn_together(buffers)
    # The models have 10, 10, 13 and 13 mini-batches, of which 10, 7, 13 and 0 are full.
    # Only full mini-batches share a step, so three models share 7 steps and two share another 3.
    assert loss_spy.call_count == 46 - 2 * 7 - 3
    for seed, (grouped, buffer) in enumerate(buffers.items(), 1):
        standalone = make_optimizer(seed)
        standalone.learn(*buffer)
        assert (grouped.n_rows, grouped.loss_sum) == pytest.approx(
            (len(buffer[1]), standalone.loss_sum)
        )
        for name, values in standalone.weights.items():
            np.testing.assert_allclose(grouped.weights[name], values, atol=1e-6)


def make_fold_examples(spark, n_folds):
    df = spark.range(381).selectExpr(
        "id", "int(id % 2) AS target", "array(int(id % 20), int(id % 7)) AS inputs"
    )
    fold_weights = {
        fold: F.expr(f"if(id % {n_folds} = {fold}, null, 1)") for fold in range(n_folds)
    }
    return ExampleBlocks.prepare(df, ["id"], fold_weights, 381, SMALL_SETTINGS)


def test_weights_are_independent_of_shard_group_memory_limit(spark, monkeypatch):
    prepared = make_fold_examples(spark, 3)
    examples = ExampleBlocks(
        prepared.blocks.coalesce(1),
        prepared.row_schema,
        prepared.folds,
        prepared.shards_per_fold,
    )

    def get_group_sizes():
        sizes = examples.sum_over_shards(
            [0, 1, 2],
            "validation",
            lambda group: np.full((len(group), 1), len(group)),
            zero,
        )
        return [size.item() for size in sizes.values()]

    zero = np.zeros(1, int)
    grouped_fits = train(examples, POOLED_LAYERS, SMALL_SETTINGS, rescore=True)
    assert get_group_sizes() == [3, 3, 3]
    monkeypatch.setattr("tamiz.models.examples.MAX_TEAM_BYTES", 0)
    assert get_group_sizes() == [1, 1, 1]
    for fold, fit in train(
        examples, POOLED_LAYERS, SMALL_SETTINGS, rescore=True
    ).items():
        assert fit.history == grouped_fits[fold].history
        np.testing.assert_equal(fit.network.weights, grouped_fits[fold].network.weights)


def test_shards_run_in_one_task_wave_regardless_of_max_partition_bytes(spark):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.files.maxPartitionBytes"
    examples = make_fold_examples(spark, cores + 1)
    conf_before = spark.conf.getAll

    def get_partition_ids(group):
        return np.full((len(group), 1), TaskContext.get().partitionId())

    with overridden(spark, {conf_key: "1m"}):
        partition_ids = examples.sum_over_shards(
            examples.folds, "NOT validation", get_partition_ids, np.zeros(1, int)
        )
        assert spark.conf.get(conf_key) == "1m"
    shards_per_task = Counter(
        partition_id.item() for partition_id in partition_ids.values()
    )
    assert len(shards_per_task) <= cores and max(shards_per_task.values()) == 2
    assert spark.conf.getAll == conf_before


def test_training_pooling_sorts_only_distinct_tokens():
    rng = np.random.default_rng(0)
    ids = np.array([5, 2, 5, 2, 0], np.int32)
    weights = {"embedding": rng.normal(size=(6, 2))}
    batch = BatchContext(np.array([3, 0, 2]), rng)
    with patch("numpy.unique", wraps=np.unique) as unique_spy:
        means, backward = MeanEmbedding()(weights, ids, batch)
    backward(np.ones((3, 2)))
    pooling_matrix = np.array([[0, 1 / 3, 2 / 3], [0, 0, 0], [1 / 2, 1 / 2, 0]])
    assert not unique_spy.called and batch.touched_ids.tolist() == [0, 2, 5]
    np.testing.assert_allclose(means, pooling_matrix @ weights["embedding"][[0, 2, 5]])
    np.testing.assert_allclose(
        batch.gradients["embedding"], pooling_matrix.T @ np.ones((3, 2))
    )


def test_take_lists_reorders_fixed_width_rows_without_per_element_index():
    features = np.arange(64_000, dtype=np.float32)
    lengths = np.full(1000, 64)
    order = np.random.default_rng(0).permutation(1000)
    np.testing.assert_equal(
        take_lists(features, lengths, order),
        (features.reshape(-1, 64)[order].ravel(), lengths),
    )
    np.testing.assert_equal(
        take_lists(features[:0], 0 * lengths, order), (features[:0], 0 * lengths)
    )
    assert (
        measure_peak_memory(lambda: take_lists(features, lengths, order))
        < 2 * features.nbytes
    )
