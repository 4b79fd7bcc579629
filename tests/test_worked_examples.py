"""Tests that check queries against hand-computed results on small tables. All rows are synthetic."""

from math import log

import pytest

from tamiz.plans import baselines, encoding, evaluation, text
from tests.awkward_tables import write_table

# Logits that give class 1 a probability of 1/2, 3/4 and 1/4.
EVEN = [0.0, 0.0]
HIGH = [0.0, log(3)]
LOW = [log(3), 0.0]
SCORES = [
    (1, 1, 1, 0, EVEN),
    (1, 1, 2, 0, LOW),
    (1, 1, 3, 1, HIGH),
    (1, 2, 4, 0, HIGH),
    (1, 2, 5, 1, HIGH),
]
SCORES += [
    (2, 1, 1, 0, LOW),
    (2, 1, 2, 0, HIGH),
    (2, 2, 4, 0, LOW),
    (2, 2, 5, 1, HIGH),
    (2, 2, 6, 1, HIGH),
]
TWEETS = [("train", "sol sol", 0), ("train", "sol mar", 0), ("train", "mar", 1)]
TWEETS += [
    ("dev", "sol", 0),
    ("dev", "mar", 1),
    ("dev", "mar sol", 0),
    ("test", "luna " * 101, None),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, tweets=TWEETS):
        write_table(
            tmp_path,
            "tweets",
            [(n, 1, split, n, *rest, 0, 0) for n, (split, *rest) in enumerate(tweets)],
        )
        write_table(
            tmp_path,
            "forum_comments",
            [(1, "El gato y los GATOS", "1", "a"), (2, "gatos gatas", "1", "a")],
        )
        write_table(tmp_path, "stopwords", [("el",)])
        write_table(
            tmp_path,
            "lemmas",
            [("gatos", "gato"), ("gatas", "gato"), ("perros", "perro")],
        )
        write_table(
            tmp_path, "eval_logits", [(n, *row) for n, row in enumerate(SCORES)] * 2
        )
        runs = [
            (1, "s", 3, 2, False, False, False, 2.0, 2, None),
            (2, "s", 2, 2, False, True, False, None, None, None),
        ]
        write_table(tmp_path, "cv_runs", runs)
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_fold_cross_entropy(result):
    # Fold 1 has one training row per class, so its class weights are 2 * 1 and 1.
    # Fold 2 has two training rows in class 0 and one in class 1, so its class weights are 3/4 and 2 * 3/2.
    assert result(evaluation.fold_cross_entropy)[:2] == approx_rows(
        (1, 1, 3, (log(2) + 2 * log(4 / 3)) / 3, (2 * log(2) + 3 * log(4 / 3)) / 3),
        (1, 2, 2, (log(4) + log(4 / 3)) / 2, (0.75 * log(4) + 3 * log(4 / 3)) / 2),
    )


def test_batch_mean_loss(result):
    assert result(evaluation.batch_mean_loss)[:3] == approx_rows(
        (1, 1, 2, 1, log(2) / 4 + 3 * log(4 / 3) / 4),
        (1, 2, 1, 2, log(16 / 3) / 2),
        (1, 3, 0, 0, 0),
    )


def test_mode_comparison(result):
    assert result(evaluation.mode_comparison) == [
        (2, "dense_ablation", 1, 4, 2, 1, 0.25)
    ]


def test_naive_bayes_scores(result, any_lookup):
    # The class weights are 3/4 and 3/2. The smoothed counts for 'sol', 'mar' and unknown tokens are
    # 13/4, 7/4 and 1 in class 0, and 1, 5/2 and 1 in class 1.
    likelihoods = [
        (13 / 24, 2 / 9),
        (7 / 24, 5 / 9),
        (91 / 576, 10 / 81),
        (6**-101, (2 / 9) ** 101),
    ]
    _, logits, predictions = zip(*result(baselines.naive_bayes_scores))
    assert list(logits) == approx_rows(
        *([log(likelihood / 2) for likelihood in pair] for pair in likelihoods)
    )
    assert predictions == (0, 1, 0, 1)


def test_class_weight_scale_sweep(result):
    # For 'mar sol', class 0 scores 2.5 * 91/576 = 0.395. Class 1 scores 0.218, 0.309 and 0.383 at the
    # lower scales and 4 * 4/36 = 0.444 at scale 2, where the prediction flips.
    rows = result(baselines.class_weight_scale_sweep)
    assert [row[1:7] for row in rows] == 2 * approx_rows(
        *((s, 2, 0, 0, 1, 1) for s in (0.5, 1, 1.5)), (2, 1, 1, 0, 1, 2 / 3)
    )
    assert [row[:2] for row in rows if row[-1]] == [(1000, 0.5)]


def test_naive_bayes_crossval(result):
    # Fold 5 holds out the only positive 'sol' row, so its model never trains on it.
    # In the other folds 'sol' has p1 = 2/7, which is below every threshold.
    tweets = (
        [("train", "sol", 0)] * 5 + [("train", "mar", 1)] * 4 + [("train", "sol", 1)]
    )
    perfect_folds = ((fold, 2, 1, 1, 0.3, 1, 1) for fold in range(1, 5))
    assert result(baselines.naive_bayes_crossval, tweets) == approx_rows(
        *perfect_folds, (5, 2, 0.5, 1 / 3, 0.3, 0.5, 1 / 3)
    )


def test_vocabulary_coverage(result):
    assert result(encoding.vocabulary_coverage)[1:5] == [
        (1000, 100, "test", 1, 100, 100, 1, 1, 1),
        (1000, 100, "train", 3, 5, 0, 0, 0, 0),
        (1000, 120, "dev", 3, 4, 0, 0, 0, 0),
        (1000, 120, "test", 1, 101, 101, 0, 0, 1),
    ]


def test_lemma_usage(result):
    assert result(text.lemma_usage) == [("gato", ["gatas", "gato", "gatos"], 4, 3)]


def test_token_frequencies(result):
    expected = ("luna", 101, 1, 101 / 110), ("mar", 4, 3, 1), ("sol", 5, 2, 106 / 110)
    assert result(text.token_frequencies) == approx_rows(*expected)
