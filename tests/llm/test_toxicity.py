"""Tests for toxic passage detection. The insults are made-up words."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.llm import queries
from tamiz.llm.segments import find_maximal_segments
from tamiz.llm.toxicity import fit_gumbel, fit_toxicity
from tests.compare import rows_of, table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_same_rows,
)

INSULTS = ["grumpf", "blörgo", "blörga", "zzyxx"]
LABELS_SCHEMA = "doc_id long, toxic int"


def best_segments(scores, start, stop):
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    spans = [
        (first, last) for first in range(start, stop) for last in range(first, stop)
    ]
    score, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if score <= 0:
        return []
    return [
        *best_segments(scores, start, first),
        (first, last, score),
        *best_segments(scores, last + 1, stop),
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, gap_cost=2) == best_segments(
        scores, 0, len(scores)
    )


def test_fit_gumbel_recovers_parameters():
    evidence = np.arange(-5.0, 30)
    probabilities = np.exp(-np.exp((9 - evidence) / 2.25))
    counts = 1000 * np.concatenate([probabilities, 1 - probabilities])
    assert fit_gumbel(
        np.tile(evidence, 2), np.repeat([1, 0], len(evidence)), counts
    ) == (9, 2.25)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, " ".join([generate_text(doc_id, 60), *rng.sample(INSULTS, 2 * toxic)]))
        for doc_id, toxic in labels
    ]
    invalid_labels = [(None, 1), (1, None), (2, 7), (8, 0)]
    return fit_toxicity(
        make_edge_case_documents(spark, rows),
        spark.createDataFrame(labels + invalid_labels, LABELS_SCHEMA),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "GRUMPF, you zzyxx—blörgo grumpf blörga",
        "blörgissimo zzyxx in grumpf zzyxx",
    ]
    text = f"«Ñ» {passages[0]}! {LONG_TEXT} {passages[1]}"
    (row,) = model.score(make_documents(spark, [(1, text)])).collect()
    assert [text[passage.start : passage.stop] for passage in row.passages] == passages
    assert row.score > 0.9 and all(
        0 < passage.p_value < 0.05 for passage in row.passages
    )
    assert row.evidence == pytest.approx(
        -sum(math.log(passage.p_value) for passage in row.passages), abs=0.05
    )


def test_clean_and_empty_texts_score_zero(spark, model):
    scored_df = model.score(make_edge_case_documents(spark)).select(
        "doc_id", "score", "passages"
    )
    assert has_same_rows(scored_df, [(row[0], 0.0, []) for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize(
    ("rows", "labels"), [(EDGE_CASE_ROWS, [(1, 1), (4, 1), (6, 1)]), ([], [])]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows, labels):
    docs_df = make_edge_case_documents(spark, rows)
    scored_df = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)


def test_held_out_f1_score_meets_threshold(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in table(data_dir, "labels")
        if row["toxic"] is not None
    }
    rows = rows_of(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    label_prediction_pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert 2 * label_prediction_pairs.count((1, 1)) >= 0.85 * sum(
        map(sum, label_prediction_pairs)
    )
