"""Check saved model outputs against a row-by-row reference implementation."""

import numpy as np
import pytest

from tamiz.models.text_model import TextModel
from tamiz.plans import scoring
from tests import by_hand
from tests.awkward_tables import TEXTS
from tests.compare import assert_rows_equal, rows_of, table

HEAD_LAYER_NAMES = (
    "pooled_hidden",
    "head_projection",
    "head_block",
    "head_hidden",
    "head_logits",
)


@pytest.fixture(scope="module")
def model(data_dir):
    return by_hand.SavedModel(data_dir)


def map_tweets(data_dir, func):
    return [
        {"row_id": row["row_id"], **func(row["text"])}
        for row in table(data_dir, "tweets")
    ]


def test_mean_vectors(spark, data_dir, model):
    def compute_expected(text):
        return {
            "n_ids": len(model.vectors(text)),
            "mean_vector": model.mean(text).tolist(),
        }

    assert_rows_equal(
        rows_of(scoring.masked_mean_vectors(spark, data_dir)),
        map_tweets(data_dir, compute_expected),
    )


def test_pooled_scores_use_single_python_udf_pass(spark, data_dir, model):
    def compute_expected(text):
        logits = model.pooled_logits(text)
        return {"logits": logits.tolist(), **by_hand.predict_from_logits(logits)}

    scores_df = scoring.score_pooled_model(spark, data_dir)
    assert (
        scores_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(rows_of(scores_df), map_tweets(data_dir, compute_expected))


def test_features_and_angles(spark, data_dir, model):
    def compute_expected(text):
        features = model.dense(model.mean(text), "pooled_hidden")
        return {
            "features": features.tolist(),
            "angles": (np.pi * model.dense(features, "head_projection")).tolist(),
        }

    assert_rows_equal(
        rows_of(scoring.frozen_features(spark, data_dir)),
        map_tweets(data_dir, compute_expected),
    )


def test_head_scores(spark, data_dir, model):
    expected = []
    for row in table(data_dir, "forum_comments"):
        logits = model.dense(model.mean(row["mensaje"]), *HEAD_LAYER_NAMES)
        differs_from_pooled = bool(
            logits.argmax() != model.pooled_logits(row["mensaje"]).argmax()
        )
        expected.append(
            {
                "row_id": row["row_id"],
                "logits": logits.tolist(),
                "overrules": differs_from_pooled,
            }
        )
        expected[-1].update(by_hand.predict_from_logits(logits))
    assert_rows_equal(rows_of(scoring.score_dense_head(spark, data_dir)), expected)


def test_recurrent_scores(spark, data_dir, model):
    revisions = {
        (row["post_id"], row["revision"]): row["text"]
        for row in table(data_dir, "feed_posts")
    }
    expected = []
    for (post_id, revision), text in revisions.items():
        p1 = by_hand.predict_from_logits(model.recurrent_logits(text))["p1"]
        expected.append(
            {
                "post_id": post_id,
                "revision": revision,
                "n_ids": len(model.vectors(text)),
                "p1": p1,
            }
        )
    assert_rows_equal(rows_of(scoring.score_recurrent_model(spark, data_dir)), expected)


def test_edge_case_texts_are_scored_with_and_without_broadcast(
    spark, data_dir, model, any_lookup
):
    texts = [*TEXTS, *(row["text"] for row in table(data_dir, "tweets")[:20])]
    text_model = TextModel.from_tables(spark, data_dir)
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    actual_df = text_model.apply(
        df, pooled=text_model.stack("pooled"), recurrent=text_model.stack("recurrent")
    ).drop("n_ids")
    expected = [
        {
            "id": index,
            "pooled": model.pooled_logits(text).tolist(),
            "recurrent": model.recurrent_logits(text).tolist(),
        }
        for index, text in enumerate(texts)
    ]
    assert_rows_equal(rows_of(actual_df), expected)
