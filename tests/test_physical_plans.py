"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tamiz.plans import baselines, classes, encoding, loading, sampling, text
from tamiz.plans.catalog import describe_queries, discover_queries


@pytest.fixture
def plan_of(spark, data_dir, monkeypatch, capsys):
    """Return a function that gets a query's physical plan, with small-input repartitioning disabled as at scale."""
    monkeypatch.setattr("tamiz.session.MAX_TASK_BYTES", 0)

    def explain(query):
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [text.clean_text, encoding.encode_sequences])
def test_texts_are_cleaned_once_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("clean(") == 1
    assert "ReadSchema: struct<row_id:bigint,text:string>" in plan


def test_naive_bayes_scoring_does_not_shuffle(plan_of):
    plan = plan_of(baselines.naive_bayes_scores)
    assert "Exchange" not in plan and plan.count("clean(") == 1


def test_fold_vocabularies_reuse_materialized_tokens(plan_of):
    assert "clean(" not in plan_of(encoding.fold_vocabularies)


def test_csv_parsing_uses_no_python_udf_or_shuffle(plan_of):
    assert not re.search("Exchange|Python|Arrow", plan_of(loading.csv_records))


def test_fit_vocabulary_uses_single_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of(encoding.fit_vocabulary)
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(official_split,train\)", plan)


@pytest.mark.parametrize(
    "query", [encoding.corpus_vocabularies, text.top_tokens_by_class]
)
def test_top_k_applies_partial_group_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [classes.class_counts, sampling.stratified_kfold, sampling.upsample_training_split],
)
def test_unused_text_column_is_pruned(plan_of, query):
    assert "text:string" not in plan_of(query)


def test_every_catalog_query_has_a_description():
    descriptions = dict(line.split(": ", 1) for line in describe_queries().splitlines())
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )
